from pyspark.sql import functions as F

from bidlens.operators.identity import identifier_list
from bidlens.plans import identity
from bidlens.plans.common import ad_log
from bidlens.plans.quality import device_identity_groups


def expected_changes(rows):
    """Replaced keys per day from ``(day, identifiers of a line)``, by merging Python sets."""
    group, out = {}, set()
    for day in sorted({d for d, _ in rows}):
        before = {min(g) for g in group.values()}
        for ids in (ids for d, ids in rows if d == day):
            merged = set(ids).union(*[group.get(i, ()) for i in ids])
            for i in merged:
                group[i] = merged
        out |= {(key, min(group[key]), day) for key in before if min(group[key]) != key}
    return out, {i: min(g) for i, g in group.items()}


def test_key_changes_of_a_log(spark, sf0001, tmp_dir):
    lines = ad_log(spark, sf0001).select(F.to_date("received_at").alias("day"), identifier_list().alias("ids")).collect()
    changes, groups = expected_changes([(r.day, r.ids) for r in lines])
    got = [tuple(r) for r in identity.identity_key_changes(spark, sf0001, f"{tmp_dir}/store").collect()]
    assert changes and len(got) == len(changes) and set(got) == changes
    stored = {r.id: r.component for r in identity.groups_after(spark, f"{tmp_dir}/store").collect()}
    assert stored == groups == {r.identifier: r.group_key for r in device_identity_groups(spark, sf0001).collect()}
    # The last day once more.
    last = max(r.day for r in lines)
    path = identity.update_identity_groups(spark, ad_log(spark, sf0001).filter(F.to_date("received_at") == F.lit(last)), f"{tmp_dir}/store", str(last))
    assert {(r.old, r.new, last) for r in spark.read.parquet(path).collect()} == {c for c in changes if c[2] == last}
    assert {r.id: r.component for r in identity.groups_after(spark, f"{tmp_dir}/store").collect()} == groups
