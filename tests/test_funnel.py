from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlens.operators import funnel as fn
from bidlens.sources.ad_log import parse_ad_log
from tests.helpers import lines_df, record

# Seven rows of one group; the fourth and fifth separate the two rule sets.
SEVEN = [
    (1, 1, 0, 0, 0, 0, 0, 0, 0),
    (1, 2, 1, 1, 1, 0, 7, 500, 600),
    (1, 3, 1, 1, 1, 1, 7, 1000, 2000),
    (1, 4, 1, 1, 0, 1, 7, 3000, 4000),
    (2, 3, 1, 1, 1, 1, 0, 5000, 6000),
    (3, 3, 1, 0, 1, 1, 7, 7000, 8000),
    (3, 3, 0, 1, 1, 1, 7, 9000, 9000),
]
COLS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]


def seven_log(spark):
    values = [record(provincename="P", cityname="C", **dict(zip(COLS, row))) for row in SEVEN]
    return parse_ad_log(lines_df(spark, values))


def test_seven_rows_flat_and_nested(spark):
    log = seven_log(spark)
    flat = fn.region_funnel(log, "flat").first().asDict()
    nested = fn.region_funnel(log, "nested").first().asDict()
    assert [flat[m] for m in fn.METRICS] == [4, 3, 1, 3, 2, 1, 1, 9.0, 12.0]
    assert [nested[m] for m in fn.METRICS] == [3, 2, 1, 3, 1, 1, 1, 1.0, 2.0]


def test_totals_gap_and_rollup_agree(spark):
    log = seven_log(spark)
    totals = {r.rules: r for r in fn.funnel_totals(log).collect()}
    gap = fn.funnel_rule_gap(log).first()
    for m in fn.METRICS:
        assert abs((totals["flat"][m] - totals["nested"][m]) - gap[m]) < 1e-9
    roll = {r.level: r for r in fn.funnel_rollup(log).collect()}
    for m in fn.METRICS:
        assert roll["all"][m] == roll["province"][m] == roll["city"][m] == totals["flat"][m]


def test_vectors_in_slot_order_and_sum_of_lines(spark):
    log = seven_log(spark)
    vec = fn.funnel_vectors(log, ["provincename", "cityname"], "nested").first().measures
    assert vec == [3.0, 2.0, 1.0, 3.0, 1.0, 1.0, 2.0, 1.0, 1.0]
    per_line = fn.funnel_flags(log, ["provincename", "cityname"], "nested").select(
        "provincename", "cityname", F.array(*[F.col(m).cast("double") for m in fn.SLOT_ORDER]).alias("v")
    )
    summed = fn.sum_vectors_by_key(per_line, ["provincename", "cityname"], "v").first().v
    assert [round(x, 9) for x in summed] == vec


def test_sum_vectors_cuts_to_shortest(spark):
    df = spark.createDataFrame([("k", [1.0, 2.0, 3.0]), ("k", [10.0, 20.0]), ("e", [])], "key string, v array<double>")
    got = {r.key: r.v for r in fn.sum_vectors_by_key(df, ["key"], "v").collect()}
    assert got == {"k": [11.0, 22.0], "e": []}


def test_nan_price_gives_nan(spark):
    values = [record(iseffective=1, isbilling=1, iswin=1, winprice="NaN", adpayment=5)]
    r = fn.region_funnel(parse_ad_log(lines_df(spark, values)), "flat").first()
    assert r.dspcost != r.dspcost and r.dspapy == 0.005


row = st.tuples(
    st.integers(0, 3), st.integers(-1, 5), st.integers(0, 1), st.integers(0, 1), st.integers(0, 1),
    st.integers(0, 1), st.integers(0, 2), st.integers(0, 9000), st.integers(0, 9000),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=25))
def test_nested_never_exceeds_flat(spark, rows):
    values = [record(provincename="P", cityname="C", **dict(zip(COLS, r))) for r in rows]
    totals = {r.rules: r for r in fn.funnel_totals(parse_ad_log(lines_df(spark, values))).collect()}
    for m in fn.METRICS:
        assert totals["nested"][m] <= totals["flat"][m]
    # Brute force over the rows in Python for the flat counts.
    ys = sum(1 for r in rows if r[0] == 1 and r[1] >= 1)
    succ = sum(1 for r in rows if r[2] == 1 and r[3] == 1 and r[5] == 1 and r[6] != 0)
    assert totals["flat"]["ysrequest"] == ys and totals["flat"]["cybidsucc"] == succ
