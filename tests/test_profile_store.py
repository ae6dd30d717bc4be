import pytest

from bidlens.operators.profiles import STORE_SCHEMA
from bidlens.sources import store as st


def frame(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA)


def rows_of(store):
    return sorted(map(tuple, store.read().collect()))


def test_any_text_is_a_day_label(spark, tmp_dir):
    days = ["2026/03/07", "a b=%2F*", "..", "七日"]
    for day in days:
        st.ProfileStore(spark, f"{tmp_dir}/store").upsert(frame(spark, [("u", day, "t", 1)]), day)
    assert rows_of(st.ProfileStore(spark, f"{tmp_dir}/store")) == sorted(("u", day, "t", 1) for day in days)
    assert st.stored_days(spark, f"{tmp_dir}/store") == sorted(days)


def test_an_upsert_rewrites_only_buckets_with_returning_users(spark, tmp_dir):
    base = [(f"u{k}", day, "t", k + 1) for k in range(60) for day in ("d1", "d2")]
    store = st.ProfileStore(spark, f"{tmp_dir}/store", frame(spark, base), buckets=8)
    store.upsert(frame(spark, [("u1", "d1", "x", 7), ("new", "d1", "t", 1)]), "d1")
    first = {(r["bucket"], r["run"]) for r in store._version("d1")}
    assert len(first) == 8
    store.upsert(frame(spark, [("u1", "d1", "y", 8), ("u1", "d1", "z", 9), ("newer", "d1", "t", 2), ("u2", "d2", "not this day", 1)]), "d1")
    second = {(r["bucket"], r["run"]) for r in store._version("d1")}
    assert len(first & second) == 7  # the bucket of u1 was written anew
    want = [r for r in base if r[:2] != ("u1", "d1")] + [("u1", "d1", "y", 8), ("u1", "d1", "z", 9), ("new", "d1", "t", 1), ("newer", "d1", "t", 2)]
    assert rows_of(store) == sorted(want)
    # Another instance with another number of buckets keeps to the day's own.
    other = st.ProfileStore(spark, f"{tmp_dir}/store", frame(spark, base), buckets=3)
    other.upsert(frame(spark, [("u1", "d1", "y", 1)]), "d1")
    assert rows_of(other) == sorted([r for r in want if r[:2] != ("u1", "d1")] + [("u1", "d1", "y", 1)])


@pytest.mark.parametrize("step", ["_write_buckets", "write_new_version"])
def test_a_failed_upsert_keeps_the_day(spark, tmp_dir, monkeypatch, step):
    store = st.ProfileStore(spark, f"{tmp_dir}/store", frame(spark, [("a", "d", "t", 1), ("b", "d", "t", 1)]))
    store.upsert(frame(spark, [("a", "d", "t", 2)]), "d")

    def fails(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(st, step, fails)
        with pytest.raises(OSError):
            store.upsert(frame(spark, [("a", "d", "t", 3), ("b", "d", "t", 3)]), "d")
    assert rows_of(store) == [("a", "d", "t", 2), ("b", "d", "t", 1)]
    store.upsert(frame(spark, [("a", "d", "t", 3)]), "d")
    assert rows_of(store) == [("a", "d", "t", 3), ("b", "d", "t", 1)]


def test_empty_upserts(spark, tmp_dir):
    store = st.ProfileStore(spark, f"{tmp_dir}/store", frame(spark, [("a", "d", "t", 1)]))
    for day in ("d", "other"):
        store.upsert(frame(spark, []), day)
    assert rows_of(store) == [("a", "d", "t", 1)]
