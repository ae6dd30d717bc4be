import pytest

from bidlens.llm.mixing import MARGINS, mix, rake, sample


def test_raked_cells_have_the_target_shares(spark):
    cells = spark.createDataFrame([("a", "x", 90.0), ("a", "y", 10.0), ("b", "x", 20.0), ("b", "y", 30.0), (None, "y", 5.0)], "source string, lang string, tokens double")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.4), (None, 0.1)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, share double"),
    }
    rows = rake(cells, targets).collect()
    total = sum(r.tokens * r.weight for r in rows)
    for margin, target in targets.items():
        for t in target.collect():
            assert abs(sum(r.tokens * r.weight for r in rows if r[margin] == t[0]) / total - t.share) < 0.01


def test_sampling_follows_probabilities_and_keeps_every_row(spark):
    rows = [(i, "big" if i % 10 else "small", "en", "some plain words here") for i in range(3000)] + [(None, None, None, None), (9000, "big", None, "")]
    out = mix(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")).collect()
    assert len(out) == len(rows)
    for source in ("big", "small"):
        own = [r for r in out if r.source == source and r.lang]
        assert abs(sum(r.sampled for r in own) / len(own) - own[0].probability) < 0.05
    assert mix(spark.createDataFrame([], "doc_id long, source string, lang string, text string")).count() == 0
    assert set(MARGINS) <= set(out[0].asDict())


def test_sampled_rows_have_the_target_shares(spark):
    rows = [(i, "big" if i % 10 else "small", "en", "some plain words here") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    drawn = sample(df)
    assert drawn.columns == df.columns
    sources = [r.source for r in drawn.collect()]
    # Shares of 90 and 10 percent become 75 and 25 by their square roots.
    assert abs(sources.count("small") / len(sources) - 0.25) < 0.02
    assert abs(len(sources) / len(rows) - 1) < 0.05


def test_contradicting_targets_end_with_a_warning(spark):
    # Source a is all of language x, yet they should have different shares.
    cells = spark.createDataFrame([("a", "x", "t", 90.0), ("b", "y", "t", 10.0), ("c", "y", "u", 5.0)], "source string, lang string, topic string, tokens double")
    target = lambda m, *shares: spark.createDataFrame(list(shares), f"{m} string, share double")
    targets = {"source": target("source", ("a", 0.5), ("b", 0.3), ("c", 0.2)), "lang": target("lang", ("x", 0.9), ("y", 0.1)), "topic": target("topic", ("t", 0.5), ("u", 0.5))}
    with pytest.warns(UserWarning, match="contradict"):
        rows = rake(cells, targets).collect()
    assert len(rows) == 3 and all(0 < r.weight < 100 for r in rows)


def test_sources_without_a_target_keep_their_share(spark):
    cells = spark.createDataFrame([("a", 60.0), ("b", 20.0), ("c", 20.0), (None, 100.0)], "source string, tokens double")
    # d has no text and a null source no target: a and b divide their own 80 tokens.
    target = spark.createDataFrame([("a", 0.25), ("b", 0.25), ("d", 0.5)], "source string, share double")
    got = {r.source: round(r.tokens * r.weight, 6) for r in rake(cells, {"source": target}).collect()}
    assert got == {"a": 40.0, "b": 40.0, "c": 20.0, None: 100.0}
