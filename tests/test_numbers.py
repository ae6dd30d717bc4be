import pytest
from pyspark.sql import functions as F

from bidlens.functions.numbers import double_text_valid, int_text_valid, parse_double, parse_int
from bidlens.functions.text import blank, split_drop_trailing

CASES = [
    ("1", 1, 1.0), ("+1", 1, 1.0), (" 1", 0, 1.0), ("1 ", 0, 1.0), ("1.5", 0, 1.5), ("1e3", 0, 1000.0),
    ("2147483648", 0, 2147483648.0), ("-2147483648", -2147483648, -2147483648.0), ("", 0, 0.0),
    ("1.2.3", 0, 0.0), ("inf", 0, 0.0), ("nan", 0, 0.0), ("abc", 0, 0.0), ("٣", 0, 0.0), ("0x1F", 0, 0.0),
    ("Infinity", 0, float("inf")), ("-Infinity", 0, float("-inf")), ("1.", 0, 1.0), (".5", 0, 0.5),
    ("007", 7, 7.0), ("1d", 0, 0.0),
]


def test_number_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    got = {r.v: (r.i, r.d) for r in df.select("v", parse_int(F.col("v")).alias("i"), parse_double(F.col("v")).alias("d")).collect()}
    for text, i, d in CASES:
        assert got[text] == (i, d), text


def test_nan_parses_as_nan(spark):
    r = spark.createDataFrame([("NaN",)], "v string").select(parse_double(F.col("v")).alias("d")).first()
    assert r.d != r.d


def test_validity_matches_parse(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    rows = df.select("v", int_text_valid(F.col("v")).alias("iv"), double_text_valid(F.col("v")).alias("dv")).collect()
    for r in rows:
        text = r.v
        assert r.iv == (text in ("1", "+1", "-2147483648", "007"))
        assert r.dv == (text not in ("", "1.2.3", "inf", "nan", "abc", "٣", "0x1F", "1d"))


@pytest.mark.parametrize(
    "text,expected",
    [(None, True), ("", True), (" ", True), ("\t", True), ("　", True), (" ", False), ("a", False), (" a ", False)],
)
def test_blank(spark, text, expected):
    r = spark.createDataFrame([(text,)], "v string").select(blank(F.col("v")).alias("b")).first()
    assert r.b is expected


@pytest.mark.parametrize("text,parts", [("a;b;", ["a", "b"]), ("a;;b", ["a", "", "b"]), ("", [""]), (";", []), (";;", []), ("x", ["x"])])
def test_split_drop_trailing(spark, text, parts):
    r = spark.createDataFrame([(text,)], "v string").select(split_drop_trailing(F.col("v"), ";").alias("p")).first()
    assert r.p == parts


def test_double_rule_equals_its_pattern(spark):
    # Compare the evaluated form with the plain pattern over many spellings.
    import itertools

    from bidlens.functions.numbers import DOUBLE_PATTERN, _trimmed

    alphabet = ["1", "0", ".", "e", "E", "+", "-", " ", "x", "d"]
    texts = ["".join(p) for n in range(0, 4) for p in itertools.product(alphabet, repeat=n)]
    texts += ["NaN", "-NaN", "Infinity", "+Infinity", "inf", "nan", "INF", "1e309", "\t2.5\n", "0x1p3", "1.5f"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    t = _trimmed(F.col("v"))
    rows = df.select(
        "v",
        double_text_valid(F.col("v")).alias("fast"),
        F.coalesce(t.rlike(DOUBLE_PATTERN) & t.try_cast("double").isNotNull(), F.lit(False)).alias("slow"),
    ).collect()
    assert [r.v for r in rows if r.fast != r.slow] == []
