from pyspark.sql import functions as F

from bidlens.sources.ad_log import N_FIELDS, parse_ad_log, rejected_lines
from tests.helpers import lines_df, record


def test_field_count_filter(spark):
    full = record(sessionid="s", requestmode=1)
    values = [
        ",".join(["x"] * 84),           # 84 fields: dropped
        full,                            # 85 fields: kept
        full + ",extra",                 # 86 fields: kept, extra ignored
        "," * 84,                        # 85 empty fields: a row of defaults
        "",                              # one empty field: dropped
    ]
    log = parse_ad_log(lines_df(spark, values))
    rows = {r.line_no: r for r in log.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].requestmode == 1 and rows[2].sessionid == "s"
    d = rows[3]
    assert d.sessionid == "" and d.requestmode == 0 and d.winprice == 0.0
    rej = {r.line_no: r.n_fields for r in rejected_lines(lines_df(spark, values)).collect()}
    assert rej == {0: 84, 4: 1}


def test_quoted_comma_still_splits(spark):
    base = record(title="t", keywords="k1").split(",")
    base[79] = '"a,b"'
    value = ",".join(base)
    log = parse_ad_log(lines_df(spark, [value]))
    r = log.first()
    assert r.title == '"a' and r.keywords == 'b"'


def test_schema_types(spark):
    log = parse_ad_log(lines_df(spark, [record()]))
    types = dict(log.dtypes)
    assert types["requestmode"] == "int" and types["winprice"] == "double" and types["appid"] == "string"
    assert len(log.columns) == N_FIELDS + 2


def test_raw_text_files_parse_like_the_table(spark, tmp_dir):
    from bidlens.sources.ad_log import read_log_lines

    values = [record(requestmode=1, provincename="P"), "too,short", record(requestmode=3)]
    with open(f"{tmp_dir}/log.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(values) + "\n")
    log = parse_ad_log(read_log_lines(spark, f"{tmp_dir}/log.txt", fmt="text"))
    assert sorted((r.requestmode, r.provincename) for r in log.collect()) == [(1, "P"), (3, "")]
    assert sorted(r.line_no for r in log.collect()) == [1, 3]
