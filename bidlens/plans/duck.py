"""DuckDB statements that state what the Spark jobs return, used to check them.

The statements run over views named like the input tables
(``bid_log_lines``, ``app_catalog_lines``, ...).  Most of them need the
typed log; ``with_parsed_log`` prefixes a statement with CTEs that split
each kept line and apply the same number rules as ingest, yielding a view
``log`` with ``line_no``, ``received_at`` and the 85 typed fields.
"""

from __future__ import annotations

from bidlens.sources.ad_log import AD_LOG_FIELDS, N_FIELDS

INT_SQL = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({x} AS INTEGER), 0) ELSE 0 END"
DOUBLE_SQL = (
    "coalesce(CASE WHEN regexp_full_match(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
    "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)') "
    "THEN TRY_CAST(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END, 0.0)"
)
# Blank: empty or only white space in the JVM's sense (no no-break spaces).
BLANK_SQL = (
    "regexp_full_match(coalesce({x}, ''), "
    "'[\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}"
    "\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]*')"
)


def blank_sql(x: str) -> str:
    return BLANK_SQL.format(x=x)


def _field(i: int, name: str, code: str) -> str:
    x = f"_p[{i + 1}]"
    if code == "i":
        expr = INT_SQL.format(x=x)
    elif code == "d":
        expr = DOUBLE_SQL.format(x=x)
    else:
        expr = f"coalesce({x}, '')"
    return f"{expr} AS {name}"


PARSED_LOG_CTE = (
    "_log_parts AS (SELECT line_no, received_at, string_split(value, ',') AS _p FROM bid_log_lines "
    f"WHERE len(string_split(value, ',')) >= {N_FIELDS}),\n"
    "log AS (SELECT line_no, received_at,\n  "
    + ",\n  ".join(_field(i, n, c) for i, (n, c) in enumerate(AD_LOG_FIELDS))
    + "\nFROM _log_parts)"
)


def with_parsed_log(body: str, extra_ctes: str = "") -> str:
    """Prefix ``body`` (a SELECT) with the parsed-log CTEs and optional more CTEs."""
    ctes = PARSED_LOG_CTE + (",\n" + extra_ctes if extra_ctes else "")
    return f"WITH {ctes}\n{body}"


def funnel_sql(rules: str = "flat") -> str:
    """The nine aggregate expressions of a funnel in DuckDB SQL."""
    billed = "iseffective = 1 AND isbilling = 1"
    nested = rules == "nested"
    pn = " AND processnode <= 3" if nested else ""
    succ = " AND isbid = 1" if nested else ""
    money = f"{billed} AND iswin = 1" + (" AND isbid = 1 AND adorderid <> 0" if nested else "")
    return ",\n  ".join(
        [
            f"count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1{pn}) AS ysrequest",
            f"count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2{pn}) AS yxrequest",
            "count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest",
            f"count(*) FILTER (WHERE {billed} AND isbid = 1) AS cybid",
            f"count(*) FILTER (WHERE {billed} AND iswin = 1 AND adorderid <> 0{succ}) AS cybidsucc",
            "count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS shows",
            "count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks",
            f"coalesce(sum(CASE WHEN {money} THEN winprice ELSE 0.0 END), 0.0) / 1000.0 AS dspcost",
            f"coalesce(sum(CASE WHEN {money} THEN adpayment ELSE 0.0 END), 0.0) / 1000.0 AS dspapy",
        ]
    )


APP_DICT_CTE = (
    "_dict_parts AS (SELECT line_no, string_split(value, chr(9)) AS _d FROM app_catalog_lines "
    "WHERE len(string_split(value, chr(9))) >= 5),\n"
    "app_dict AS (SELECT _d[5] AS appid, arg_max(_d[2], line_no) AS appname FROM _dict_parts GROUP BY _d[5])"
)

APP_NAMED_CTE = (
    "named AS (SELECT l.*, CASE WHEN NOT " + blank_sql("l.appname") + " THEN l.appname "
    "ELSE coalesce(d.appname, '其他') END AS app_name FROM log l LEFT JOIN app_dict d ON l.appid = d.appid)"
)


# ----------------------------------------------------------------- identities

ID_PREFIX_SQL = [("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD")]
USER_KEY_SQL = (
    "CASE "
    + " ".join(f"WHEN NOT {blank_sql(c)} THEN '{p}' || {c}" for c, p in ID_PREFIX_SQL)
    + " END"
)
IDENTIFIED_SQL = "(" + " OR ".join(f"{c} <> ''" for c, _ in ID_PREFIX_SQL) + ")"


# ----------------------------------------------------------------- geohash cells

_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _slice_sql(v: str, lo: float, hi: float, bits: int, name: str) -> tuple[str, str]:
    n = 1 << bits
    width = (hi - lo) / n
    est = f"least(greatest(CAST(floor(({v} - ({lo})) / {hi - lo!r} * {float(n)!r}) AS BIGINT), 0), {n - 1}) AS _{name}e"
    fix = (
        f"CASE WHEN _{name}e > 0 AND {v} < ({lo}) + CAST(_{name}e AS DOUBLE) * {width!r} THEN _{name}e - 1 "
        f"WHEN _{name}e < {n - 1} AND {v} >= ({lo}) + CAST(_{name}e + 1 AS DOUBLE) * {width!r} THEN _{name}e + 1 "
        f"ELSE _{name}e END AS _{name}"
    )
    return est, fix


def geohash_sql(precision: int = 6) -> str:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    chars = []
    for k in range(precision):
        terms = []
        for j in range(5):
            g = 5 * k + j
            src, pos = ("_x", lon_bits - 1 - g // 2) if g % 2 == 0 else ("_y", lat_bits - 1 - g // 2)
            terms.append(f"((({src} >> {pos}) & 1) << {4 - j})")
        chars.append(f"substr('{_BASE32}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return " || ".join(chars)


def points_ctes(source: str, name: str = "pts", precision: int = 6) -> str:
    """CTEs turning ``source`` (typed log rows) into in-box rows with a ``geohash``."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    xe, xf = _slice_sql("lon_deg", -180.0, 180.0, lon_bits, "x")
    ye, yf = _slice_sql("lat_deg", -90.0, 90.0, lat_bits, "y")
    return (
        f"_{name}0 AS (SELECT *, {DOUBLE_SQL.format(x='longs')} AS lon_deg, {DOUBLE_SQL.format(x='lat')} AS lat_deg "
        f"FROM {source}),\n"
        f"_{name}1 AS (SELECT *, {xe}, {ye} FROM _{name}0 WHERE lon_deg > 73.0 AND lon_deg < 153.0 "
        "AND lat_deg > 3.0 AND lat_deg < 53.0 AND NOT isnan(lon_deg) AND NOT isnan(lat_deg)),\n"
        f"_{name}2 AS (SELECT *, {xf}, {yf} FROM _{name}1),\n"
        f"{name} AS (SELECT * EXCLUDE (_xe, _ye, _x, _y), {geohash_sql(precision)} AS geohash FROM _{name}2)"
    )


# ----------------------------------------------------------------- geocoder answers

REPLIES_CTE = (
    "_replies_p AS (SELECT reply_id, geohash, fetched_at, body, json_valid(body) AS valid,\n"
    "  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,\n"
    "  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') "
    "AS JSON[]) END AS _ba,\n"
    "  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.regeocode.pois') AS JSON[]) END AS pois\n"
    "FROM geocode_replies),\n"
    "replies AS (SELECT *, CASE WHEN valid AND status IS NOT NULL AND status <> '0' AND _ba IS NOT NULL THEN "
    "list_transform(list_filter(_ba, lambda e: json_type(e) = 'OBJECT' AND (e->>'$.name') IS NOT NULL), "
    "lambda e: e->>'$.name') ELSE []::VARCHAR[] END AS areas FROM _replies_p)"
)
SUCCESS_SQL = "(valid AND status = '1')"


# ----------------------------------------------------------------- tags

STOP_CTE = "stop AS (SELECT coalesce(list(DISTINCT value), []::VARCHAR[]) AS words FROM stopword_lines)"


def tags_ctes(cache: str = "geo_cache") -> str:
    """CTEs ending in ``tagged(line_no, user_key, tags)`` over the parsed log.

    ``cache`` names a relation ``(geohash, areas)`` for the district tags.
    """
    lc = "CASE WHEN adspacetype < 0 THEN [] WHEN adspacetype < 10 THEN ['LC0' || adspacetype] ELSE ['LC' || adspacetype] END"
    ln = f"CASE WHEN {blank_sql('adspacetypename')} THEN [] ELSE ['LN' || adspacetypename] END"
    os_ = "CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END"
    net = (
        "CASE networkmannername WHEN 'wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' "
        "WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END"
    )
    isp = "CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END"
    kw = (
        "list_transform(list_filter(string_split(keywords, '|'), lambda w: length(w) >= 3 AND length(w) <= 8 "
        "AND NOT list_contains(s.words, w)), lambda w: 'K' || w)"
    )
    fixed = (
        f"list_concat({lc}, {ln}, ['CN' || adplatformproviderid, 'ZP' || provincename, 'ZC' || cityname, "
        f"'App' || app_name, {os_}, {net}, {isp}])"
    )
    return (
        APP_DICT_CTE + ",\n" + APP_NAMED_CTE + ",\n" + STOP_CTE + ",\n"
        f"keyed AS (SELECT *, {USER_KEY_SQL} AS user_key FROM named WHERE {IDENTIFIED_SQL}),\n"
        + points_ctes("keyed", "kpts") + ",\n"
        "kareas AS (SELECT p.line_no, p.user_key, c.areas FROM kpts p JOIN " + cache + " c ON p.geohash = c.geohash),\n"
        "tagged AS (SELECT k.line_no, k.user_key, list_concat(" + fixed + ", " + kw
        + ", coalesce(a.areas, []::VARCHAR[])) AS tags\n"
        "  FROM keyed k CROSS JOIN stop s LEFT JOIN (SELECT DISTINCT line_no, user_key, areas FROM kareas) a "
        "ON k.line_no = a.line_no WHERE k.user_key IS NOT NULL)"
    )
