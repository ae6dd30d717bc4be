"""Stored reverse-geocoding answers: one JSON document per row.

Bodies are parsed into variants, so every element keeps its own JSON type: the
geocoder writes ``[]`` where a string or an object is absent, and one such
element does not touch its neighbours.  A body that is not valid JSON as a
whole is marked ``valid = false``; nothing it partially contains is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import with_computed_once

# Placeholder the geocoder writes where a string is absent.
EMPTY_PLACEHOLDER = "[]"


def _whole_document(body: Column) -> Column:
    """``body`` as a variant; null when it is anything but one JSON value.

    The parser stops after the first value.  Text that follows it cannot fit
    both into a list and into an object, so a body that parses inside either
    has none.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.body", "variant"))


def _string(value: Column, path: str) -> Column:
    """The JSON string at ``path``; null for a missing value or one of another type."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def parse_geocode_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``valid`` and ``reply`` (``status``, ``area_names``, ``pois``) to each stored answer.

    ``status`` is text, so ``"1"`` and ``1`` compare alike.  ``area_names`` and
    ``pois`` have an entry for every element of their list, null where a string
    is absent; each is null when the list is.
    """
    parsed = with_computed_once(replies, _body=_whole_document(F.col(body_col)))
    body = F.col("_body")
    areas = F.try_variant_get(body, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    pois = F.try_variant_get(body, "$.regeocode.pois", "array<variant>")
    reply = F.struct(
        F.try_variant_get(body, "$.status", "string").alias("status"),
        F.transform(areas, lambda e: _string(e, "$.name")).alias("area_names"),
        F.transform(
            pois, lambda p: F.struct(_string(p, "$.businessarea").alias("businessarea"), _string(p, "$.type").alias("type"))
        ).alias("pois"),
    )
    return parsed.withColumn("reply", reply).withColumn("valid", body.isNotNull()).drop("_body")


def is_success(parsed: DataFrame) -> DataFrame:
    """Keep answers that are valid JSON with status 1 (text "1" or number 1)."""
    return parsed.filter(F.col("valid") & (F.col("reply.status") == "1"))


def business_areas(parsed: DataFrame, out_col: str = "areas") -> DataFrame:
    """Add the district names of each answer, in order, skipping elements without one.

    Empty when the body is not valid JSON, the status is 0 or absent, or a
    level is missing; names stay whole (commas included).
    """
    names = F.filter("reply.area_names", lambda n: n.isNotNull())
    answered = F.col("valid") & (F.col("reply.status") != "0")
    return parsed.withColumn(out_col, F.coalesce(F.when(answered, names), F.array().cast("array<string>")))


def reply_outcome() -> Column:
    """'malformed', 'success', 'missing' (no status) or 'other', per parsed answer."""
    status = F.col("reply.status")
    return (
        F.when(~F.col("valid"), "malformed")
        .when(status == "1", "success")
        .when(status.isNull(), "missing")
        .otherwise("other")
    )
