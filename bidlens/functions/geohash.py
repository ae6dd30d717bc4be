"""Standard base-32 geohash as column expressions (no UDF).

A point's cell is found by splitting the longitude range [-180, 180] and
the latitude range [-90, 90] into ``2^bits`` equal slices; longitude takes
``ceil(5p/2)`` bits and latitude ``floor(5p/2)`` for ``p`` characters.  The
slice numbers are interleaved bit by bit, longitude first, and each group
of five bits picks one character.  The slice number is estimated by
scaling and then corrected against the exact slice edges (which are exact
binary fractions), so the result equals interval bisection even for points
on a boundary.

``with_geohash`` computes the two slice numbers as columns first, so the
bit interleaving refers to plain attributes and the generated code stays
small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash alphabet: digits and lower-case letters without a, i, l and o.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _bits(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _estimate(v: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    est = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(n))).cast("long")
    return F.least(F.greatest(est, F.lit(0).cast("long")), F.lit(n - 1).cast("long"))


def _corrected(v: Column, est: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    width = (hi - lo) / n

    def edge(k: Column) -> Column:
        return F.lit(lo) + k.cast("double") * F.lit(width)

    down = (est > 0) & (v < edge(est))
    up = (est < n - 1) & (v >= edge(est + 1))
    return F.when(down, est - 1).when(up, est + 1).otherwise(est)


def _chars(x: Column, y: Column, precision: int) -> Column:
    lon_bits, lat_bits = _bits(precision)
    chars = []
    for k in range(precision):
        idx = F.lit(0).cast("long")
        for j in range(5):
            g = 5 * k + j
            src, pos = (x, lon_bits - 1 - g // 2) if g % 2 == 0 else (y, lat_bits - 1 - g // 2)
            idx = idx + F.shiftleft(F.shiftright(src, pos).bitwiseAND(F.lit(1)), 4 - j)
        chars.append(F.substr(F.lit(BASE32), (idx + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: str, lon: str, out_col: str = "geohash", precision: int = 6,
                 when: Column | None = None) -> DataFrame:
    """Add ``out_col``, the geohash of ``(lat, lon)``; null where ``when`` is false."""
    lon_bits, lat_bits = _bits(precision)
    out = (
        df.withColumn("_gh_xe", _estimate(F.col(lon), -180.0, 180.0, lon_bits))
        .withColumn("_gh_ye", _estimate(F.col(lat), -90.0, 90.0, lat_bits))
        .withColumn("_gh_x", _corrected(F.col(lon), F.col("_gh_xe"), -180.0, 180.0, lon_bits))
        .withColumn("_gh_y", _corrected(F.col(lat), F.col("_gh_ye"), -90.0, 90.0, lat_bits))
    )
    code = _chars(F.col("_gh_x"), F.col("_gh_y"), precision)
    if when is not None:
        code = F.when(when, code)
    return out.withColumn(out_col, code).drop("_gh_xe", "_gh_ye", "_gh_x", "_gh_y")


def with_neighbours(df: DataFrame, lat: str, lon: str, out_col: str = "neighbour", precision: int = 6) -> DataFrame:
    """A row for each cell that touches the cell of ``(lat, lon)`` by an edge or a corner.

    Cells go around the globe at the date line and end at the poles.
    """
    lon_bits, lat_bits = _bits(precision)
    x = _corrected(F.col(lon), _estimate(F.col(lon), -180.0, 180.0, lon_bits), -180.0, 180.0, lon_bits)
    y = _corrected(F.col(lat), _estimate(F.col(lat), -90.0, 90.0, lat_bits), -90.0, 90.0, lat_bits)
    steps = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])
    near = df.withColumn("_gh_x", x).withColumn("_gh_y", y).withColumn("_gh_step", F.explode(steps))
    near = near.withColumn("_gh_x", F.pmod(F.col("_gh_x") + F.col("_gh_step.x"), F.lit(1 << lon_bits)))
    near = near.withColumn("_gh_y", F.col("_gh_y") + F.col("_gh_step.y")).filter(F.col("_gh_y").between(0, (1 << lat_bits) - 1))
    return near.withColumn(out_col, _chars(F.col("_gh_x"), F.col("_gh_y"), precision)).drop("_gh_x", "_gh_y", "_gh_step")
