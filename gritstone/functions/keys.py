"""Geo-temporal row keys for feed lines, as native column expressions.

A row key is ``<z-order of place>_<reverse time>``: cells of nearby places
cluster together and, within a place, newer dates sort first.

* Z-order works on the decimal text of each coordinate: the integer part plus
  90, zero-padded to three digits, followed by the fraction read as an integer
  (so leading fraction zeros are lost, ``33.05`` keys like ``33.5``). The two
  strings are right-padded with ``0`` to equal length and their digits
  interleaved, latitude first. The key is kept textual for compatibility with
  stored tables; it is not a bitwise Morton code.
* Reverse time is ``2**63 - 1`` minus the epoch milliseconds of the date at
  00:00 UTC.

Validation follows the order in which a key is built: latitude, longitude,
then date. Within a coordinate: more than two dot-separated pieces, an integer
part that is not an optional sign and digits, an integer part outside -90..90,
then a fraction that is not plain digits within the 32-bit range.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.functions.parsing import let, strict_iso_date

LONG_MAX = 9223372036854775807
MS_PER_DAY = 86_400_000
INT_MAX = 2147483647
EPOCH = "1970-01-01"

# Field names of a tab-separated clean-event feed line, in order.
FEED_FIELDS = ["loc", "dtg", "type", "atr", "lat", "lon", "src", "fat"]


def split_feed_line(line: Column, sep: str = "\t") -> Column:
    """The fields of a line after dropping trailing separators (an empty line has one)."""
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(line, "(" + quoted + ")+$", ""), quoted, -1)


def key_date(dtg: Column) -> Column:
    """The date a key can be built from: a real strict ``yyyy-MM-dd`` date from 1970 on."""
    return _from_epoch(strict_iso_date(dtg))


def _from_epoch(d: Column) -> Column:
    return F.when(d >= F.lit(EPOCH).cast("date"), d)


def reverse_time(dtg: Column) -> Column:
    """``2**63 - 1`` minus the epoch milliseconds of the date at 00:00 UTC."""
    d = key_date(dtg)
    return F.lit(LONG_MAX).cast("long") - F.unix_date(d).cast("long") * F.lit(MS_PER_DAY).cast("long")


def _coordinate_info(coord: Column) -> Column:
    """``struct(problem, digits)`` of one coordinate, parsing the text once. One trailing dot is no fraction."""

    def parsed(p):
        whole_text, fraction_text = F.get(p, 0), F.when(F.get(p, 1) != "", F.get(p, 1))
        return F.struct(
            F.size(p).alias("n"),
            whole_text.rlike(r"^[+-]?[0-9]+\z").alias("number"),
            whole_text.try_cast("int").alias("w"),
            fraction_text.alias("ft"),
            F.when(fraction_text.rlike(r"^[0-9]+\z"), fraction_text.try_cast("int")).alias("f"),
        )

    def info(v):
        problem = (
            F.when(coord.isNull(), F.lit("non-numeric"))
            .when(v["n"] > 2, F.lit("malformed"))
            .when(~v["number"], F.lit("non-numeric"))
            .when(v["w"].isNull() | (v["w"] < -90) | (v["w"] > 90), F.lit("out of range"))
            .when(v["ft"].isNotNull() & v["f"].isNull(), F.lit("non-numeric"))
        )
        digits = F.concat(F.lpad((v["w"] + 90).cast("string"), 3, "0"), F.coalesce(v["f"].cast("string"), F.lit("")))
        return F.struct(problem.alias("problem"), F.when(problem.isNull(), digits).alias("digits"))

    return let(let(F.split(coord, r"\.", -1), parsed), info)


def key_parts(lat: Column, lon: Column, dtg: Column) -> Column:
    """``struct(zorder, reverse_time, row_id, reason)`` of one record, each input parsed once."""
    inputs = F.struct(
        _coordinate_info(lat).alias("a"), _coordinate_info(lon).alias("o"), strict_iso_date(dtg).alias("d")
    )

    def build(v):
        a, o, d = v["a"]["digits"], v["o"]["digits"], _from_epoch(v["d"])

        def interleave(w):
            return F.array_join(F.zip_with(
                F.split(F.rpad(a, w, "0"), "", -1), F.split(F.rpad(o, w, "0"), "", -1),
                lambda x, y: F.concat(x, y),
            ), "")

        z = F.when(a.isNotNull() & o.isNotNull(), let(F.greatest(F.length(a), F.length(o)), interleave))
        rt = F.lit(LONG_MAX).cast("long") - F.unix_date(d).cast("long") * F.lit(MS_PER_DAY).cast("long")
        reason = (
            F.when(v["a"]["problem"].isNotNull(), F.concat(F.lit("latitude "), v["a"]["problem"]))
            .when(v["o"]["problem"].isNotNull(), F.concat(F.lit("longitude "), v["o"]["problem"]))
            .when(d.isNull(), F.lit("date invalid"))
        )
        return let(z, lambda place: F.struct(
            place.alias("zorder"), rt.alias("reverse_time"),
            F.concat(place, F.lit("_"), rt.cast("string")).alias("row_id"), reason.alias("reason"),
        ))

    return let(inputs, build)


def with_key_columns(df: DataFrame, lat: str = "lat", lon: str = "lon", dtg: str = "dtg") -> DataFrame:
    """Add ``zorder``, ``reverse_time``, ``row_id`` and ``reason`` (why there is no key) to ``df``."""
    k = key_parts(F.col(lat), F.col(lon), F.col(dtg))
    return df.withColumn("_k", k).select(
        *df.columns, *[F.col("_k")[c].alias(c) for c in ("zorder", "reverse_time", "row_id", "reason")]
    )
