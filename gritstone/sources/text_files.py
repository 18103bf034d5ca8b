"""Reading text files: delimited events with a fixed schema, and single lines with their place in the file.

A line ends at a newline, a carriage return or both together. Every line gives a row, also an empty or malformed one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gritstone.functions.parsing import decimal_or_null
from gritstone.sources.tables import NULL_TEXT, register_external

EVENT_FIELDS = ["loc", "dtg", "type", "atr", "latitude", "longitude", "src", "fat"]


def read_fields(spark: SparkSession, path: str, names: Sequence[str], sep: str, table: str) -> DataFrame:
    """Files of lines with ``sep`` between their fields, as text columns ``names``, which the other jobs take as raw tables.

    The files are registered as ``table`` and left alone. Missing fields and the field ``\\N`` are NULL, fields past the
    last name are ignored, and quote marks are data. With the names in ``RAW_EVENT_COLUMNS`` and a comma, the result is
    what ``clean_events`` and ``type_coordinates`` take.
    """
    parts = F.split("value", re.escape(sep), -1)
    return register_external(spark, table, path, "text").select(
        *[F.when(F.get(parts, i) != NULL_TEXT, F.get(parts, i)).alias(name) for i, name in enumerate(names)]
    )


def read_event_feed(spark: SparkSession, path: str, table: str = "event_feed_lines") -> DataFrame:
    """Tab-separated event files as a typed table; the files are registered as ``table`` and left alone.

    Missing fields and the field ``\\N`` are NULL, fields past the eighth are ignored, and quote marks are data. A
    coordinate or count that is not a plain number is NULL.
    """
    fields = read_fields(spark, path, EVENT_FIELDS, "\t", table)
    return fields.withColumns({
        "latitude": decimal_or_null(F.col("latitude")),
        "longitude": decimal_or_null(F.col("longitude")),
        "fat": F.when(F.col("fat").rlike(r"^[+-]?[0-9]+\z"), F.col("fat").try_cast("int")),
    })


def read_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """Every line of the files under ``path``: ``path``, ``offset`` (its first byte in the file) and ``line``.

    ``folders`` declares columns held in folder names (``name=value``), such as ``"day string"``; they come first.

    Files are split at newlines only, so that each record's length is known; carriage returns are resolved within a
    record. Large files are read in blocks: offsets are summed within each block, then over the blocks of a file, so
    no task sees more than one block. Files must not start with a byte order mark, and one that has only carriage
    returns is a single record.
    """
    schema = ", ".join(filter(None, ["value string", folders]))
    raw = spark.read.schema(schema).option("lineSep", "\n").text(path)
    extra = [c for c in raw.columns if c != "value"]
    records = raw.select(
        *extra, "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), (F.octet_length("value") + 1).cast("long").alias("bytes"),
    )
    blocks = records.groupBy("path", "block").agg(F.sum("bytes").alias("size"))
    starts = blocks.select("path", "block", F.coalesce(F.sum("size").over(
        Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    within = Window.partitionBy("path", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = records.withColumn("within", F.coalesce(F.sum("bytes").over(within), F.lit(0))).join(starts, ["path", "block"])
    text = F.regexp_replace("value", "\r\\z", "")
    lines = placed.select(*extra, "path", (F.col("start") + F.col("within")).alias("first"), text.alias("text")).select(
        "*", F.posexplode(F.split("text", "\r", -1)).alias("n", "line")
    )
    skipped = F.when(F.col("n") > 0, F.octet_length(F.expr("substring_index(text, '\r', n)")) + 1).otherwise(0)
    return lines.select(*extra, "path", (F.col("first") + skipped).alias("offset"), "line")
