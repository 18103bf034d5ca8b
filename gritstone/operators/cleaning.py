"""Cleaning raw conflict-event records into a typed event table.

The raw table holds one delimited record per row with every field as text:
``loc, event_date, year, event_type, actor, latitude, longitude, source,
fatalities``. Header lines recur anywhere in the files, dates come in several
day/month/year spellings, and numbers may be blank or malformed. Cleaning is a
single narrow projection (no shuffle): it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from gritstone.functions.parsing import blank_to, count_or_null, decimal_or_null, dmy_to_date

RAW_EVENT_COLUMNS = [
    "loc", "event_date", "year", "event_type", "actor",
    "latitude", "longitude", "source", "fatalities",
]

CLEAN_EVENT_SCHEMA = StructType([
    StructField("loc", StringType()),
    StructField("event_date", DateType()),
    StructField("event_type", StringType()),
    StructField("actor", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("source", StringType()),
    StructField("fatalities", IntegerType()),
])

HEADER_MARKER = "LOCATION"
UNKNOWN_PLACE = "Unknown"


def drop_header_rows(df: DataFrame, col: str = "loc", marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every row whose ``col`` is exactly ``marker``; NULL rows are kept."""
    return df.filter(~F.col(col).eqNullSafe(marker))


def type_coordinates(raw: DataFrame) -> DataFrame:
    """The raw records with latitude and longitude typed as DOUBLE, the rest as text."""
    return raw.select(
        *[
            decimal_or_null(F.col(c)).alias(c) if c in ("latitude", "longitude") else F.col(c)
            for c in RAW_EVENT_COLUMNS
        ]
    )


def clean_events(raw: DataFrame, pivot: int = 30) -> DataFrame:
    """Typed events: header rows dropped, dates normalised, blank places filled.

    ``fatalities`` stays NULL when unknown (never 0), so monthly totals can tell
    a month with no recorded count from a month with zero deaths.
    """
    return drop_header_rows(raw).select(
        blank_to(F.col("loc"), UNKNOWN_PLACE).alias("loc"),
        dmy_to_date(F.col("event_date"), pivot).alias("event_date"),
        F.col("event_type"),
        F.col("actor"),
        decimal_or_null(F.col("latitude")).alias("latitude"),
        decimal_or_null(F.col("longitude")).alias("longitude"),
        F.col("source"),
        count_or_null(F.col("fatalities")).alias("fatalities"),
    )


def normalized_dates(raw: DataFrame, col: str = "event_date", pivot: int = 30) -> DataFrame:
    """Each distinct non-NULL raw date text with the DATE it normalises to."""
    return (
        raw.select(F.col(col).alias("raw_date"))
        .filter(F.col("raw_date").isNotNull())
        .distinct()
        .select("raw_date", dmy_to_date(F.col("raw_date"), pivot).alias("iso_date"))
    )


# The six source names not trusted by default: empty text and five outlets.
DEFAULT_SOURCE_DENYLIST = (
    "",
    "Daily Rumour Wire",
    "Kavo Street Press",
    '"""http://tips.example/3-sightings"',
    "Morning Echo (Tarvel)",
    "Regional Newsline Service",
)


def flag_trusted_sources(
    df: DataFrame, col: str = "source", denylist=DEFAULT_SOURCE_DENYLIST, out: str = "trusted"
) -> DataFrame:
    """``no`` for a NULL source or an exact (case-sensitive) denylist match, else ``yes``."""
    c = F.col(col)
    untrusted = c.isNull() | c.isin(list(denylist))
    return df.withColumn(out, F.when(untrusted, F.lit("no")).otherwise(F.lit("yes")))
