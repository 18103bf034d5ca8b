"""Conflict-event jobs over the raw ``incident_reports`` table.

Each job takes ``(spark, data_dir)`` plus its parameters and returns a
DataFrame. Jobs that keep their result (the clean table, the longest-gap table,
the birthday join) store it in the catalog and return the stored table.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables
registered as views; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.functions.parsing import month_day_of_text, strict_iso_date
from gritstone.operators import cleaning, timeseries
from gritstone.operators.episodes import episodes
from gritstone.session import cut_lineage
from gritstone.sources.tables import create_table_as, load, overwrite_table, register_external, table_path

CLEAN_TABLE = "clean_incident_reports"
LONGEST_GAP_TABLE = "longest_quiet_periods"
BIRTHDAY_TABLE = "birthday_events"
RAW_TABLE = "incident_reports"


def clean_events_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned events, computed lazily from the raw table (not stored)."""
    return cleaning.clean_events(load(spark, data_dir, RAW_TABLE))


def clean_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reports and overwrite the stored clean event table."""
    return overwrite_table(clean_events_df(spark, data_dir), CLEAN_TABLE, cleaning.CLEAN_EVENT_SCHEMA)


def typed_incident_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table over its files, then read it with typed coordinates."""
    raw = register_external(spark, RAW_TABLE, table_path(data_dir, RAW_TABLE))
    return cleaning.type_coordinates(raw)


def normalize_event_dates(spark: SparkSession, data_dir: str, pivot: int = 30) -> DataFrame:
    return cleaning.normalized_dates(load(spark, data_dir, RAW_TABLE), "event_date", pivot)


def regains_timeline(spark: SparkSession, data_dir: str, needle: str = "regains") -> DataFrame:
    return timeseries.event_timeline(clean_events_df(spark, data_dir), needle=needle)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.event_gaps(clean_events_df(spark, data_dir))


def longest_quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest gap between consecutive events per location, stored as a table."""
    result = timeseries.longest_gap(clean_events_df(spark, data_dir))
    schema = result.schema
    return overwrite_table(result, LONGEST_GAP_TABLE, schema)


def monthly_fatality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_totals(clean_events_df(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str, as_of=dt.date(2013, 1, 1), k: int = 20) -> DataFrame:
    return timeseries.recent_events(clean_events_df(spark, data_dir), as_of, k)


def location_sorted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = clean_events_df(spark, data_dir).filter(F.col("event_date").isNotNull())
    return timeseries.sort_within_groups(
        events.select("loc", "event_date", "event_type"), "loc", ("event_date", "event_type")
    ).select("loc", "pos", "event_date", "event_type")


def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that lie close together in place and time as episodes, with span, size and deaths."""
    return episodes(clean_events_df(spark, data_dir))


def trusted_source_flags(spark: SparkSession, data_dir: str, denylist=cleaning.DEFAULT_SOURCE_DENYLIST) -> DataFrame:
    events = clean_events_df(spark, data_dir).select("loc", "event_date", "source")
    return cleaning.flag_trusted_sources(events, "source", denylist)


def location_activity_summary(spark: SparkSession, data_dir: str, needle: str = "regains") -> DataFrame:
    """Per location: event counts, first and last dates, fatalities and regain events."""
    events = clean_events_df(spark, data_dir)
    return events.groupBy("loc").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_date").alias("dated"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.sum(F.col("fatalities").cast("long")).alias("fatalities"),
        F.count_if(F.col("event_type").contains(needle)).alias("regains"),
    )


def gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile gap per location (see ``timeseries.gap_percentiles``)."""
    return timeseries.gap_percentiles(clean_events_df(spark, data_dir)).select(
        "loc", F.col("gaps").cast("long").alias("gaps"),
        F.col("p50_days").cast("int").alias("p50_days"), F.col("p90_days").cast("int").alias("p90_days"),
    )


def heavy_hitter_sources(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Sources behind at least ``phi`` of all events with a known source.

    The per-source counts are a partial aggregate, so they cost one small
    shuffle of per-task tallies; the counts returned are exact, which meets
    any error bound. The total is fetched first as a single number.
    """
    events = clean_events_df(spark, data_dir).filter(F.col("source").isNotNull())
    counts = events.groupBy("source").agg(F.count(F.lit(1)).alias("approx_events"))
    total = counts.agg(F.sum("approx_events")).head()[0] or 0
    return counts.filter(F.col("approx_events") >= F.lit(phi * total)).select(
        "source", F.col("approx_events").cast("double").alias("approx_events")
    )


# ---- joins with the yearly holiday and notable-people tables ---------------


def holiday_matches(events: DataFrame, holidays: DataFrame) -> DataFrame:
    """Events joined to holidays on MM-dd of the event date.

    The holiday table is a fixed calendar list (at most one row per day of the
    year and description), so Spark broadcasts it by its size and the event side is not shuffled.
    """
    md = F.date_format(F.col("event_date"), "MM-dd")
    return events.filter(F.col("event_date").isNotNull()).join(
        holidays, md == holidays["yearly_date"], "inner"
    )


def holiday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = clean_events_df(spark, data_dir)
    holidays = load(spark, data_dir, "yearly_holidays")
    return holiday_matches(events, holidays).select("event_date", "event_type", "description")


def holiday_fatality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holiday row: matching events and their fatalities.

    Events are first reduced to one row per month-day (at most 366 rows), so
    the holiday join works on a tiny table.
    """
    events = clean_events_df(spark, data_dir).filter(F.col("event_date").isNotNull())
    per_day = events.groupBy(F.date_format("event_date", "MM-dd").alias("md")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("fatalities").cast("long")).alias("fatalities")
    )
    holidays = load(spark, data_dir, "yearly_holidays")
    return holidays.join(F.broadcast(per_day), holidays["yearly_date"] == per_day["md"], "left").select(
        "yearly_date", "description",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.col("fatalities").cast("long").alias("fatalities"),
    )


def _event_month_day(events: DataFrame) -> DataFrame:
    text = F.date_format("event_date", "yyyy-MM-dd")
    return events.withColumn("md", F.when(F.length(text) >= 6, month_day_of_text(text)))


def _person_month_day(people: DataFrame) -> DataFrame:
    md = month_day_of_text(F.col("birthday"))
    return people.withColumn("md", F.when(F.length("birthday") >= 6, md))


def birthday_events(spark: SparkSession, data_dir: str, salt: int = 64) -> DataFrame:
    """Full outer join of events and people on month-day, stored as a table.

    The result has a row for each event and person of one month-day, so it grows with the product of both tables.
    Events of one date and type are equal here: they are joined as one row with a count and multiplied last, person by
    person. Equal values then follow each other, and the stored columns take little more than one entry a run.

    The join key has at most 366 values. People take one of ``salt`` buckets, so that no month-day has to lie in one
    task; each bucket gets all counted events. What matches nothing is found apart, so it appears exactly once.
    """
    counted = cut_lineage(timeseries.counted_in_chunks(_event_month_day(clean_events_df(spark, data_dir)), ["event_date", "event_type", "md"]))
    people = _person_month_day(load(spark, data_dir, "notable_people")).select(
        "name", F.col("description").alias("pers_desc"), "birthday", "md"
    )
    # A fixed number of partitions: the rows that a task makes show only after the join, in no size that Spark could merge by.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ppl = people.withColumn("_s", F.pmod(F.xxhash64("name", "pers_desc", "birthday"), F.lit(salt)).cast("int")).repartition(parts, "md", "_s")
    ev = counted.join(people.select("md").distinct(), "md", "left_semi").withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    columns = ["event_date", "event_type", "name", "pers_desc", "birthday"]
    matched = ppl.join(ev.hint("merge"), ["md", "_s"]).select(*columns, "copies")
    unmatched_events = counted.join(people.select("md").distinct(), "md", "left_anti").select(
        "event_date", "event_type", *[F.lit(None).cast("string").alias(c) for c in columns[2:]], "copies"
    )
    unmatched_people = people.join(counted.select("md").distinct(), "md", "left_anti").select(
        F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("event_type"), *columns[2:],
    )
    repeated = matched.unionByName(unmatched_events).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
    return create_table_as(repeated.unionByName(unmatched_people), BIRTHDAY_TABLE)


def birthday_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct (name, birthday): events on that month-day and the first year. A birthday that is no real date
    matches none."""
    events = _event_month_day(clean_events_df(spark, data_dir).filter(F.col("event_date").isNotNull()))
    per_day = events.groupBy("md").agg(
        F.count(F.lit(1)).alias("events"), F.min(F.year("event_date")).alias("first_year")
    )
    people = load(spark, data_dir, "notable_people").filter(F.col("name").isNotNull()).select("name", "birthday").distinct()
    people = people.withColumn("md", F.date_format(strict_iso_date(F.col("birthday")), "MM-dd"))
    return people.join(F.broadcast(per_day), "md", "left").select(
        "name", "birthday",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.col("first_year").cast("int").alias("first_year"),
    )


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

# Day/month/year text ({c}) to a DATE: three digit parts, month >= 13 swaps
# with the day, two-digit years pivot at 30, other year lengths give NULL.
DMY_DATE_SQL = r"""
CASE WHEN regexp_full_match({c}, '[0-9]+/[0-9]+/[0-9]+') THEN
  TRY_CAST(try_strptime(printf('%04d-%02d-%02d',
    CASE WHEN length(split_part({c}, '/', 3)) = 4 THEN TRY_CAST(split_part({c}, '/', 3) AS INT)
         WHEN length(split_part({c}, '/', 3)) = 2 AND TRY_CAST(split_part({c}, '/', 3) AS INT) <= 30
           THEN 2000 + TRY_CAST(split_part({c}, '/', 3) AS INT)
         WHEN length(split_part({c}, '/', 3)) = 2 THEN 1900 + TRY_CAST(split_part({c}, '/', 3) AS INT)
    END,
    CASE WHEN TRY_CAST(split_part({c}, '/', 2) AS INT) >= 13 THEN TRY_CAST(split_part({c}, '/', 1) AS INT)
         ELSE TRY_CAST(split_part({c}, '/', 2) AS INT) END,
    CASE WHEN TRY_CAST(split_part({c}, '/', 2) AS INT) >= 13 THEN TRY_CAST(split_part({c}, '/', 2) AS INT)
         ELSE TRY_CAST(split_part({c}, '/', 1) AS INT) END
  ), '%Y-%m-%d') AS DATE)
END"""

CLEAN_EVENTS_SQL = r"""
SELECT
  CASE WHEN loc IS NULL OR loc = '' THEN 'Unknown' ELSE loc END AS loc,
  """ + DMY_DATE_SQL.format(c="event_date") + r""" AS event_date,
  event_type, actor,
  CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
  source,
  CASE WHEN regexp_full_match(trim(fatalities), '[0-9]+') THEN TRY_CAST(trim(fatalities) AS INT) END AS fatalities
FROM incident_reports
WHERE loc IS DISTINCT FROM 'LOCATION'
"""

CLEAN_INCIDENT_REPORTS_SQL = CLEAN_EVENTS_SQL

GAPS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
o AS (SELECT loc, event_date,
        lag(event_date) OVER (PARTITION BY loc ORDER BY event_date) AS prev
      FROM clean WHERE event_date IS NOT NULL)
SELECT loc, prev AS start_date, event_date AS end_date, CAST(event_date - prev AS INT) AS days
FROM o WHERE prev IS NOT NULL
"""

LONGEST_QUIET_PERIODS_SQL = f"""
WITH g AS ({GAPS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY loc ORDER BY days DESC, start_date) AS rn FROM g)
SELECT loc, start_date, end_date, days FROM r WHERE rn = 1
"""

REGAINS_TIMELINE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT loc,
  coalesce(string_agg(CASE WHEN event_type LIKE '%regains%' AND event_date IS NOT NULL
                      THEN strftime(event_date, '%Y-%m-%d') END, ',' ORDER BY event_date), '') AS regain_dates,
  count(CASE WHEN event_type LIKE '%regains%' AND event_date IS NOT NULL THEN 1 END) AS n_regains
FROM clean GROUP BY loc
"""

MONTHLY_FATALITY_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT strftime(event_date, '%Y-%b') AS year_month,
       coalesce(CAST(sum(fatalities) AS VARCHAR), 'Unknown') AS total
FROM clean WHERE event_date IS NOT NULL GROUP BY 1
"""

RECENT_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT event_type, event_date, CAST(DATE '2013-01-01' - event_date AS INT) AS days_since
FROM clean WHERE event_date IS NOT NULL
ORDER BY event_date DESC, event_type ASC NULLS LAST LIMIT 20
"""

LOCATION_SORTED_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT loc, CAST(row_number() OVER (PARTITION BY loc ORDER BY event_date, event_type NULLS LAST) AS INT) AS pos,
       event_date, event_type
FROM clean WHERE event_date IS NOT NULL
"""

NORMALIZE_EVENT_DATES_SQL = (
    "SELECT event_date AS raw_date, " + DMY_DATE_SQL.format(c="event_date") + " AS iso_date "
    "FROM (SELECT DISTINCT event_date FROM incident_reports WHERE event_date IS NOT NULL)"
)

TRUSTED_SOURCE_FLAGS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT loc, event_date, source,
  CASE WHEN source IS NULL OR source IN ('', 'Daily Rumour Wire', 'Kavo Street Press',
       '\"\"\"http://tips.example/3-sightings\"', 'Morning Echo (Tarvel)', 'Regional Newsline Service')
       THEN 'no' ELSE 'yes' END AS trusted
FROM clean
"""

LOCATION_ACTIVITY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT loc, count(*) AS events, count(event_date) AS dated, min(event_date) AS first_date,
       max(event_date) AS last_date, CAST(sum(fatalities) AS BIGINT) AS fatalities,
       count(CASE WHEN event_type LIKE '%regains%' THEN 1 END) AS regains
FROM clean GROUP BY loc
"""

HOLIDAY_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT e.event_date, e.event_type, h.description
FROM clean e JOIN yearly_holidays h ON strftime(e.event_date, '%m-%d') = h.yearly_date
WHERE e.event_date IS NOT NULL
"""

HOLIDAY_FATALITY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT h.yearly_date, h.description, count(e.event_date) AS events, CAST(sum(e.fatalities) AS BIGINT) AS fatalities
FROM yearly_holidays h LEFT JOIN clean e
  ON e.event_date IS NOT NULL AND strftime(e.event_date, '%m-%d') = h.yearly_date
GROUP BY h.yearly_date, h.description
"""

BIRTHDAY_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
e AS (SELECT event_date, event_type, substr(strftime(event_date, '%Y-%m-%d'), 6) AS md FROM clean),
p AS (SELECT name, description AS pers_desc, birthday,
             CASE WHEN length(birthday) >= 6 THEN substr(birthday, 6) END AS md FROM notable_people)
SELECT e.event_date, e.event_type, p.name, p.pers_desc, p.birthday
FROM e FULL OUTER JOIN p ON e.md = p.md
"""

BIRTHDAY_MATCH_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
e AS (SELECT event_date, substr(strftime(event_date, '%Y-%m-%d'), 6) AS md FROM clean WHERE event_date IS NOT NULL),
p AS (SELECT DISTINCT name, birthday FROM notable_people WHERE name IS NOT NULL)
SELECT p.name, p.birthday, count(e.event_date) AS events, CAST(min(year(e.event_date)) AS INT) AS first_year
FROM p LEFT JOIN e ON try_strptime(p.birthday, '%Y-%m-%d') IS NOT NULL AND substr(p.birthday, 6) = e.md
GROUP BY p.name, p.birthday
"""

APPROX_GAP_PERCENTILES_SQL = f"""
WITH g AS ({GAPS_SQL}),
r AS (SELECT loc, days, row_number() OVER (PARTITION BY loc ORDER BY days) AS rk, count(*) OVER (PARTITION BY loc) AS g FROM g)
SELECT loc, max(g) AS gaps,
  CAST(max(CASE WHEN rk = CAST(ceil(0.5 * g) AS BIGINT) THEN days END) AS INT) AS p50_days,
  CAST(max(CASE WHEN rk = CAST(ceil(0.9 * g) AS BIGINT) THEN days END) AS INT) AS p90_days
FROM r GROUP BY loc
"""

TYPED_INCIDENT_SCAN_SQL = r"""
SELECT loc, event_date, year, event_type, actor,
  CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
  source, fatalities
FROM incident_reports
"""
