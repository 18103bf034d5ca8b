"""Web request log jobs: registering the log, per-request derivations, the
IP-to-country join and per-country counts.

Skew: one client IP may carry a large share of all requests. Jobs that only
need counts reduce the log to one row per (ip, day) or per ip before joining,
with a map-side partial aggregate, so the hot IP never reaches a join as
millions of rows. The join that must return every request pair
(``weblog_with_country``) broadcasts the lookup when its size is proven
small, and otherwise shuffles with adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gritstone.functions.parsing import strict_iso_date
from gritstone.operators.joins import join_lookup
from gritstone.session import output_path
from gritstone.sources.tables import create_table_as, load, register_external, table_path, write_by_key, write_delimited

WEBLOG = "weblog_entries"
LOOKUP = "ip_countries"
WEBLOG_COLUMNS = ["md5", "url", "request_date", "request_time", "ip"]


def weblog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the request log as a table over its files (nothing copied or deleted)."""
    return register_external(spark, WEBLOG, table_path(data_dir, WEBLOG)).select(*WEBLOG_COLUMNS)


def weblog_url_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's URL, date, time and URL length in characters, stored as a table."""
    log = load(spark, data_dir, WEBLOG)
    result = log.select("url", "request_date", "request_time", F.length("url").cast("int").alias("url_length"))
    return create_table_as(result, "weblog_url_lengths")


def weblog_request_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<date>_<time>`` per request; a NULL part is skipped with its separator."""
    log = load(spark, data_dir, WEBLOG)
    return log.select(F.concat_ws("_", "request_date", "request_time").alias("request_stamp"))


def with_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every request paired with every lookup row of the same IP text."""
    return join_lookup(log.filter(F.col("ip").isNotNull()), lookup.filter(F.col("ip").isNotNull()), "ip", "inner")


def weblog_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, WEBLOG)
    lookup = load(spark, data_dir, LOOKUP).select("ip", "country")
    return with_country(log, lookup).select(*WEBLOG_COLUMNS, "country")


def count_by_country(lookup: DataFrame) -> DataFrame:
    return lookup.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("counts"))


def country_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows per country, written as tab-separated text lines."""
    counts = count_by_country(load(spark, data_dir, LOOKUP))
    write_delimited(counts, output_path(spark, "country_ip_counts"))
    return counts


def country_named_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows per country (blank or NULL as ``Unknown``), one output folder per country."""
    lookup = load(spark, data_dir, LOOKUP)
    key = F.when(F.col("country").isNull() | (F.col("country") == ""), F.lit("Unknown")).otherwise(F.col("country"))
    counts = count_by_country(lookup.select(key.alias("country")))
    write_by_key(counts, "country", output_path(spark, "country_named_outputs"))
    return counts


def lookup_pairs(lookup: DataFrame) -> DataFrame:
    """Distinct (ip, country) pairs with both known."""
    return lookup.filter(F.col("ip").isNotNull() & F.col("country").isNotNull()).select("ip", "country").distinct()


def daily_country_requests(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests and distinct IPs per (country, day), pre-reduced to one row per (ip, day)."""
    per_ip_day = log.filter(F.col("ip").isNotNull()).groupBy("ip", "request_date").agg(
        F.count(F.lit(1)).alias("k")
    )
    joined = join_lookup(per_ip_day, lookup_pairs(lookup), "ip", "inner")
    return joined.groupBy("country", "request_date").agg(
        F.sum("k").cast("long").alias("requests"), F.count(F.lit(1)).cast("long").alias("distinct_ips")
    )


def country_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_country_requests(load(spark, data_dir, WEBLOG), load(spark, data_dir, LOOKUP))


def approx_distinct_ips_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per country (HyperLogLog++, relative error ``rsd``).

    Requests are first reduced to their distinct IPs, and the estimate per
    country is a mergeable sketch, so no exact distinct set is ever built.
    """
    log = load(spark, data_dir, WEBLOG)
    ips = log.filter(F.col("ip").isNotNull()).select("ip").distinct()
    joined = join_lookup(ips, lookup_pairs(load(spark, data_dir, LOOKUP)), "ip", "inner")
    return joined.groupBy("country").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips"))


def sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client: requests with at most ``gap_seconds`` between one and the next.

    Requests without a client or a real date and time are left out. Only the distinct seconds at which a client came
    are put in order, so that one with very many requests is still a short list. Requests then take their visit from
    that list and are counted per page first, so that neither a busy client nor a long visit is gathered in one place.
    """
    clock = F.col("request_time")
    seconds = F.unix_date(strict_iso_date(F.col("request_date"))).cast("long") * 86400 + (
        F.substring(clock, 1, 2).try_cast("int") * 3600 + F.substring(clock, 4, 2).try_cast("int") * 60 + F.substring(clock, 7, 2).try_cast("int")
    )
    requests = (
        log.where(F.trim("ip") != "").where(clock.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"))
        .select("ip", "url", seconds.alias("t")).where("t is not null")
    )
    client = Window.partitionBy("ip").orderBy("t")
    quiet = F.col("t") - F.lag("t").over(client)
    times = (
        requests.select("ip", "t").distinct()
        .withColumn("opens", F.when(quiet.isNull() | (quiet > gap_seconds), F.col("t")))
        .select("ip", "t", F.last("opens", ignorenulls=True).over(client).alias("session"))
    )
    pages = requests.join(times, ["ip", "t"]).groupBy("ip", "session", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    visits = pages.groupBy("ip", "session").agg(
        F.sum("n").alias("requests"), F.count("url").alias("urls"),
        F.min(F.struct("first", "url")).alias("entry"), F.max(F.struct("last", "url")).alias("exit"),
    )
    return visits.select(
        "ip", _stamp(F.col("session")).alias("session_start"), _stamp(F.col("exit.last")).alias("session_end"),
        (F.col("exit.last") - F.col("session")).alias("seconds"), "requests", "urls",
        F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"),
    )


def _stamp(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of seconds since 1970, in no time zone."""
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")


def weblog_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits, ended by more than 30 quiet minutes."""
    return sessions(load(spark, data_dir, WEBLOG))


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

WEBLOG_LOAD_SQL = "SELECT md5, url, request_date, request_time, ip FROM weblog_entries"

WEBLOG_URL_LENGTHS_SQL = (
    "SELECT url, request_date, request_time, CAST(length(url) AS INT) AS url_length FROM weblog_entries"
)

WEBLOG_REQUEST_STAMPS_SQL = "SELECT concat_ws('_', request_date, request_time) AS request_stamp FROM weblog_entries"

WEBLOG_WITH_COUNTRY_SQL = """
SELECT w.md5, w.url, w.request_date, w.request_time, w.ip, c.country
FROM weblog_entries w JOIN ip_countries c ON w.ip = c.ip
"""

COUNTRY_IP_COUNTS_SQL = "SELECT country, count(*) AS counts FROM ip_countries GROUP BY country"

COUNTRY_NAMED_OUTPUTS_SQL = """
SELECT CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country, count(*) AS counts
FROM ip_countries GROUP BY 1
"""

COUNTRY_DAILY_REQUESTS_SQL = """
WITH p AS (SELECT DISTINCT ip, country FROM ip_countries WHERE ip IS NOT NULL AND country IS NOT NULL)
SELECT p.country, w.request_date, count(*) AS requests, count(DISTINCT w.ip) AS distinct_ips
FROM weblog_entries w JOIN p ON w.ip = p.ip
GROUP BY p.country, w.request_date
"""

DISTINCT_IPS_BY_COUNTRY_SQL = """
WITH p AS (SELECT DISTINCT ip, country FROM ip_countries WHERE ip IS NOT NULL AND country IS NOT NULL)
SELECT p.country, CAST(count(DISTINCT w.ip) AS DOUBLE) AS distinct_ips
FROM weblog_entries w JOIN p ON w.ip = p.ip
GROUP BY p.country
"""

STREAM_COUNTRY_COUNTS_SQL = """
SELECT c.country, count(*) AS requests FROM weblog_entries w JOIN ip_countries c ON w.ip = c.ip GROUP BY c.country
"""

WEBLOG_SESSIONS_SQL = r"""
WITH r AS (
  SELECT ip, url, request_date || ' ' || request_time AS stamp,
         epoch(try_strptime(request_date || ' ' || request_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS t
  FROM weblog_entries
  WHERE trim(ip) <> '' AND regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(request_time, '[0-9]{2}:[0-9]{2}:[0-5][0-9]')
), o AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM r WHERE t IS NOT NULL
), s AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT ip, min(stamp) AS session_start, max(stamp) AS session_end, max(t) - min(t) AS seconds, count(*) AS requests,
       count(DISTINCT url) AS urls, first(url ORDER BY t, url) AS entry_url, last(url ORDER BY t, url) AS exit_url
FROM s GROUP BY ip, session
"""
