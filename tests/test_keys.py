"""Row keys, rejects and date parsing on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gritstone.functions.keys import key_parts, reverse_time, with_key_columns
from gritstone.functions.parsing import dmy_to_date
from gritstone.operators import ingest
from gritstone.operators.ingest import bucket_of


def _keys(spark, rows):
    df = spark.createDataFrame(rows, "lat string, lon string, dtg string")
    return {(r.lat, r.lon, r.dtg): r for r in with_key_columns(df).collect()}


def test_zorder_values(spark):
    cases = {
        ("33.22", "44.55"): "1123342525",
        ("33", "44.55"): "1123340505",
        ("33.1234", "44.56"): "11233415263040",
        ("-90.11", "44.56"): "0103041516",
        ("33.55", "66.77"): "1125365757",
        ("33.05", "44"): "11233450",  # leading fraction zeros are lost: 33.05 keys as 33.5
        ("-0.5", "0"): "00990050",  # -0 is 0, so -0.5 keys as 0.5
    }
    keys = _keys(spark, [(a, b, "2012-03-13") for a, b in cases])
    for (lat, lon), want in cases.items():
        assert keys[(lat, lon, "2012-03-13")].zorder == want, (lat, lon)


def test_reverse_time_and_row_key(spark):
    keys = _keys(spark, [("33.55", "66.77", "2012-03-13"), ("1", "1", "2012-05-23")])
    assert keys[("33.55", "66.77", "2012-03-13")].reverse_time == 9223370705257975807
    assert keys[("1", "1", "2012-05-23")].reverse_time == 9223370699123575807
    assert keys[("33.55", "66.77", "2012-03-13")].row_id == "1125365757_9223370705257975807"
    df = spark.createDataFrame([("2012-03-13",)], "d string")
    assert df.select(reverse_time(F.col("d"))).first()[0] == 9223370705257975807


def test_reject_reasons_in_order(spark):
    cases = {
        ("98.22", "33.44", "2012-01-01"): "latitude out of range",
        ("78.22", "-91.44", "2012-01-01"): "longitude out of range",
        ("332.22.33", "1", "2012-01-01"): "latitude malformed",
        ("33.22a", "1", "2012-01-01"): "latitude non-numeric",
        ("1o.22", "1", "2012-01-01"): "latitude non-numeric",
        ("", "1", "2012-01-01"): "latitude non-numeric",
        ("1", "2.3.4", "201a-22-22"): "longitude malformed",
        ("1", "2", "201a-22-22"): "date invalid",
        ("1", "2", "2012-1-5"): "date invalid",
        ("1", "2", "2009-02-30"): "date invalid",
        ("1", "2", "1969-12-31"): "date invalid",
        ("1", "2.99999999999", "2012-01-01"): "longitude non-numeric",
        ("98.abc", "1", "2012-01-01"): "latitude out of range",
        ("99999999999.5", "1", "2012-01-01"): "latitude out of range",
        ("33..", "1", "2012-01-01"): "latitude malformed",
        ("33\n", "1", "2012-01-01"): "latitude non-numeric",
        ("33.", "2", "2012-01-01"): None,
        ("1", "2", "2012-01-01"): None,
    }
    keys = _keys(spark, list(cases))
    for k, want in cases.items():
        assert keys[k].reason == want, k
        assert (keys[k].row_id is None) == (want is not None), k


def test_key_parts_is_null_safe(spark):
    df = spark.createDataFrame([(None, None, None)], "lat string, lon string, dtg string")
    r = df.select(key_parts(F.col("lat"), F.col("lon"), F.col("dtg")).alias("k")).first().k
    assert r.row_id is None and r.reason == "latitude non-numeric"


def test_day_month_year_dates(spark):
    cases = {
        "1/2/97": dt.date(1997, 2, 1),
        "5/6/30": dt.date(2030, 6, 5),
        "5/6/31": dt.date(1931, 6, 5),
        "3/25/2010": dt.date(2010, 3, 25),
        "31/2/2005": None,
        "2005-02-01": None,
        "1/2/997": None,
        "": None,
        "1/2": None,
        "12/3/04": dt.date(2004, 3, 12),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.d for r in df.select("raw", dmy_to_date(F.col("raw")).alias("d")).collect()}
    assert got == cases


def test_bucket_among_very_many_splits(spark):
    splits = [f"{n:06d}" for n in range(1, 200_001, 2)]
    keys = ["", "000001", "000002", "099999", "1", "199999", "199999a", "é", None]
    rows = spark.createDataFrame([(key,) for key in keys], "key string")
    for points in (splits, splits[:1], splits[:6], ['a"\\', "é", "\U0001f600"], []):
        got = [r.n for r in rows.select(bucket_of(F.col("key"), points).alias("n")).collect()]
        assert got == [sum(p.encode() < key.encode() for p in points) if key is not None else 0 for key in keys]


def kept_keys(spark, rows):
    lines = spark.createDataFrame(rows, "file string, offset long, line string")
    return ingest.keep_one_per_key(ingest.classify_lines(lines))


def test_lines_without_a_key_count_in_no_bucket(spark):
    def line(lat, dtg="2005-11-27", loc="Here"):
        return "\t".join([loc, dtg, "type", "atr", lat, "14.5", "src", "1"])

    key = "11002415_9223370903805175807"
    kept = kept_keys(spark, [
        ("f", 5, line("12.1", loc="later")), ("f", 1, line("12.1")), ("g", 0, line("12.1")), ("f", 2, line("95")), ("f", 3, line("12.1", "2005-02-30")),
        ("f", 4, "too\tshort"), ("f", 6, ""), ("f", 7, None), ("f", 8, line("12.1", "1969-12-31")),
    ])
    assert [(r.row_id, r.file, r.offset, r.loc, r.copies) for r in kept.collect()] == [(key, "f", 1, "Here", 3)]
    assert sorted(map(tuple, ingest.bucket_summary(kept, ["0", "2"]).collect())) == [(0, 0, None, None), (1, 1, key, key), (2, 0, None, None)]
    assert ingest.bucket_summary(kept, []).collect() == [(0, 1, key, key)]
    nothing = kept_keys(spark, [("f", 0, "too\tshort")])
    assert sorted(map(tuple, ingest.bucket_summary(nothing, ["0"]).collect())) == [(0, 0, None, None), (1, 0, None, None)]


def test_bucket_counts_build_each_key_once(spark):
    plan = ingest.bucket_summary(kept_keys(spark, [("f", 0, "a line")]), ["0", "2"])._jdf.queryExecution().optimizedPlan().toString()
    assert sum("zip_with" in step for step in plan.splitlines()) == 1
