"""Visits of web clients: odd requests, and how often requests are shuffled."""

from __future__ import annotations

from gritstone.plans.weblogs import sessions

SCHEMA = "ip string, url string, request_date string, request_time string"


def test_visits_of_odd_requests(spark):
    log = spark.createDataFrame([
        # Over midnight, with a request twice, exactly the gap and then one second more.
        ("a", "/x", "2011-12-31", "23:50:00"), ("a", "/x", "2011-12-31", "23:50:00"), ("a", "/Z", "2011-12-31", "23:50:00"),
        ("a", "/x", "2012-01-01", "00:20:00"), ("a", "/y", "2012-01-01", "00:50:01"),
        # Pages without a name count as requests, not as pages.
        ("b", None, "1969-12-31", "23:59:59"), ("b", "/x", "1970-01-01", "00:00:00"), ("b", None, "1970-01-01", "00:00:00"),
        # A space belongs to the client's name.
        ("b ", "/x", "0001-01-01", "00:00:00"),
        (None, "/x", "2012-01-01", "00:00:00"), ("  ", "/x", "2012-01-01", "00:00:00"), ("c", "/x", None, "00:00:00"),
        ("c", "/x", "2012-02-30", "00:00:00"), ("c", "/x", "2012-01-01", "24:00:00"), ("c", "/x", "2012-01-01", None),
    ], SCHEMA)
    assert sorted(map(tuple, sessions(log).collect())) == [
        ("a", "2011-12-31 23:50:00", "2012-01-01 00:20:00", 1800, 4, 2, "/Z", "/x"),
        ("a", "2012-01-01 00:50:01", "2012-01-01 00:50:01", 0, 1, 1, "/y", "/y"),
        ("b", "1969-12-31 23:59:59", "1970-01-01 00:00:00", 1, 3, 1, None, "/x"),
        ("b ", "0001-01-01 00:00:00", "0001-01-01 00:00:00", 0, 1, 1, "/x", "/x"),
    ]
    assert sessions(log.limit(0)).collect() == []


def test_pages_are_shuffled_three_times(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sessions(spark.createDataFrame([("a", "/x", "2012-01-01", "00:00:00")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # To join each with its visit, to count them by page and to sum pages up; three more for the times alone.
    assert plan.count("Exchange hashpartitioning") == 6
