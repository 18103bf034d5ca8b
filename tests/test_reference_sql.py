"""Every job with a plain-SQL statement of its result matches DuckDB on the
same tables, on the smallest data set and on the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from raw_tables import data_root, duck
from gritstone.plans import cells, events, graph, ingest, text, weblogs
from gritstone.streaming import jobs as streaming
from rows import assert_same, duck_bag, spark_bag

CASES = {
    "clean_incident_reports": (events.clean_incident_reports, events.CLEAN_INCIDENT_REPORTS_SQL),
    "typed_incident_scan": (events.typed_incident_scan, events.TYPED_INCIDENT_SCAN_SQL),
    "normalize_event_dates": (events.normalize_event_dates, events.NORMALIZE_EVENT_DATES_SQL),
    "regains_timeline": (events.regains_timeline, events.REGAINS_TIMELINE_SQL),
    "event_gaps": (events.event_gaps, events.GAPS_SQL),
    "longest_quiet_periods": (events.longest_quiet_periods, events.LONGEST_QUIET_PERIODS_SQL),
    "monthly_fatality_totals": (events.monthly_fatality_totals, events.MONTHLY_FATALITY_TOTALS_SQL),
    "recent_events": (events.recent_events, events.RECENT_EVENTS_SQL),
    "location_sorted_events": (events.location_sorted_events, events.LOCATION_SORTED_EVENTS_SQL),
    "trusted_source_flags": (events.trusted_source_flags, events.TRUSTED_SOURCE_FLAGS_SQL),
    "location_activity_summary": (events.location_activity_summary, events.LOCATION_ACTIVITY_SUMMARY_SQL),
    "holiday_events": (events.holiday_events, events.HOLIDAY_EVENTS_SQL),
    "holiday_fatality_summary": (events.holiday_fatality_summary, events.HOLIDAY_FATALITY_SUMMARY_SQL),
    "birthday_events": (events.birthday_events, events.BIRTHDAY_EVENTS_SQL),
    "birthday_match_counts": (events.birthday_match_counts, events.BIRTHDAY_MATCH_COUNTS_SQL),
    "gap_percentiles": (events.gap_percentiles, events.APPROX_GAP_PERCENTILES_SQL),
    "field_value_counts": (ingest.field_value_counts, ingest.FIELD_VALUE_COUNTS_SQL),
    "weblog_load": (weblogs.weblog_load, weblogs.WEBLOG_LOAD_SQL),
    "weblog_url_lengths": (weblogs.weblog_url_lengths, weblogs.WEBLOG_URL_LENGTHS_SQL),
    "weblog_request_stamps": (weblogs.weblog_request_stamps, weblogs.WEBLOG_REQUEST_STAMPS_SQL),
    "weblog_with_country": (weblogs.weblog_with_country, weblogs.WEBLOG_WITH_COUNTRY_SQL),
    "country_ip_counts": (weblogs.country_ip_counts, weblogs.COUNTRY_IP_COUNTS_SQL),
    "country_named_outputs": (weblogs.country_named_outputs, weblogs.COUNTRY_NAMED_OUTPUTS_SQL),
    "country_daily_requests": (weblogs.country_daily_requests, weblogs.COUNTRY_DAILY_REQUESTS_SQL),
    "line_tokens": (text.line_tokens, text.LINE_TOKENS_SQL),
    "line_ngrams": (text.line_ngrams, text.LINE_NGRAMS_SQL),
    "ngram_frequencies": (text.ngram_frequencies, text.NGRAM_FREQUENCIES_SQL),
    "keyword_line_matches": (text.keyword_line_matches, text.KEYWORD_LINE_MATCHES_SQL),
    "keyword_match_counts": (text.keyword_match_counts, text.KEYWORD_MATCH_COUNTS_SQL),
    "zorder_keys": (ingest.zorder_keys, ingest.ZORDER_KEYS_SQL),
    "reverse_time_keys": (ingest.reverse_time_keys, ingest.REVERSE_TIME_KEYS_SQL),
    "event_row_keys": (ingest.event_row_keys, ingest.EVENT_ROW_KEYS_SQL),
    "key_rejects": (ingest.key_rejects, ingest.KEY_REJECTS_SQL),
    "malformed_ingest_lines": (ingest.malformed_ingest_lines, ingest.MALFORMED_INGEST_LINES_SQL),
    "dedupe_row_keys": (ingest.dedupe_row_keys, ingest.DEDUPE_ROW_KEYS_SQL),
    "split_buckets": (ingest.split_buckets, ingest.SPLIT_BUCKETS_SQL),
    "split_bucket_counts": (ingest.split_bucket_counts, ingest.SPLIT_BUCKET_COUNTS_SQL),
    "ingested_source_counts": (ingest.ingested_source_counts, ingest.INGESTED_SOURCE_COUNTS_SQL),
    "apply_cell_mutations": (cells.apply_cell_mutations, cells.APPLY_CELL_MUTATIONS_SQL),
    "fetch_cell_columns": (cells.fetch_cell_columns, cells.FETCH_CELL_COLUMNS_SQL),
    "row_range_scan": (cells.row_range_scan, cells.ROW_RANGE_SCAN_SQL),
    "source_value_counts": (cells.source_value_counts, cells.SOURCE_VALUE_COUNTS_SQL),
    "source_regex_rows": (cells.source_regex_rows, cells.SOURCE_REGEX_ROWS_SQL),
    "fatality_version_totals": (cells.fatality_version_totals, cells.FATALITY_VERSION_TOTALS_SQL),
    "dtg_constraint_check": (cells.dtg_constraint_check, cells.DTG_CONSTRAINT_CHECK_SQL),
    "constraint_violation_counts": (cells.constraint_violation_counts, cells.CONSTRAINT_VIOLATION_COUNTS_SQL),
    "stream_mutations": (streaming.stream_mutations, cells.STREAM_MUTATIONS_SQL),
    "stream_mutations_late_window": (streaming.stream_mutations_late_window, streaming.STREAM_MUTATIONS_LATE_WINDOW_SQL),
    "stream_fatality_totals": (streaming.stream_fatality_totals, cells.FATALITY_VERSION_TOTALS_SQL),
    "stream_weblog_country_counts": (streaming.stream_weblog_country_counts, weblogs.STREAM_COUNTRY_COUNTS_SQL),
    "weblog_sessions": (weblogs.weblog_sessions, weblogs.WEBLOG_SESSIONS_SQL),
    "phrase_scores": (text.phrase_scores, text.PHRASE_SCORES_SQL),
    "cell_value_history": (cells.cell_value_history, cells.CELL_VALUE_HISTORY_SQL),
    "cell_event_records": (cells.cell_event_records, cells.CELL_EVENT_RECORDS_SQL),
    "area_event_scan": (ingest.area_event_scan, ingest.AREA_EVENT_SCAN_SQL),
    "org_graph_edges": (graph.org_graph_edges, graph.ORG_GRAPH_EDGES_SQL),
    "org_vertices": (graph.org_vertices, graph.ORG_VERTICES_SQL),
    "reachable_counts": (graph.reachable_counts, graph.REACHABLE_COUNTS_SQL),
    "cycle_members": (graph.cycle_members, graph.CYCLE_MEMBERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    got = fn(spark, data_dir)
    con = duck(data_dir)
    assert list(got.columns) == con.sql(sql).columns
    assert_same(spark_bag(got), duck_bag(con, sql))
