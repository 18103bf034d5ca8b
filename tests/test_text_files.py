"""Text files read as typed events and as lines with their byte offsets. All texts are made up for the test."""

from __future__ import annotations

import pathlib
import re
import tempfile

import pytest

from gritstone.operators.cleaning import RAW_EVENT_COLUMNS, clean_events, type_coordinates
from gritstone.plans import cells
from gritstone.sources.text_files import read_event_feed, read_fields, read_lines


@pytest.fixture
def folder():
    return pathlib.Path(tempfile.mkdtemp(prefix="text-", dir="/tmp"))


def test_every_line_has_its_byte_offset(spark, folder):
    texts = {"a": b"one\n\ntwo \xc3\xa9\r\n\tthree\rfour\r\n", "b": b"no end", "c": b"\n".join(b"line %d \xc3\xbc" % i for i in range(3000)) + b"\n"}
    want = set()
    for name, data in texts.items():
        (folder / f"name={name}").mkdir()
        (folder / f"name={name}" / "x.txt").write_bytes(data)
        at = 0
        for line in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", data):
            want.add((name, at, line.rstrip(b"\r\n").decode()))
            at += len(line)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # the last file is read in several blocks
    try:
        got = [(r.name, r.offset, r.line) for r in read_lines(spark, str(folder), "name string").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(set(got)) and set(got) == want


def test_event_feed_keeps_malformed_lines(spark, folder):
    (folder / "feed.txt").write_bytes(b'Kara\t2012-01-05\t"Riot\t\\N\t9.5\t-7\t \t+3\textra\n\nKara\t\t\t\t1e3\t.5\t\t2.0\n')
    got = {tuple(r) for r in read_event_feed(spark, str(folder)).collect()}
    assert got == {
        ("Kara", "2012-01-05", '"Riot', None, 9.5, -7.0, " ", 3),
        ("", None, None, None, None, None, None, None),
        ("Kara", "", "", "", None, None, "", None),
    }
    assert (folder / "feed.txt").exists()


def test_comma_separated_reports_can_be_cleaned(spark, folder):
    (folder / "reports.csv").write_bytes(
        b'loc,event_date,year,event_type,actor,latitude,longitude,source,fatalities\r\n'
        b'Kara,5/1/2012,2012,"Riot",x,9.5,1o.2,Times,3\n\nKara,6/1/2012,\\N\n,7/1/2012,2012,Riot,x,1,2,Times,,more,and more\n')
    raw = read_fields(spark, str(folder), RAW_EVENT_COLUMNS, ",", "report_lines")
    assert raw.columns == list(RAW_EVENT_COLUMNS)
    assert {tuple(r) for r in type_coordinates(raw.where("event_date like '%/%'")).collect()} == {
        ("Kara", "5/1/2012", "2012", '"Riot"', "x", 9.5, None, "Times", "3"),
        ("Kara", "6/1/2012", None, None, None, None, None, None, None),
        ("", "7/1/2012", "2012", "Riot", "x", 1.0, 2.0, "Times", ""),
    }
    cleaned = {str(r.event_date): r.fatalities for r in clean_events(raw).where("event_date is not null").collect()}
    assert cleaned == {"2012-01-05": 3, "2012-01-06": None, "2012-01-07": None}


def test_requests_from_piped_text(spark, folder):
    (folder / "log.txt").write_text("a|/x|2012-01-01|10:00:00|1.2.3.4\nb||\n")
    got = [tuple(r) for r in read_fields(spark, str(folder), ["id", "url", "day", "time", "ip"], "|", "request_lines").collect()]
    assert sorted(got) == [("a", "/x", "2012-01-01", "10:00:00", "1.2.3.4"), ("b", "", "", None, None)]


def test_table_lifecycle(spark, odd_dir):
    rows = [tuple(r) for r in cells.cell_table_lifecycle(spark, odd_dir).orderBy("step").collect()]
    held = rows[2][2]
    assert held > 0
    assert rows == [(1, False, None), (2, True, 0), (3, True, held), (4, True, held), (5, False, None)]
