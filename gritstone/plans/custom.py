"""Jobs that run a caller's own logic: a scalar function callable from SQL, a
row-to-rows script, a sorted per-key reducer, and a pluggable ingest row key.

Each job below runs a representative function over the whole table; callers
pass their own through the operators in ``gritstone.operators.udfs`` and
``gritstone.plans.ingest.run_bulk_ingest``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.functions.parsing import strict_iso_date
from gritstone.operators import ingest, udfs
from gritstone.operators.cleaning import RAW_EVENT_COLUMNS
from gritstone.plans.events import clean_events_df
from gritstone.plans.ingest import run_bulk_ingest, store_ingest
from gritstone.session import input_tag, output_path
from gritstone.sources.tables import load


udfs.ship_by_value(__name__)


def normalize_place(names: pd.Series) -> pd.Series:
    """Trimmed, title-cased place name; NULL and blank stay as they are."""
    return names.where(names.isna(), names.str.strip().str.title())


def scalar_udf_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a vectorised place-name normaliser to every raw report, also through SQL."""
    raw = load(spark, data_dir, "incident_reports")
    applied = udfs.apply_scalar_udf(raw, "loc", normalize_place, "string", "place", sql_name="normalize_place")
    applied.createOrReplaceTempView("incident_reports_with_place")
    return spark.sql(
        "SELECT loc, place, normalize_place(actor) AS actor_name FROM incident_reports_with_place"
    )


def split_header_and_dates(batch: pd.DataFrame) -> pd.DataFrame:
    """A per-row cleaning script: drops header rows and emits one row per event
    with the day, month and year parts of its date text (zero rows for a header)."""
    body = batch[batch["loc"] != "LOCATION"]
    parts = body["event_date"].fillna("").str.split("/", n=2, expand=True).reindex(columns=[0, 1, 2])
    return pd.DataFrame({
        "loc": body["loc"].values,
        "event_date": body["event_date"].values,
        "day": parts[0].values,
        "month": parts[1].values,
        "year": parts[2].values,
    })


def row_transform_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "incident_reports").select(*RAW_EVENT_COLUMNS)
    return udfs.transform_rows(
        raw, split_header_and_dates, "loc string, event_date string, day string, month string, year string"
    )


class LongestGapReducer(udfs.SortedReducer):
    """Streams one location's dated events in date order and keeps the longest gap
    (the earliest wins a tie); emits nothing for a location with one event."""

    def start(self, key) -> None:
        self.key, self.prev, self.best = key, None, None

    def add(self, rows: pd.DataFrame) -> None:
        for day in rows["event_date"]:
            if self.prev is not None:
                gap = (day - self.prev).days
                if self.best is None or gap > self.best[2]:
                    self.best = (self.prev, day, gap)
            self.prev = day

    def finish(self) -> pd.DataFrame | None:
        if self.best is None:
            return None
        start, end, days = self.best
        return pd.DataFrame({"loc": [self.key], "start_date": [start], "end_date": [end], "days": [days]})


def sorted_group_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest quiet period per location computed by a sorted streaming reducer."""
    events = clean_events_df(spark, data_dir).filter(F.col("event_date").isNotNull()).select("loc", "event_date")
    return udfs.reduce_sorted_groups(
        events, "loc", [F.col("event_date")], LongestGapReducer,
        "loc string, start_date date, end_date date, days int",
    )


def place_day_key(fields: dict[str, Column]) -> Column:
    """A row key of upper-cased place and ISO date: ``<PLACE>_<yyyy-MM-dd>``."""
    day = strict_iso_date(fields["dtg"])
    place = F.upper(F.trim(fields["loc"]))
    return F.when((place != "") & day.isNotNull(), F.concat(place, F.lit("_"), F.date_format(day, "yyyy-MM-dd")))


def custom_row_key(spark: SparkSession, data_dir: str, ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    """Bulk ingest keyed by place and day instead of z-order and reverse time."""
    return run_bulk_ingest(
        spark, load(spark, data_dir, "ingest_lines"), load(spark, data_dir, "split_points"),
        output_path(spark, "cell_tables", "event_cells_by_place"), data_dir, ingest_ts, key_fn=place_day_key,
    )


def delimited_ingest(spark: SparkSession, data_dir: str,
                     columns: str = "loc,dtg,type,atr:p1,lat,lon,src:p2,fat",
                     key_columns=("loc", "dtg"), family: str = "cf", sep: str = "\t",
                     ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    """Store the feed's lines as cells by ``qualifier[:visibility]`` specs (see ``ingest_delimited``)."""
    lines = load(spark, data_dir, "ingest_lines")
    path = output_path(spark, "cell_tables", "delimited_cells")
    return ingest_delimited(lines, columns, key_columns, path, data_dir, family, sep, ingest_ts)


def parse_column_specs(columns: str) -> list[tuple[str, str]]:
    """``a,b:vis`` to ``[(a, ''), (b, 'vis')]``; qualifiers must be non-empty and distinct."""
    specs = []
    for piece in columns.split(","):
        qualifier, _, vis = piece.partition(":")
        if not qualifier:
            raise ValueError(f"empty qualifier in column spec {columns!r}")
        specs.append((qualifier, vis))
    names = [q for q, _ in specs]
    if len(set(names)) != len(names):
        raise ValueError(f"repeated qualifier in column spec {columns!r}")
    return specs


def ingest_delimited(lines: DataFrame, columns: str, key_columns, table_path: str, feed: str, family: str = "cf",
                     sep: str = "\t", ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    """Store the cells of every line holding exactly one field per spec, and return them.

    The row key joins the chosen key fields with ``_``. Lines missing a key field or with another number of fields
    go to the table's quarantine with the reason. Each field becomes a cell in ``family`` with the spec's
    visibility; lines sharing a key keep the smallest (file, offset). ``feed`` and ``ingest_ts`` name the batch, as in
    ``run_bulk_ingest``.
    """
    specs = parse_column_specs(columns)
    names = [q for q, _ in specs]
    missing = [k for k in key_columns if k not in names]
    if missing:
        raise ValueError(f"key columns {missing} are not among the column specs")

    def key_fn(f: dict[str, Column]) -> Column:
        parts = [f[k] for k in key_columns]
        ok = F.lit(True)
        for p in parts:
            ok = ok & p.isNotNull() & (p != "")
        return F.when(ok, F.concat_ws("_", *parts))

    cls = ingest.classify_lines(lines, key_fn, fields=names, sep=sep)
    stored = store_ingest(
        cls, table_path, f"{input_tag(feed)}-{ingest_ts}",
        lambda kept: ingest.assign_buckets(ingest.to_cells(kept, ingest_ts, names, family, dict(specs)), []), names,
    )
    return stored.drop("bucket")

