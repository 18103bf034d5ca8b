"""Where the test tables lie, and a DuckDB connection with a view for each."""

from __future__ import annotations

import os

RAW_TABLES = [
    "incident_reports", "ingest_lines", "weblog_entries", "ip_countries", "notable_people", "yearly_holidays",
    "text_lines", "keyword_list", "org_lines", "split_points", "cell_mutations", "user_auths",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
