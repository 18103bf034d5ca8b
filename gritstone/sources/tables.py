"""Reading the raw tables and storing results.

The raw inputs are Parquet tables with one file or folder per table inside a
data folder (``<data_dir>/<name>.parquet``). Every column of the event, web-log
and people tables is text, exactly as the delimited source files held it; the
typing happens in the cleaning operators so that bad values become NULL instead
of failing a job.

Sinks cover the three ways results are kept:

* ``register_external``  a catalog entry over existing files (never copies or
  deletes them; registering again replaces only the definition)
* ``create_table_as`` / ``overwrite_table``  managed tables in the warehouse
* ``write_delimited`` / ``write_by_key``  separator-joined text folders
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gritstone.session import output_path, table_name

# Text that stands for NULL in delimited output (the Hive convention).
NULL_TEXT = "\\N"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Drop any earlier definition of ``name`` and register it over ``path``.

    The table is external: dropping or re-registering it leaves the files in
    place, and nothing is copied.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table_name(name)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(table_name(name))


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Store a query result as a Parquet table with its derived schema.

    The files go to ``<output root>/tables/<name>`` and the table is registered
    over them, so a re-run (also from another process sharing the output root)
    replaces the earlier result instead of failing on an existing location.
    """
    spark = df.sparkSession
    path = output_path(spark, "tables", name)
    df.write.mode("overwrite").parquet(path)
    return register_external(spark, name, path)


def overwrite_table(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Replace the rows of a declared table, coercing each column to its type.

    Values that do not fit a declared type become NULL (``try_cast``) instead
    of failing the write.
    """
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return create_table_as(df.select(*cols), name)


def create_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty managed table; an existing one keeps its content."""
    columns = ", ".join(f"{table_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name(name)} ({columns}) USING parquet")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if there is one."""
    spark.sql(f"DROP TABLE IF EXISTS {table_name(name)}")


def delimited_text(df: DataFrame, sep: str = "\t", null_text: str = NULL_TEXT) -> Column:
    """One text line per row: every column as text, NULL written as ``null_text``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write ``df`` as separator-joined text lines; ``overwrite`` clears the folder first."""
    df.select(delimited_text(df, sep).alias("value")).write.mode(mode).text(path)


def write_by_key(df: DataFrame, key: str, path: str, sep: str = "\t") -> None:
    """One output folder per key value (``<key>=<value>``) holding the other columns.

    Rows are hashed on the key first so each folder is written by one task;
    keys must be non-blank, as a blank and a NULL key share a folder.
    """
    rest = [c for c in df.columns if c != key]
    (
        df.repartition(key)
        .select(key, delimited_text(df.select(*rest), sep).alias("value"))
        .write.mode("overwrite")
        .partitionBy(key)
        .text(path)
    )


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """Read back a folder written by ``write_delimited`` as text columns."""
    parts = F.split(F.col("value"), sep, -1)
    cols = [
        F.when(F.get(parts, i) != F.lit(NULL_TEXT), F.get(parts, i)).alias(c)
        for i, c in enumerate(columns)
    ]
    return spark.read.text(path).select(*cols)
