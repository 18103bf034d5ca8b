"""Running a caller's own Python logic over a table.

These are the slow path and are used only where a caller supplies Python; the
built-in jobs are native expressions. All of them move data as Arrow batches.

* ``apply_scalar_udf``  one value in, one value out, vectorised over a pandas
  Series; also registered under a name for SQL.
* ``transform_rows``  zero or more output rows per input row (a table
  function), applied batch by batch with ``mapInPandas``.
* ``reduce_sorted_groups``  a reducer that sees each key's rows in sorted
  order. Rows are hash-partitioned on the key and sorted within partitions by
  Spark, then streamed to the reducer in Arrow batches, so a group never has
  to fit in memory at once: the reducer keeps its own running state, as a
  streaming reducer does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value, so the
    workers need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_by_value(__name__)


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str):
    """Wrap a Series -> Series function as a vectorised (Arrow) UDF."""
    return F.pandas_udf(fn, return_type)


def apply_scalar_udf(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
                     return_type: DataType | str, out: str, sql_name: str | None = None) -> DataFrame:
    """Add ``out`` = ``fn(col)``; when ``sql_name`` is given the function is also callable from SQL."""
    udf = scalar_udf(fn, return_type)
    if sql_name:
        df.sparkSession.udf.register(sql_name, udf)
    return df.withColumn(out, udf(F.col(col)))


def transform_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may emit any number of rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


class SortedReducer:
    """Base class of a streaming reducer over one key's rows in order.

    ``start(key)`` opens a group, ``add(rows)`` receives consecutive sorted
    chunks of it as pandas DataFrames, and ``finish()`` returns the group's
    output rows as a DataFrame (or None).
    """

    def start(self, key) -> None:
        raise NotImplementedError

    def add(self, rows: pd.DataFrame) -> None:
        raise NotImplementedError

    def finish(self) -> pd.DataFrame | None:
        raise NotImplementedError


def reduce_sorted_groups(df: DataFrame, key: str, order: Sequence[str | Column],
                         make_reducer: Callable[[], SortedReducer], schema: str,
                         partitions: int | None = None) -> DataFrame:
    """Run a reducer over each ``key``'s rows sorted by ``order``.

    Spark does the grouping (hash partitioning on the key) and the sorting
    (an external sort that spills); the reducer only streams through batches.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    arranged = df.repartition(n, F.col(key)).sortWithinPartitions(F.col(key), *order)

    def same(a, b) -> bool:
        return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reducer, current = None, None
        for batch in batches:
            vals = batch[key].tolist()
            bounds = [0] + [i for i in range(1, len(vals)) if not same(vals[i], vals[i - 1])] + [len(vals)]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if lo == hi:
                    continue
                k = vals[lo]
                if reducer is None or not same(k, current):
                    if reducer is not None:
                        out = reducer.finish()
                        if out is not None and len(out):
                            yield out
                    reducer, current = make_reducer(), k
                    reducer.start(k)
                reducer.add(batch.iloc[lo:hi])
        if reducer is not None:
            out = reducer.finish()
            if out is not None and len(out):
                yield out

    return arranged.mapInPandas(run, schema)
