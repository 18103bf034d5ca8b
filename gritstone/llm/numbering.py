"""Gapless numbers within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gritstone.session import cut_lineage


def numbered(rows: DataFrame, group: str, block: Column, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: each row's number within its ``group`` column (null is a group), from 0, ordered by block, then order.

    ``block`` cuts a group into parts small enough for one task. Only their row counts are added up; the rows are
    sorted within their blocks alone. ``block`` and ``order`` must follow from the row's own values.
    """
    blocks = (
        rows.groupBy(F.col(group).alias("group_"), block.alias("block_")).agg(F.count("*").alias("rows_"))
        .withColumn("before_", F.coalesce(F.sum("rows_").over(Window.partitionBy("group_").orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    own = rows.withColumn("own_", block)
    within = F.row_number().over(Window.partitionBy(group, "own_").orderBy(*order))
    return (
        own.withColumn("within_", within)
        .join(blocks, F.col(group).eqNullSafe(F.col("group_")) & (F.col("own_") == F.col("block_")))
        .withColumn(name, F.col("before_") + F.col("within_") - 1)
        .select(*rows.columns, name)
    )


def ranked(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's number within its ``group`` column (null is a group), from 0, in the given order.

    The rows are cut into ranges of (group, order) of about equal size, so one group may hold most of them.
    """
    ranges = cut_lineage(rows.repartitionByRange(group, *order).withColumn("range_", F.spark_partition_id()))
    return numbered(ranges, group, F.col("range_"), order, name).drop("range_")
