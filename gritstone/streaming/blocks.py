"""Partial results of a stream, kept in few stored blocks however many batches it has taken.

Each micro-batch stores its partial result as a block. The batch that completes ``fan_in`` blocks of one size also
stores what they merge to, as one block of the next size. A reader takes the largest complete blocks that cover all
batches, so reads grow with the logarithm of their number, and a row is rewritten once for each size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def covering(blocks: Iterable[tuple[int, int]], fan_in: int) -> list[tuple[int, int]]:
    """The fewest of ``blocks``, as (last batch, level), that hold every batch once."""
    chosen, following = [], None
    for last, level in sorted(blocks, reverse=True):
        if following is None or last < following:
            chosen.append((last, level))
            following = last - fan_in**level + 1
    return chosen


class MergedBlocks:
    """The blocks under ``path``, for one run of a stream.

    ``merge`` turns partial results into one with the same columns; it must not matter in which order or groups it is
    applied, nor that it is applied again. Only blocks that were written to their end are read, and a merged block
    replaces its parts once it is complete: a crash at any moment loses nothing, and the batch that is then replayed
    overwrites what it wrote. Parts that this run wrote are removed when the batch after their merger begins, as Spark no
    longer replays the merging batch then. Parts from an earlier run stay, unread.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], fan_in: int = 8):
        self.spark, self.path, self.merge, self.fan_in = spark, path, merge, fan_in
        self._written: set[tuple[int, int]] = set()
        self._replaced: list[tuple[int, int]] = []

    def _folder(self, block: tuple[int, int]) -> str:
        return f"{self.path}/level={block[1]}/last={block[0]}"

    def _files(self, pattern: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _write(self, rows: DataFrame, block: tuple[int, int]) -> None:
        self.merge(rows).write.mode("overwrite").parquet(self._folder(block))
        self._written.add(block)

    def add(self, part: DataFrame, batch_id: int) -> None:
        """Store the partial result of a batch, and every merger that it completes."""
        for block in self._replaced:
            place, files = self._files(self._folder(block))
            files.delete(place, True)
            self._written.discard(block)
        self._replaced = []
        self._write(part, (batch_id, 0))
        level, size = 1, self.fan_in
        while (batch_id + 1) % size == 0:
            parts = [(batch_id - i * size // self.fan_in, level - 1) for i in range(self.fan_in)]
            rows = self.spark.read.schema(part.schema).parquet(*map(self._folder, parts))
            self._write(rows, (batch_id, level))
            self._replaced += [block for block in parts if block in self._written]
            level, size = level + 1, size * self.fan_in

    def live(self) -> list[tuple[int, int]]:
        """The blocks that a reader needs."""
        place, files = self._files(f"{self.path}/level=*/last=*/_SUCCESS")
        names = [str(found.getPath().getParent()) for found in files.globStatus(place) or ()]
        blocks = [tuple(int(part.split("=")[1]) for part in name.split("/")[:-3:-1]) for name in names]
        return covering(blocks, self.fan_in)

    def read(self, schema: str) -> DataFrame:
        """The merged result of all batches so far; without any, an empty table."""
        blocks = self.live()
        if not blocks:
            return self.spark.createDataFrame([], schema)
        return self.merge(self.spark.read.schema(schema).parquet(*map(self._folder, blocks)))
