"""Merge-on-read tables that support upserts on plain files using immutable increments."""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import build_range_filter, latest_per_key, sum_per_key
from tillwatch.operators.layout import conform_to_schema
from tillwatch.schemas import ColumnTypes, to_ddl
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import create_empty_df
from tillwatch.workspace import stash

Transform = Callable[[DataFrame], DataFrame]

# Exceeding this many live parts triggers compaction of the most recent ones.
MAX_PARTS = 16


class _Part(NamedTuple):
    """A directory containing the merged increments ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"increments_{self.first}_{self.last}"


class MergeTable:
    """A merge-on-read table whose content is ``merge`` applied to all committed increments.

    ``merge`` must give the same result however the rows are pre-aggregated, e.g. keeping the
    latest row per key or summing per key. Write cost then depends only on the increment's size.
    Only one writer is supported at a time, and it must number its increments in ascending order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ColumnTypes,
        merge: Transform,
        file_format: str = "parquet",
    ):
        self.folder = Folder(spark, path)
        self.layout = layout
        self.merge = merge
        self.file_format = file_format

    def claim(self, writer_id: str) -> None:
        """Register the sole writer; another writer's increments would be mistaken for replays."""
        marker = f"_writer-{writer_id}"
        if any(
            name.startswith("_writer-") and name != marker
            for name in self.folder.names()
        ):
            raise ValueError(
                f"{self.folder.path} was written under another stream checkpoint"
            )
        self.folder.mark(marker)

    def last_number(self) -> int | None:
        """Return the last committed increment number, or None for a new table."""
        return max((part.last for part in self._parts()), default=None)

    def add(self, rows: DataFrame, number: int) -> None:
        """Commit increment ``number`` atomically, skipping it if it is already committed."""
        last_committed = self.last_number()
        if last_committed is not None and number <= last_committed:
            return
        self._write(rows, _Part(number, number))
        live_parts = self._live_parts()
        if len(live_parts) > MAX_PARTS:
            self.vacuum()
            self._combine(self._small_tail(live_parts, at_least=2))

    def increments(self) -> DataFrame:
        """Return the stored rows without merging, including superseded rows."""
        return self._scan(self._live_parts())

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the merged table.

        ``key_filter`` runs before the merge shuffle and must keep or drop all rows of a key.
        """
        live_parts = self._live_parts()
        df = (
            key_filter(self._scan(live_parts)) if key_filter else self._scan(live_parts)
        )
        return self.merge(df).select(*self.layout) if len(live_parts) > 1 else df

    def compact(self) -> None:
        """Compact the table into one part, dropping superseded rows. Read results are unchanged."""
        live_parts = self._live_parts()
        if len(live_parts) > 1:
            self._combine(live_parts)

    def compact_recent(self) -> None:
        """Compact recent parts, skipping older parts much larger than all later ones combined.

        A part is rewritten only once the later parts total at least half its size.
        """
        recent_parts = self._small_tail(self._live_parts())
        if len(recent_parts) > 1:
            self._combine(recent_parts)

    def superseded(self) -> list[str]:
        """Return the paths of parts superseded by compaction, which new readers do not need."""
        return [f"{self.folder.path}/{part.name}" for part in self._replaced_parts()]

    def vacuum(self) -> None:
        """Delete the superseded parts written by this instance."""
        for part in self._replaced_parts():
            self.folder.discard_own(part.name)

    def _replaced_parts(self) -> list[_Part]:
        return sorted(set(self._parts()) - set(self._live_parts()))

    def _rows_with(self, key: str, keys_df: DataFrame) -> DataFrame:
        if self.last_number() is None:
            return self.read()
        distinct_keys_df = stash(keys_df.select(key).distinct())
        range_filter = build_range_filter(distinct_keys_df, key)
        return self.read(
            lambda rows: lookup(
                rows.where(range_filter),
                distinct_keys_df,
                [key],
                "left_semi",
                nulls_match=True,
            )
        )

    def _parts(self) -> list[_Part]:
        matches = (
            re.fullmatch(r"increments_(-?\d+)_(-?\d+)", name)
            for name in self.folder.names()
        )
        return [_Part(int(match[1]), int(match[2])) for match in matches if match]

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _small_tail(self, live_parts: list[_Part], at_least: int = 1) -> list[_Part]:
        sizes = [self.folder.size(part.name) for part in live_parts]
        start = 0
        while start < len(live_parts) - at_least and sizes[start] > 2 * sum(
            sizes[start + 1 :]
        ):
            start += 1
        return live_parts[start:]

    def _combine(self, parts: list[_Part]) -> None:
        self._write(self._scan(parts), _Part(parts[0].first, parts[-1].last))

    def _write(self, rows: DataFrame, part: _Part) -> None:
        merged_df = conform_to_schema(
            self.merge(rows.select(*self.layout)), self.layout
        )
        self.folder.publish(part.name, merged_df.write.format(self.file_format).save)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        spark = self.folder.spark
        schema = to_ddl(self.layout)
        if not parts:
            return create_empty_df(spark, schema)
        paths = [f"{self.folder.path}/{part.name}" for part in parts]
        return spark.read.load(paths, self.file_format, schema)


class UpsertTable(MergeTable):
    """A table that keeps the row with the highest ``version`` for each integer ``key``.

    An upsert replaces the whole row, so nulls overwrite existing values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ColumnTypes,
        key: str,
        version: str,
        file_format: str = "parquet",
    ):
        deduplicate = partial(latest_per_key, keys=[key], version=version)
        super().__init__(spark, path, layout, deduplicate, file_format)
        self.key = key
        self.version = version

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, pruning the scan by key range."""
        return self._rows_with(self.key, keys_df)

    def revise(self, rows: DataFrame) -> None:
        """Upsert unversioned rows as the next increment, using its number as their version."""
        number = (self.last_number() or 0) + 1
        self.add(rows.withColumn(self.version, lit(number)), number)


class WeightedTable(MergeTable):
    """A table that sums ``weight`` per distinct row, with negative weights acting as retractions.

    Rows are sorted within partitions by the first column.
    """

    def __init__(self, spark: SparkSession, path: str, layout: ColumnTypes):
        self.key = next(iter(layout))

        def sum_weights(rows: DataFrame) -> DataFrame:
            nonzero_df = sum_per_key(rows, list(layout)).where("weight <> 0")
            return nonzero_df.sortWithinPartitions(self.key)

        super().__init__(spark, path, {**layout, "weight": "bigint"}, sum_weights)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose integer key (the first column) appears in ``keys_df``."""
        return self._rows_with(self.key, keys_df)


def superseded_parts(spark: SparkSession, table: str) -> DataFrame:
    """List an upsert table's directories superseded by compaction, for use by a retention job."""
    paths = MergeTable(spark, table, {}, lambda rows: rows).superseded()
    return spark.createDataFrame([(path,) for path in paths], "folder string")


def upsert_by_key(
    rows: DataFrame, number: int, table: UpsertTable, rejects: MergeTable
) -> None:
    """Upsert increment ``number`` into ``table``, routing rows with a null key to ``rejects``."""
    has_null_key = col(table.key).isNull()
    rejects.add(rows.where(has_null_key), number)
    table.add(rows.where(~has_null_key), number)
