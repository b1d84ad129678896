"""Stored tables that batches are merged into, part by part.

A table keeps what a ``reduce`` function leaves of all rows ever merged, such as
the latest version of each result.  Its rows lie in parts, and a merge writes only
the parts that its batch touches; a commit record then says which folder holds
each part now.  Readers follow the last commit record, so they never see half a
merge, and a merge that was stopped is simply run again.

``reduce`` has to give one result for every order and grouping of the rows, as
maxima and latest versions do.  Then batches may come late, twice or in any order.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.storage import list_folders, partitions_by_size, path_exists, remove_folder

_COMMIT = re.compile(r"^commit-(\d+)$")


class MergedTable:
    """A merged table in the folder ``path``.

    ``part`` places a row by its key, with one whole number or NULL for all
    rows of a key.  Rows that arrive together should share few parts, as results
    of one season do; the list of parts is read by the driver.  ``news``, if given,
    takes a batch and the stored rows of its parts and leaves out rows that would change
    nothing.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, part: Column, reduce: Callable[[DataFrame], DataFrame],
        news: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.path, self.schema, self.reduce, self.news = spark, path, schema, reduce, news
        self.part = F.coalesce(part.cast("bigint"), F.lit(-1))
        self.written: set[int] = set()  # versions of this run, which it may remove

    def versions(self) -> list[int]:
        """The merges committed so far, oldest first."""
        found = [int(m.group(1)) for name in list_folders(self.spark, self.path) if (m := _COMMIT.match(name))]
        return sorted(v for v in found if path_exists(self.spark, f"{self.path}/commit-{v:08d}/_SUCCESS"))

    def holders(self) -> dict[int, int]:
        """Which version's folder holds each part now."""
        version = max(self.versions(), default=None)
        if version is None:
            return {}
        return dict(map(tuple, self.spark.read.parquet(f"{self.path}/commit-{version:08d}").select("part", "version").collect()))

    def read(self, parts: list[int] | None = None, holders: dict[int, int] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        holders = self.holders() if holders is None else holders
        kept = [p for p in holders if parts is None or p in parts]
        if not kept:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/version-{holders[p]:08d}/part={p}" for p in kept])

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge the rows of ``batch``, and return the parts that they touched as they are now.

        The keys are read once before the rows, to find the parts.  Parts without
        ``news`` keep their files.
        """
        rows = self._typed(batch)
        touched, holders = self._parts_of(rows), self.holders()
        changed, known = touched, [p for p in touched if p in holders]
        if known and self.news:
            rows = self.news(rows, self.read(known, holders))
            changed = self._parts_of(rows)
            known = [p for p in changed if p in holders]
        self._commit(self.reduce(rows.unionByName(self.read(known, holders)) if known else rows), changed, holders)
        return self.read(touched)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of all rows of their parts."""
        rows = self._typed(rows).persist(StorageLevel.DISK_ONLY)
        try:
            return self._commit(rows, self._parts_of(rows), self.holders())
        finally:
            rows.unpersist()

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [r.part for r in rows.select(self.part.alias("part")).distinct().collect()]

    def _commit(self, rows: DataFrame, parts: list[int], holders: dict[int, int]) -> DataFrame:
        """Write ``parts`` anew, then the record that makes readers find them."""
        if not parts:
            return self.read([], holders)
        version = max(self.versions(), default=0) + 1
        target = f"{self.path}/version-{version:08d}"
        with partitions_by_size(rows):
            rows.select(*self.schema.names, self.part.alias("part")).write.mode("overwrite").partitionBy("part").parquet(target)
        self.written.add(version)
        now = holders | dict.fromkeys(parts, version)
        record = self.spark.createDataFrame(list(now.items()), "part bigint, version bigint")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commit-{version:08d}")
        # The last state stays for those who still read it.
        for old in self.written - set(now.values()) - set(holders.values()):
            remove_folder(self.spark, f"{self.path}/version-{old:08d}")
            self.written.discard(old)
        return self.read(parts, now)
