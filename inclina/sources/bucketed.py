"""Tables bucketed by user ID, so a batch only reads and writes the buckets it affects."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from inclina.schema import USER_ID_COL
from inclina.session import get_num_shuffle_partitions
from inclina.sources import files
from inclina.sources.store import MergeFn, Table

_BUCKET_COL = "bucket"


class BucketedTable(Table):
    """A table that is hash-partitioned by user ID and sorted by user ID within each bucket.

    Reads filtered by user scan only the matching buckets. Each bucket is compacted independently
    once it reaches the write threshold. The first write fixes the bucket count at the session's
    shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: MergeFn, compact_after: int = 16
    ):
        super().__init__(spark, path, merge_fn, compact_after)
        self._buckets_by_version: dict[int, set[int]] = {}

    def folders(self, buckets: Collection[int] | None = None) -> list[str]:
        """Return active Parquet directories, oldest first, optionally limited to ``buckets``."""
        partitions = (
            part for part in self._parts() if buckets is None or part[1] in buckets
        )
        return [
            f"{self._folder(version)}/{_BUCKET_COL}={bucket}"
            for version, bucket in partitions
        ]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the users in ``among``."""
        if among is None:
            return self._read(self.folders())
        matching_buckets = {
            bucket for (bucket,) in among.select(self._bucket()).distinct().collect()
        }
        return self._read(self.folders(matching_buckets), among)

    def write(self, df: DataFrame) -> Table:
        """Write the initial snapshot, failing if the table already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} can only change batch by batch")
        return super().write(df)

    def _compact(self, min_writes: int) -> None:
        write_counts = Counter(bucket for _, bucket in self._parts())
        if buckets_to_compact := {
            bucket for bucket, count in write_counts.items() if count >= min_writes
        }:
            self._write(self._read(self.folders(buckets_to_compact)), batch="")

    def _parts(self) -> list[tuple[int, int]]:
        """Return active ``(version, bucket)`` pairs. An unnamed commit replaces its buckets."""
        partitions, replaced_buckets = [], set()
        for version, batch in reversed(self._commits()):
            if version not in self._buckets_by_version:
                self._buckets_by_version[version] = set(
                    self._numbered(self._folder(version), _BUCKET_COL)
                )
            partitions += [
                (version, bucket)
                for bucket in self._buckets_by_version[version] - replaced_buckets
            ]
            if not batch:
                replaced_buckets |= self._buckets_by_version[version]
        return sorted(partitions)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths and self.exists():
            return self.spark.read.parquet(f"{self.path}/_buckets={self._bucket_count}")
        return super()._scan(paths).drop(_BUCKET_COL)

    def _save(self, df: DataFrame, version_dir: str) -> None:
        if not self._numbered(self.path, "_buckets"):
            # An empty dataset records the schema, and its directory name records the bucket count.
            metadata_path = (
                f"{self.path}/_buckets={get_num_shuffle_partitions(self.spark)}"
            )
            with files.staged(self.spark, metadata_path) as staging_path:
                df.limit(0).write.parquet(staging_path)
        bucketed_df = df.withColumn(_BUCKET_COL, self._bucket()).hint(
            "rebalance", _BUCKET_COL
        )
        bucketed_df.sortWithinPartitions(_BUCKET_COL, USER_ID_COL).write.partitionBy(
            _BUCKET_COL
        ).parquet(version_dir)

    @cached_property
    def _bucket_count(self) -> int:
        (count,) = self._numbered(self.path, "_buckets")
        return count

    def _bucket(self) -> Column:
        return pmod(xxhash64(USER_ID_COL), self._bucket_count)
