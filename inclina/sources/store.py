"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=N`` directory and becomes visible once its commit marker exists.
An interrupted write leaves no marker and is ignored. Nothing is overwritten, renamed or deleted,
so this is also safe on object stores. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from inclina.session import new_shared_path
from inclina.sources import files

log = logging.getLogger(__name__)

VERSION_COL = "version"

MergeFn = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A committed write: a named incremental batch, or a full snapshot if ``batch`` is empty."""

    version: int
    batch: str


def keep_latest_by(*keys: str) -> MergeFn:
    """Return an upsert merge function that keeps the latest version of the row for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(desc(VERSION_COL))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    return deduplicate


class Table:
    """A versioned table that supports full snapshots and incremental batches.

    A batch writes only its own rows. ``merge_fn`` merges multiple versions on read; without it,
    they are unioned. Once ``compact_after`` unmerged writes accumulate, they are compacted into a
    snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFn | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._merge = merge_fn
        self._compact_after = compact_after
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return any(commit.batch == batch for commit in self._commits())

    def folders(self) -> list[str]:
        """Return the active Parquet directories: the latest snapshot and all later batches."""
        commits = self._commits()
        snapshot_version = max(
            (commit.version for commit in commits if not commit.batch), default=0
        )
        return [
            self._folder(commit.version)
            for commit in commits
            if commit.version >= snapshot_version
        ]

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._read(self.folders())

    def write(self, df: DataFrame) -> Table:
        """Replace the table contents with ``df``."""
        self._write(df, batch="")
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df``, log its shape and return the stored rows."""
        stored_df = self.write(df).read()
        log.info(
            "%s: %d rows, %d columns",
            self.path,
            stored_df.count(),
            len(stored_df.columns),
        )
        return stored_df

    def add(self, batch: str, df: DataFrame) -> bool:
        """Append a pre-merged batch. Skip it and return False if it is already committed."""
        if not batch:
            raise ValueError("A batch needs a name")
        if self.has_batch(batch):
            return False
        self._write(df, batch)
        if self._merge:
            self._compact(self._compact_after)
        return True

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot and return its rows."""
        self._compact(min_writes=2)
        return self.read()

    def _compact(self, min_writes: int) -> None:
        if len(self.folders()) >= min_writes:
            self.write(self.read())

    def _read(self, paths: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        df = self._scan(paths)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        versions = {path.removeprefix(self.path).split("/")[1] for path in paths}
        return (self._merge(df) if self._merge and len(versions) > 1 else df).drop(
            VERSION_COL
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"No finished table at {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COL}={version}"

    def _commits(self) -> list[Commit]:
        markers = files.children(self.spark, f"{self.path}/_commits")
        parts = (marker.partition("-") for marker in markers if marker[0].isdigit())
        return sorted(
            Commit(int(version), unquote(batch)) for version, _, batch in parts
        )

    def _numbered(self, parent_dir: str, partition_key: str) -> list[int]:
        """Return the integer values of the ``partition_key=N`` entries in ``parent_dir``."""
        children = (
            child.partition("=") for child in files.children(self.spark, parent_dir)
        )
        return [int(value) for key, _, value in children if key == partition_key]

    def _save(self, df: DataFrame, version_dir: str) -> None:
        df.write.parquet(version_dir, compression="zstd")

    def _write(self, df: DataFrame, batch: str) -> None:
        version = max(self._numbered(self.path, VERSION_COL), default=0) + 1
        self._save(df, self._folder(version))
        files.create_marker(
            self.spark, f"{self.path}/_commits/{version}-{quote(batch, safe='')}"
        )
        self._schema = df.schema


class Output:
    """A job's output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def new_path(self, name: str, suffix: str) -> str:
        """Return the first unused path of the form ``<name>/<N><suffix>``, counting from 1."""
        existing_names = set(files.children(self.spark, self.path(name)))
        next_name = next(
            f"{number}{suffix}"
            for number in count(1)
            if f"{number}{suffix}" not in existing_names
        )
        return self.path(f"{name}/{next_name}")

    def table(self, name: str, merge_fn: MergeFn | None = None) -> Table:
        """Return the named table in the output directory."""
        return Table(self.spark, self.path(name), merge_fn)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table, log its shape and return the stored rows."""
        return self.table(name).store(df)

    def store_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise build and store it, so a run can resume."""
        table = self.table(name)
        if table.exists():
            log.info("%s: finished earlier", table.path)
            return table.read()
        return self.store(name, build_fn())
