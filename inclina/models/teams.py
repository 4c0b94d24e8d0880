"""Feature-parallel training, where each task builds histograms for a subset of the features.

The tasks run in a barrier stage, so Spark launches them together and retries all of them on
failure. At each tree level they exchange their few split candidates, so every task chooses the same
splits as a single-task fit. Spark's ``allGather`` takes a second per call and is used only for the
initial rendezvous. Candidates are exchanged through a scratch directory, which must be mounted on
all executors.
"""

from __future__ import annotations

import struct
import time
import uuid
import zlib
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

from inclina.models.growth import SplitCandidates
from inclina.models.histograms import Histograms
from inclina.models.recipes import Recipe
from inclina.models.screening import ScreenedBlock
from inclina.session import get_shared_dir
from inclina.sources import files

MAX_TASKS_SETTING = "spark.inclina.boosting.maxTasks"

# Every worker routes all rows through the tree, so more workers give diminishing returns.
_MAX_TASKS = 8
# Minimum cells (rows x features) per worker, and minimum cells x rounds worth parallelizing.
_CELLS_PER_MEMBER = 4_000_000
_LEAST_WORK = 4_000_000_000
_PAUSE_SECONDS, _PATIENCE_SECONDS = 0.0002, 900
# Message header: sequence number, payload length and a checksum to detect partial writes.
_HEADER, _HEADER_BYTES = "<3Q", 24


def team_size(spark: SparkSession, cells: int, rounds: int) -> int:
    """Return the task count for ``rounds`` on ``cells`` (rows x features); 1 means serial."""
    if cells * rounds < _LEAST_WORK or not files.mounted_path(
        spark, get_shared_dir(spark)
    ):
        return 1
    context = spark.sparkContext._jsc.sc()
    # Spark rejects barrier stages under dynamic allocation or with more tasks than slots.
    if context.conf().getBoolean("spark.dynamicAllocation.enabled", False):
        return 1
    slots = context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )
    max_tasks = int(spark.conf.get(MAX_TASKS_SETTING, str(_MAX_TASKS)))
    return max(1, min(slots, max_tasks, cells // _CELLS_PER_MEMBER))


class WorkerGroup:
    """A worker's handle for file-based all-gather. ``paths`` holds each worker's file prefix.

    No worker can get more than one message ahead of the others, so alternating between two files
    per worker is enough.
    """

    def __init__(self, paths: Sequence[str], rank: int):
        self.size, self.member_no = len(paths), rank
        self._paths, self._message_no = paths, 0

    @classmethod
    def of_stage(cls, scratch_dir: str) -> WorkerGroup:
        """Rendezvous with the other tasks in this barrier stage. A retried stage uses new files."""
        context = BarrierTaskContext.get()
        return cls(
            context.allGather(cls.new_member(scratch_dir)), context.partitionId()
        )

    @staticmethod
    def new_member(scratch_dir: str) -> str:
        """Create a worker's message files and return their path prefix."""
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        for buffer_idx in (0, 1):
            Path(f"{path}.{buffer_idx}").touch()
        return path

    def pool(self, values: np.ndarray) -> list[np.ndarray]:
        """All-gather ``values``, returning one flat float64 array per worker in rank order."""
        self._message_no += 1
        names = [f"{path}.{self._message_no % 2}" for path in self._paths]
        message = np.asarray(values, "<f8").tobytes()
        checksum = zlib.crc32(message, self._message_no)
        with open(names[self.member_no], "r+b") as file:
            file.write(
                struct.pack(_HEADER, self._message_no, len(message), checksum) + message
            )
        return [np.frombuffer(self._wait_for(name), "<f8") for name in names]

    def _wait_for(self, name: str) -> bytes:
        deadline = time.monotonic() + _PATIENCE_SECONDS
        while time.monotonic() < deadline:
            # Reopen on every poll: network mounts only expose remote writes to newly opened files.
            with open(name, "rb", buffering=0) as file:
                header = file.read(_HEADER_BYTES).ljust(_HEADER_BYTES, b"\0")
                sequence_no, length, checksum = struct.unpack(_HEADER, header)
                if sequence_no == self._message_no:
                    message = file.read(length)
                    if zlib.crc32(message, sequence_no) == checksum:
                        return message
            time.sleep(_PAUSE_SECONDS)
        raise TimeoutError(
            f"No word from another task in {name}; try {MAX_TASKS_SETTING}=1"
        )


class FeatureParallelBlock(ScreenedBlock):
    """A block that screens its assigned feature ``families`` and all-gathers the candidates."""

    def __init__(
        self,
        rows: pa.Table,
        bins: np.ndarray,
        margins: np.ndarray,
        recipe: Recipe,
        categorical: np.ndarray,
        families: Sequence[Sequence[int]],
        team: WorkerGroup,
    ):
        families = families[team.member_no % len(families) :: team.size]
        self._team = team
        self._own = np.sort(np.concatenate(families))
        local_families = [
            np.searchsorted(self._own, family).tolist() for family in families
        ]
        histograms = Histograms(bins[self._own], recipe.bins, local_families)
        super().__init__(rows, bins, margins, recipe, categorical, histograms)

    def total(self, sums: np.ndarray) -> np.ndarray:
        """Return the total from rank 0, since gradient rounding may differ between CPUs."""
        return self._team.pool(super().total(sums))[0]

    def contenders(
        self, sums: Mapping[int, np.ndarray], feature_mask: np.ndarray
    ) -> list[SplitCandidates]:
        if not sums:
            return []
        num_bins, message = self._recipe.bins, [[]]
        for leaf, candidates in zip(sums, super().contenders(sums, feature_mask)):
            for candidate_idx, feature_idx in enumerate(candidates.inputs):
                message += [leaf, feature_idx], candidates.sums[
                    :, :, candidate_idx
                ].ravel()
        records = np.concatenate(self._team.pool(np.concatenate(message))).reshape(
            -1, 2 + 2 * num_bins
        )
        records = records[records[:, 1].argsort(kind="stable")]
        return [
            SplitCandidates(
                candidates[:, 1].astype(int),
                candidates[:, 2:].reshape(-1, 2, num_bins).transpose(1, 2, 0),
            )
            for candidates in (records[records[:, 0] == leaf] for leaf in sums)
        ]

    def _ceilings(self, sums: np.ndarray, total: np.ndarray, users: int) -> np.ndarray:
        upper_bounds = np.zeros(len(self._bins))
        upper_bounds[self._own] = super()._ceilings(sums, total, users)
        return upper_bounds
