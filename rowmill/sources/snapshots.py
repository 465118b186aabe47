"""Merge-on-read tables that stay readable if a merge is interrupted."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.projection import conform_to_schema, create_empty_df
from rowmill.sources.dated_table import write_orc
from rowmill.sources.files import HadoopFileSystem

# The column that gives ``merge_fn`` each row's segment index, starting at 0 for the oldest.
SEGMENT_COLUMN = "_segment"

# The number of similarly sized segments that triggers a compaction.
_COMPACTION_THRESHOLD = 4


class _Segment(NamedTuple):
    slot: int
    size: int


class _Manifest(NamedTuple):
    version: int
    progress: Any
    segments: list[_Segment]


class SnapshotTable:
    """An ORC table stored as segments, with a small manifest that lists the active ones.

    A merge writes its changes as a new segment without reading or shuffling existing data.
    ``merge_fn`` resolves rows from multiple segments into the current rows. It runs on read and
    during compaction, once the newest segments are comparable in size to the preceding one. This
    keeps both the segment count and the number of rewrites per row logarithmic.

    The manifest also records the caller's progress, so data and progress are committed atomically.
    Only one writer is allowed at a time. A reader must finish before the second subsequent merge,
    which may overwrite the folders of compacted segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = schema
        self._combine = merge_fn
        self._files = HadoopFileSystem(spark, path)

    @property
    def progress(self) -> Any:
        """The progress recorded by the last committed merge, or None before the first."""
        return self._manifests()[-1].progress

    def read(self) -> DataFrame:
        return self._combined(self._manifests()[-1].segments)

    def merge(self, changes: DataFrame, progress: Any) -> None:
        """Merge ``changes`` and record ``progress``. The changes must already be pre-combined."""
        slots = self._free_slots()
        segments = [*self._manifests()[-1].segments, self._write(changes, next(slots))]
        start = len(segments) - 1
        while start and segments[start - 1].size <= 2 * sum(
            s.size for s in segments[start:]
        ):
            start -= 1
        if len(segments) - start >= _COMPACTION_THRESHOLD:
            segments[start:] = [
                self._write(self._combined(segments[start:]), next(slots))
            ]
        self._commit(segments, progress)

    def compact(self) -> None:
        """Compact all segments into one, so that reads need no shuffle."""
        self._commit(
            [self._write(self.read(), next(self._free_slots()))], self.progress
        )

    def _combined(self, segments: list[_Segment]) -> DataFrame:
        dfs = [
            self.spark.read.schema(self.columns).orc(self._folder(s.slot))
            for s in segments
        ]
        if len(dfs) < 2:
            return dfs[0] if dfs else create_empty_df(self.spark, self.columns)
        indexed_dfs = (
            df.withColumn(SEGMENT_COLUMN, F.lit(index)) for index, df in enumerate(dfs)
        )
        return conform_to_schema(
            self._combine(reduce(DataFrame.union, indexed_dfs)), self.columns
        )

    def _write(self, df: DataFrame, slot: int) -> _Segment:
        write_orc(conform_to_schema(df, self.columns), self._folder(slot), "overwrite")
        return _Segment(slot, self._files.size(self._folder(slot)))

    def _free_slots(self) -> Iterator[int]:
        used = {
            segment.slot
            for manifest in self._manifests()
            for segment in manifest.segments
        }
        return (slot for slot in count() if slot not in used)

    def _commit(self, segments: list[_Segment], progress: Any) -> None:
        manifest = _Manifest(self._manifests()[-1].version + 1, progress, segments)
        self._files.write_json(
            self._manifest_path(manifest.version % 2), manifest._asdict()
        )

    def _manifests(self) -> list[_Manifest]:
        """Return the empty initial manifest and up to two committed ones, oldest first."""
        documents = filter(
            None, (self._files.read_json(self._manifest_path(n)) for n in (0, 1))
        )
        manifests = [
            _Manifest(
                doc["version"], doc["progress"], [*map(_Segment._make, doc["segments"])]
            )
            for doc in documents
        ]
        return [
            _Manifest(0, None, []),
            *sorted(manifests, key=lambda manifest: manifest.version),
        ]

    def _manifest_path(self, index: int) -> str:
        return f"{self.path}/_manifest-{index}.json"

    def _folder(self, slot: int) -> str:
        return f"{self.path}/segment-{slot}"
