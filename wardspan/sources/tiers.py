"""Size-tiered compaction of consecutive batch directories to limit write amplification."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardspan.sources import files

# Compact the newest directories once their total size reaches this multiple of their oldest one's.
FAN_IN = 4


class BatchRange(NamedTuple):
    """A committed directory holding batches from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    path: str


class TieredStore:
    """Manages the batch directories of a growing table. Each is visible once marked complete.

    Small new directories are compacted together, and a large old one isn't rewritten until they
    outgrow it. After n batches, both the directory count and the rewrites per row are O(log n).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._removers: dict[tuple[int, int], Callable[[], None]] = {}

    def live(self, end: int | None = None) -> list[BatchRange]:
        """Return the fewest ranges, in order, that cover all batches, or all before ``end``."""
        ranges, max_end = {}, 0
        for marker in files.glob(
            self._spark, files.join(self._path, "*-*", files.COMPLETE_MARKER)
        ):
            directory = marker.rpartition("/")[0]
            batch_range = BatchRange(
                *map(int, directory.rpartition("/")[2].split("-")), directory
            )
            if batch_range.end > max_end and (end is None or batch_range.end <= end):
                ranges[batch_range.first], max_end = batch_range, batch_range.end
        return list(ranges.values())

    def end(self) -> int:
        """Return the last committed batch number plus one, or 0 if there is none."""
        return max((batch_range.end for batch_range in self.live()), default=0)

    def due(self) -> list[BatchRange]:
        """Return the newest ranges that are due for compaction, if any."""
        ranges = self.live()
        sizes = [
            files.size_in_bytes(self._spark, batch_range.path) for batch_range in ranges
        ]
        for index, size in enumerate(sizes[:-1]):
            if sum(sizes[index:]) >= FAN_IN * size:
                return ranges[index:]
        return []

    def claim(self, first: int, end: int) -> str:
        """Return the directory for a new range, creating it unless an earlier attempt did."""
        directory = files.join(self._path, f"{first:010d}-{end:010d}")
        if not files.exists(self._spark, directory):
            self._removers[first, end] = files.make_folder(self._spark, directory)
        return directory

    def remove_superseded(self) -> None:
        """Delete directories created by this instance that are no longer live."""
        for bounds in self._removers.keys() - {
            (batch_range.first, batch_range.end) for batch_range in self.live()
        }:
            self._removers.pop(bounds)()
