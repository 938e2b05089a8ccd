"""Progress tracking for streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.folders import Folder


class ProgressStore:
    """Stores one JSON record per batch. A replay sees the same previous record as the first run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def before(self, number: int) -> dict:
        """Return the previous batch's record, or an empty dict for the first batch."""
        return self._read(_file_name(number - 1)) if number else {}

    def latest(self) -> dict:
        names = [name for name in self.folder.names() if name.endswith(".json")]
        return self._read(names[-1]) if names else {}

    def record(self, number: int, **values: object) -> dict:
        """Write the batch's record unless it already exists, and return the stored record."""
        name = _file_name(number)
        entry = {"number": number, **values}
        if self.folder.child(name).exists():
            return self._read(name)
        self.folder.write_text(name, json.dumps(entry))
        return entry

    def _read(self, name: str) -> dict:
        return json.loads(self.folder.read_text(name))


def get_time_range(
    df: DataFrame, time_col: str = "ts_ms"
) -> tuple[int | None, int | None]:
    """Return the minimum and maximum of `time_col`."""
    return tuple(df.agg(F.min(time_col), F.max(time_col)).first())


def max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
