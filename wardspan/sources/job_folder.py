"""Manage the directory where an incremental or streaming job persists its tables between runs."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from wardspan.config import StudyConfig
from wardspan.sources import files
from wardspan.sources.scratch import new_scratch_path


def resolve_job_directory(
    spark: SparkSession, output: str | None, config: StudyConfig
) -> str:
    """Return the job's state directory: ``output`` if given, otherwise a new scratch path.

    Raises:
        ValueError: if previous runs used a different config, making their results incompatible.
    """
    if output is None:
        return new_scratch_path(spark, "job")
    config_dir = files.join(output, "_settings")
    if load_or_compute_json(spark, config_dir, config.as_json) != config.as_json():
        raise ValueError(
            f"{output} was built with other settings, see {config_dir}; use a new folder"
        )
    return output


def load_or_compute_json(
    spark: SparkSession, folder: str, compute: Callable[[], Any]
) -> Any:
    """Load a small JSON value, computing and persisting it on the first run only."""
    path = files.join(folder, "value.json")
    if not files.is_complete(spark, folder):
        files.write_text(spark, path, json.dumps(compute()))
        files.mark_complete(spark, folder)
    return json.loads(files.read_text(spark, path))
