"""Checkpointed corpus pipelines that resume from the last completed stage after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.plans.scratch import leaving_no_files
from emberline.sources.folders import Folder
from emberline.sources.tables import get_load_token

INPUT_MANIFEST_FILE = "_input.txt"

Step = Callable[[DataFrame], DataFrame]


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Step]], output: str
) -> DataFrame:
    """Run named stages in order on file-backed documents and return the final result.

    Each result is committed atomically to a Parquet folder such as `output/1-<name>`.
    A rerun skips completed stages, and fails if the input files or stage names have changed.
    If a stage's settings change, give it a new name or use a new `output`.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, output)
    names = [f"{number}-{name}" for number, (name, _) in enumerate(stages, 1)]
    _claim_output_folder(folder, "\n".join([get_load_token(docs), *names]))
    for name, (_, step) in zip(names, stages, strict=True):
        stage_folder = folder.child(name)
        if not stage_folder.exists():
            with folder.temporary_child("_staging") as staging:
                write_result(spark, partial(step, docs), staging.child(name).path)
                staging.child(name).move_to(stage_folder)
        docs = spark.read.parquet(stage_folder.path)
    return docs


def write_result(
    spark: SparkSession, compute: Callable[[], DataFrame], output: str
) -> None:
    """Write the result of `compute` as Parquet, failing before it runs if `output` exists."""
    require_path_absent(spark, output)
    with leaving_no_files(spark):
        compute().write.parquet(output)


def require_path_absent(spark: SparkSession, path: str) -> None:
    if Folder(spark, path).exists():
        raise FileExistsError(path)


def _claim_output_folder(folder: Folder, manifest: str) -> None:
    if not folder.child(INPUT_MANIFEST_FILE).exists():
        if any(name[0] not in "_." for name in folder.names()):
            raise FileExistsError(f"{folder.path} has other data")
        folder.write_text(INPUT_MANIFEST_FILE, manifest)
    if folder.read_text(INPUT_MANIFEST_FILE) != manifest:
        raise ValueError(
            f"{folder.path} holds the results of other input or other stages"
        )
