"""Output folder helpers for queries."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import get_checkpoint_dir
from starsift.sources.archive import write_lines
from starsift.sources.output import OutputFolder
from starsift.sources.tables import read_table


def claim_output_folder(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    out_dir: str | None,
    *input_tables: str,
) -> OutputFolder:
    """Reserve `out_dir` for this job and input, or use a new folder in the checkpoint directory.

    `out_dir` is rejected if any of the `input_tables` that its results depend on has changed.
    """
    if out_dir is None:
        name = f"{job_name}-{uuid.uuid4().hex}"
        return OutputFolder(
            spark, f"{get_checkpoint_dir(spark)}/starsift-output/{name}"
        )
    output = OutputFolder(spark, out_dir)
    inputs = {name: read_table(spark, data_dir, name) for name in input_tables}
    output.claim("query", name=job_name, data_dir=data_dir, **inputs)
    return output


def unpack_archive(data_dir: str, output: OutputFolder) -> str:
    """Write the raw rating and movie line tables as text files and return the folder path."""
    spark = output.spark

    def write_archive(path: str) -> None:
        run_concurrently(
            spark,
            lambda: write_lines(
                read_table(spark, data_dir, "rating_lines"), f"{path}/ratings"
            ),
            lambda: write_lines(
                read_table(spark, data_dir, "movie_lines"), f"{path}/movies"
            ),
        )

    return output.publish("archive", write_archive)
