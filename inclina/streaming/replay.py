"""Run a streaming job on files in a landing directory, or backfill it from a stored input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from inclina.schema import INPUT_SCHEMAS, LINE_SCHEMA
from inclina.sources import files
from inclina.sources.inputs import read_input
from inclina.sources.store import Output
from inclina.streaming.streams import StreamJob, read_parquet_stream, read_text_stream

StreamJobFactory = Callable[[DataFrame, Output], StreamJob]


def run_stream_job(
    job_factory: StreamJobFactory,
    output: Output,
    input_dir: str,
    input_name: str,
    landing_dir: str = "",
) -> DataFrame:
    """Run the job from ``job_factory`` on a stream of the named input and return its table.

    If ``landing_dir`` is set, the job processes the files that have arrived there since its last
    run: Parquet event files or raw text files. Otherwise, the stored input is replayed.
    """
    if not landing_dir:
        return replay(
            job_factory,
            output,
            read_input(output.spark, input_dir, input_name),
            input_name,
        )
    if INPUT_SCHEMAS[input_name] == LINE_SCHEMA:
        job = job_factory(read_text_stream(output.spark, landing_dir), output)
    else:
        job = job_factory(
            read_parquet_stream(output.spark, landing_dir, INPUT_SCHEMAS[input_name]),
            output,
        )
    job.catch_up()
    return job.table.read()


def replay(
    job_factory: StreamJobFactory,
    output: Output,
    df: DataFrame,
    input_name: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``df`` through a streaming job in batches and return the job's table.

    Each batch is published atomically, and a source file is never split across batches. Batches
    published by an earlier attempt are not written again.
    """
    spark = output.spark
    landing_dir = output.path(f"landing/{input_name}")
    hash_cols = ["file_name"] if "file_name" in df.columns else df.columns
    batch_index_col = pmod(xxhash64(*hash_cols), num_batches)
    existing_batches = [
        child
        for child in files.children(spark, landing_dir)
        if child.startswith("batch-")
    ]
    if not all(child.endswith(f"-of-{num_batches}") for child in existing_batches):
        raise ValueError(f"{landing_dir} holds a replay with another number of batches")

    for batch_index in range(num_batches):
        batch_name = f"batch-{batch_index + 1}-of-{num_batches}"
        if batch_name not in existing_batches:
            with files.staged(spark, f"{landing_dir}/{batch_name}") as staging_path:
                df.filter(batch_index_col == batch_index).write.parquet(staging_path)
        job = job_factory(
            read_parquet_stream(spark, landing_dir, INPUT_SCHEMAS[input_name]), output
        )
        job.catch_up()
    return job.table.read()
