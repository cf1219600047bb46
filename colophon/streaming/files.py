"""Streaming file sources and sinks that run until all available input is processed."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from colophon.schema import RECORDS_SCHEMA
from colophon.sources.dump import LINE_END, parse_text_records
from colophon.sources.storage import Storage

# Cap the micro-batch size so that an interruption during a backlog loses little work.
MAX_BYTES_PER_TRIGGER = 256 * 1024**3

# By default Spark ignores files over a week older than the newest, which could skip a late drop.
_MAX_FILE_AGE = "36500d"


def stream_dump(
    spark: SparkSession, landing_dir: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream records from the JSON Lines files in a landing directory and its subdirectories."""
    reader = _create_stream_reader(spark, batch_bytes).option(
        "recursiveFileLookup", True
    )
    return parse_text_records(reader.text(landing_dir, lineSep=LINE_END))


def stream_records(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream landed records from a Parquet directory or a single Parquet file."""
    storage = Storage(spark, path)
    if storage.exists(path) and not storage.is_folder(path):
        # Spark only streams from directories and globs, so convert the file path to a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(RECORDS_SCHEMA)
        .parquet(path)
        .select(*RECORDS_SCHEMA.names)
    )


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run the streaming query over all currently available input, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_folder(df: DataFrame, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append available rows exactly once to a Parquet directory and return its full contents.

    This stream must be the directory's only writer: readers see only the files it has committed.
    """
    run_available_now(
        df.writeStream.format("parquet").option("path", target_dir), checkpoint_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(target_dir)


def append_batches(
    df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    target_dir: str,
    checkpoint_dir: str,
) -> None:
    """Transform each available micro-batch and write it to its own Parquet subdirectory.

    ``transform_fn`` receives a static DataFrame, so it can run actions on it, materialize it and
    reread it. Writes are atomic and idempotent: a replayed batch is skipped if its subdirectory
    already exists.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        storage = Storage(batch_df.sparkSession, target_dir)
        batch_dir = f"{target_dir}/batch={batch_id}"
        if storage.exists(batch_dir):
            return
        with storage.drafting(batch_dir) as staging_path:
            transform_fn(batch_df).write.parquet(staging_path)

    run_available_now(df.writeStream.foreachBatch(write_batch), checkpoint_dir)
