"""Streaming sources and runners over landed message files."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Default allowed lateness of event time (the watermark delay).
DEFAULT_LATENESS = "10 minutes"


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a landed Parquet table, whether ``path`` is a folder or one file.

    New files under a folder arrive as new micro-batches, in the order they landed.
    """
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path.rstrip("/")))
    if single_file:
        parent, name = posixpath.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(path)
    # A landing folder of a few large files reads each micro-batch in a few
    # tasks; spread such batches over the cores before parsing.
    cores = spark.sparkContext.defaultParallelism
    return stream.repartition(cores) if len(files) < cores else stream


def event_time(col: str = "received_at") -> Column:
    """Zoneless receive times as the zoned type watermarks require (UTC session)."""
    return F.col(col).cast("timestamp")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``batch_fn`` and stop.

    The checkpoint records source offsets and operator state, so a restart with
    the same checkpoint resumes after the last committed micro-batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
