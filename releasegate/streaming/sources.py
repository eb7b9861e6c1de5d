"""File-stream readers for the control and snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_location(directory: str, name: str) -> str:
    """Stream path of a table stored as ``<directory>/<name>.parquet``, a
    single file or a folder new files land in (glob, so both match)."""
    return f"{directory.rstrip('/')}/{name}.parquet*"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream with a fixed schema (streams never infer one)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
