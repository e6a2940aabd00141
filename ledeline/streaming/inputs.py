"""Streaming sources that read files as they arrive or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledeline.sources.folders import Folder

_MIN_ROWS_PER_FILE = 200


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of micro-batches by copying its rows, in order, to files at ``path``."""
    spark = df.sparkSession
    rows_per_batch = max(math.ceil(df.count() / num_batches), 1)
    rows_per_file = max(
        math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        min(rows_per_batch, _MIN_ROWS_PER_FILE),
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    num_files = Folder(spark, path).count("part-*")
    return read_file_stream(
        spark, path, df.schema, max(math.ceil(num_files / num_batches), 1)
    )
