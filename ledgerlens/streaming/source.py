"""Read landed Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.versions import file_system


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of a folder, or one file.

    A file source watches folders only, so a single file is picked by its name out of the folder that holds it.
    """
    fs, place = file_system(spark, path)
    if fs.getFileStatus(place).isFile():
        path, glob = place.getParent().toString(), place.getName()
    options = {"pathGlobFilter": glob, "maxFilesPerTrigger": max_files_per_trigger}
    return spark.readStream.schema(schema).options(**{k: v for k, v in options.items() if v}).parquet(path)
