"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgraph.runtime import is_folder, list_dir


def parquet_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``name_glob``)."""
    r = spark.readStream.schema(schema)
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None):
    """Stream ``<tables_dir>/<table>.parquet``, which may be one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return parquet_stream(spark, tables_dir, schema, f"{table}.parquet", max_files_per_trigger)


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def committed_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """Batch ids of complete version folders ``<folder>/v=<id>``."""
    out = []
    for name in list_dir(spark, folder):
        if name.startswith(prefix):
            base = f"{folder}/{name}"
            if "_SUCCESS" in list_dir(spark, base):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    vs = [v for v in committed_versions(spark, folder) if v < batch_id]
    return vs[-1] if vs else None
