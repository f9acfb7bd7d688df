"""Named Parquet tables and bucketed working tables.

Iterative graph jobs keep their per-round state in tables bucketed by vertex
id. A bucketed scan reports its hash partitioning to the planner, so joins
between the state, the edges and the next round's candidates need no shuffle
of the large sides, and each saved round doubles as a restart point.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from inkgraph.runtime import delete_folder, path_exists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _table_name(prefix: str) -> str:
    return f"ink_{prefix}_{uuid.uuid4().hex[:10]}"


def bucketed_table(df: DataFrame, path: str, cols: list[str], buckets: int, prefix: str = "t") -> str:
    """Write ``df`` to ``path`` bucketed by ``cols``; return the session table name registered for it."""
    name = _table_name(prefix)
    df.write.mode("overwrite").bucketBy(buckets, *cols).option("path", path).format("parquet").saveAsTable(name)
    return name


def drop_working_table(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Take ``name`` out of the catalog and delete ``path``, the folder that the same run wrote for it, if given."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if path:
        delete_folder(spark, path)


def open_bucketed_name(spark: SparkSession, path: str, schema_ddl: str, cols: list[str], buckets: int,
                       prefix: str = "t") -> str:
    name = _table_name(prefix)
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({', '.join(cols)}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its commit marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")
