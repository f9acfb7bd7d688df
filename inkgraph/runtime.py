"""Session-level helpers: the shared scratch folder and file-system checks.

Iterative jobs cut their lineage by writing each round to tables under the
folder the cluster names in ``spark.checkpoint.dir``. Nothing here falls back
to a machine-local folder: if no checkpoint folder is configured the caller
must set one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, as configured by the cluster."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a folder that every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return a scan of it.

    The scan has no lineage to recompute, outlives lost executors, and has a size that the planner knows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_json(spark: SparkSession, path: str, obj) -> None:
    """Write a small JSON document (run metadata) to ``path``, replacing it.

    It is written beside ``path`` first, so a stop in between leaves the new document whole.
    """
    fs, target = _fs(spark, path)
    _, p = _fs(spark, f"{path}.new")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(obj).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(target, False)
    fs.rename(p, target)


def read_json(spark: SparkSession, path: str):
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        _, p = _fs(spark, f"{path}.new")  # a stop came between the two steps of write_json
        if not fs.exists(p):
            return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return json.loads("\n".join(lines))
    finally:
        stream.close()


def run_buckets(spark: SparkSession, run_dir: str, resume: bool, buckets: int, **settings) -> int:
    """The bucket count of a run's saved tables: that of the run to resume, else ``buckets``.

    A run that was saved with other ``settings`` is refused.
    """
    path = f"{run_dir}/run.json"
    saved_run = read_json(spark, path) if resume else None
    if saved_run is None:
        write_json(spark, path, {"buckets": buckets, "settings": settings})
        return buckets
    if saved_run["settings"] != json.loads(json.dumps(settings)):
        raise ValueError(f"the run in {run_dir} was saved with {saved_run['settings']}, not {settings}")
    return int(saved_run["buckets"])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
