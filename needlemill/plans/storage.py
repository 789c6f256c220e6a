"""Shared storage utilities: reliable checkpoints, work folders and path helpers."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, and use it for checkpoints if no directory is set.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="needlemill-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but materialize as Parquet so the optimizer sees the actual size.

    A checkpoint inherits its plan's size estimate. In iterative joins, the number of digits in that
    estimate multiplies with each iteration until planning takes longer than execution. Call this
    once per iteration to reset the estimate.
    """
    path = new_work_folder(rows.sparkSession, "round")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark's readers do, to a percent-encoded URI with a scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that ``pyarrow.fs`` can resolve on any node."""
    return re.sub(r"^s3[an]:", "s3:", absolute_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
