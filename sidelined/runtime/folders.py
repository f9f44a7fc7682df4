"""Path and directory helpers for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sidelined-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, input_dir: str
) -> str:
    """Return ``output_dir``, which must differ from ``input_dir``, or a unique shared path if it is None."""
    if output_dir is None:
        return make_unique_path(spark, "output")
    if qualify_path(spark, output_dir) == qualify_path(spark, input_dir):
        raise ValueError(
            f"the output folder must differ from the input folder {input_dir}"
        )
    return output_dir


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path on any storage that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


@contextmanager
def replacing(spark: SparkSession, path: str, staged: bool = False) -> Iterator[str]:
    """Yield a write location whose contents end up at ``path`` on successful exit.

    Spark's overwrite mode deletes existing data before writing. This stages the new version instead, leaving the
    previous one in place until the write completes and then archiving it in a sibling ``_superseded`` directory.
    If ``path`` does not exist yet, it is written directly unless ``staged`` is set.
    """
    fs, target_path = get_hadoop_path(spark, path)
    target_exists = fs.exists(target_path)
    if not (target_exists or staged):
        yield path
        return

    parent_dir = target_path.getParent().toString()
    version_name = f"{target_path.getName()}-{uuid.uuid4().hex}"
    _, staging_path = get_hadoop_path(spark, f"{parent_dir}/_incoming/{version_name}")
    _, archive_path = get_hadoop_path(spark, f"{parent_dir}/_superseded/{version_name}")
    yield staging_path.toString()
    target_cleared = not target_exists or (
        fs.mkdirs(archive_path.getParent()) and fs.rename(target_path, archive_path)
    )
    if not (target_cleared and fs.rename(staging_path, target_path)):
        raise OSError(f"could not put {staging_path} in place of {path}")
