"""Directories of binary files written by Spark tasks, on any filesystem that both Spark and Arrow can access.

Each task attempt writes uniquely named files and reports them as rows of the directory's manifest. Spark commits the
manifest like any other table, so it lists the files of exactly one attempt per task. Readers go through the manifest
and never see orphaned files from lost executors or speculative tasks.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidelined.runtime.folders import qualify_path
from sidelined.runtime.shipping import ship_package
from sidelined.sources.tables import get_table_path

# File sets larger than this are read with multiple files per task.
MAX_READ_TASKS = 100_000

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class FileSet:
    """A directory of files tracked by a manifest."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FileSet":
        """Return the file set for a directory, resolving its path the same way Spark does."""
        ship_package(spark)
        return cls(qualify_path(spark, path))

    def write(
        self,
        df: DataFrame,
        write_files: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
        stats_schema: str,
    ) -> DataFrame:
        """Write each partition's files and return the manifest. Fails if the directory already has a manifest.

        For each completed file, ``write_files`` yields its name as ``file`` along with the fields of ``stats_schema``.
        Sorting the manifest by ``file_order`` preserves the input row order.
        """
        schema = StructType.fromDDL(f"file string, file_order bigint, {stats_schema}")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            order_offset = TaskContext.get().partitionId() << 32
            entries = [
                {"file_order": order, **entry}
                for order, entry in enumerate(write_files(batches), order_offset)
            ]
            yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(schema))

        df.mapInArrow(write_partition, schema).write.parquet(
            get_table_path(self.uri, "manifest")
        )
        return self.manifest(df.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, which has one row per file."""
        return spark.read.parquet(get_table_path(self.uri, "manifest"))

    @staticmethod
    def read(
        manifest_df: DataFrame,
        read_file: Callable[..., Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Distribute manifest rows across tasks and call ``read_file`` with each row's columns as keyword arguments."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from read_file(**entry)

        num_partitions = min(max(manifest_df.count(), 1), MAX_READ_TASKS)
        return manifest_df.repartitionByRange(num_partitions, "file").mapInArrow(
            read_partition, schema
        )

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream. Must be called inside a task."""
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        filesystem, base_dir = self._storage()
        filesystem.create_dir(base_dir)
        return name, filesystem.open_output_stream(
            f"{base_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the set for random-access reads."""
        filesystem, base_dir = self._storage()
        return filesystem.open_input_file(f"{base_dir}/{name}")

    def _storage(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe="/:@")
        )
