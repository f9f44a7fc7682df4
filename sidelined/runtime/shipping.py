"""Distribute this package's code to the executors."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import closing
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from sidelined.runtime.folders import make_unique_path, get_hadoop_path

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_TO = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it with ``addPyFile`` once per application, so executors need no install."""
    sc = spark.sparkContext
    package = resources.files("sidelined")
    with _SHIPPING_LOCK:
        if sc in _SHIPPED_TO:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_module_sources(package, package.name):
                archive.writestr(name, source)
        fs, zip_path = get_hadoop_path(
            spark, make_unique_path(spark, package.name) + ".zip"
        )
        with closing(fs.create(zip_path)) as stream:
            stream.write(zip_buffer.getvalue())
        fs.deleteOnExit(zip_path)
        sc.addPyFile(fs.makeQualified(zip_path).toString())
        _SHIPPED_TO.add(sc)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
