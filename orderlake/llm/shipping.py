"""Distribute this package to the executors so that its Python tasks can run where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from orderlake.operators.checkpoints import new_shared_path
from orderlake.sources.files import create_file_atomically

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and add them to the executors' Python path, once per SparkContext.

    Does nothing if the package was imported from an archive, since the executors already have it.
    """
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_path = f"{new_shared_path(spark, package_dir.name)}.zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        create_file_atomically(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
