"""Support for Python code on executors: package distribution, and file access outside Spark's data sources."""

import io
import re
import zipfile
from contextlib import closing
from pathlib import Path
from string import punctuation
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from playmart.sources.files import Location
from playmart.sources.workspace import new_shared_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make playmart importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(spark, f"{new_shared_path(spark, 'code')}.zip")
        with closing(target.file_system.create(target.path)) as stream:
            stream.write(zip_buffer.getvalue())
        target.file_system.deleteOnExit(target.path)
        spark.sparkContext.addPyFile(target.resolved_uri())
    _shipped_contexts.add(spark.sparkContext)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation))
