"""Helpers for paths, directory listings and JSON metadata files on any file system configured in Spark."""

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.streaming import DataStreamReader


def join_path(root: str, *parts: str) -> str:
    """Append path segments to a root that may have a trailing slash."""
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def join_glob(root: str, pattern: str) -> str:
    """Append a glob pattern to a root, escaping the root so that only `pattern` is expanded."""
    return join_path(escape_glob(root), pattern)


def relative_path(depth: int) -> Column:
    """Return the last `depth` segments of each row's source file path."""
    # Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
    return url_decode(
        replace(
            substring_index("_metadata.file_path", "/", -depth), lit("+"), lit("%2B")
        )
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that also picks up late-arriving files with old modification times.

    By default, Spark silently skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class Location:
    """A path or URI accessed through the same Hadoop connectors as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, root: str, *parts: str):
        self.spark = spark
        self.uri = join_path(root, *parts)
        self.path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self.file_system = self.path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.path).isDirectory()

    def is_mounted(self) -> bool:
        """Return whether this path is on a local or mounted file system rather than HDFS or an object store."""
        return self.file_system.getUri().getScheme() == "file"

    def child_names(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]

    def matching_files(self) -> dict[str, int]:
        """Return the sizes of files matching this glob, keyed by path. Hidden files are skipped, as in Spark."""
        statuses = self.file_system.globStatus(self.path) or ()
        sizes = {
            status.getPath().toString(): status.getLen()
            for status in statuses
            if status.isFile()
        }
        return {
            path: size
            for path, size in sizes.items()
            if not path.rpartition("/")[2].startswith((".", "_"))
        }

    def resolved_uri(self) -> str:
        """Return the fully qualified URI on the underlying file system. The path must exist."""
        return self.file_system.resolvePath(self.path).toUri().toString()

    def make_folder(self) -> "Location":
        self.file_system.mkdirs(self.path)
        return self

    def move_child(self, name: str, target_dir: "Location") -> None:
        if not self.file_system.rename(
            self.path.suffix(f"/{name}"), target_dir.path.suffix(f"/{name}")
        ):
            raise OSError(f"Could not move {name} from {self.uri} to {target_dir.uri}")

    def read_note(self) -> dict[str, Any]:
        """Read the JSON metadata at this path, or return an empty dict if the file does not exist."""
        if not self.exists():
            return {}
        try:
            return json.loads(self._read_bytes())
        except json.JSONDecodeError:
            return json.loads(self._spare()._read_bytes())

    def write_note(self, **fields: Any) -> None:
        """Write JSON metadata to this path. If the write is interrupted, readers see the old or the new version.

        Not every file system replaces files atomically, so a backup copy is written first.
        """
        for target in (self._spare(), self):
            with closing(self.file_system.create(target.path, True)) as stream:
                stream.write(json.dumps(fields).encode())

    def _spare(self) -> "Location":
        return Location(self.spark, f"{self.uri}.spare")

    def _read_bytes(self) -> bytes:
        with closing(self.file_system.open(self.path)) as stream:
            return bytes(stream.readAllBytes())
