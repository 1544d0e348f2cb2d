"""Directory listing and small metadata file I/O on any storage accessible to the Spark session."""

import heapq
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class File(NamedTuple):
    """Metadata for a file in a directory listing."""

    path: str
    size: int
    modified_ms: int


def get_latest_files(files: Iterable[File], n: int) -> list[File]:
    """Return the ``n`` most recently modified files, newest first, breaking ties by path."""
    return heapq.nsmallest(n, files, key=lambda file: (-file.modified_ms, file.path))


def make_staging_path(path: str) -> str:
    """Return a unique path in the same directory, underscore-prefixed so readers ignore it."""
    return f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self.hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.hadoop = self.hadoop_path(location).getFileSystem(hadoop_conf)

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or network disk, as opposed to HDFS or an object store."""
        return self.hadoop.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self.hadoop.exists(self.hadoop_path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self.hadoop.isFile(self.hadoop_path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``; empty if the directory is missing."""
        names = (
            path.rsplit("/", 1)[-1] for (path,) in self._entries(directory, "getPath")
        )
        return sorted(name for name in names if name.startswith(prefix))

    def files(self, directory: str, suffix: str) -> Iterator[File]:
        """Recursively yield non-hidden files whose names end with ``suffix``.

        Unlike Spark's own listings, this includes empty files.
        """
        getters = "getPath", "isDirectory", "getLen", "getModificationTime"
        for path, is_directory, size, modified_ms in self._entries(directory, *getters):
            if _is_hidden(path):
                continue
            if is_directory == "true":
                yield from self.files(path, suffix)
            elif path.endswith(suffix):
                yield File(path, int(size), int(modified_ms))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self.hadoop.mkdirs(self.hadoop_path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.hadoop.rename(self.hadoop_path(source), self.hadoop_path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self.hadoop.open(self.hadoop_path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if ``path`` already exists."""
        staging_path = make_staging_path(path)
        with closing(
            self.hadoop.create(self.hadoop_path(staging_path), False)
        ) as stream:
            stream.write(text.encode())
        self.move(staging_path, path)

    def _java_class(self, name: str) -> JavaClass:
        """Resolve a Java class in one lookup, avoiding a classpath search per package segment."""
        return getattr(self._jvm, name)

    def _entries(self, directory: str, *getters: str) -> Iterator[tuple[str, ...]]:
        """Return the given Hadoop ``FileStatus`` getters' values as strings, one tuple per entry.

        A Py4J call is much slower than listing a file, so each getter is applied to all entries
        inside the JVM and its results are returned as a single delimited string.
        """
        statuses = (
            self.hadoop.listStatus(self.hadoop_path(directory))
            if self.exists(directory)
            else []
        )
        if not len(statuses):
            return iter(())
        iterator_utils = self._java_class(
            "org.apache.commons.collections4.IteratorUtils"
        )
        transformer_utils = self._java_class(
            "org.apache.commons.collections4.TransformerUtils"
        )
        join = self._java_class("org.apache.commons.lang3.StringUtils").join
        results = (
            iterator_utils.transformedIterator(
                iterator_utils.getIterator(statuses),
                transformer_utils.invokerTransformer(getter),
            )
            for getter in getters
        )
        return zip(*(join(result, "\0").split("\0") for result in results), strict=True)


def _is_hidden(path: str) -> bool:
    return path.rsplit("/", 1)[-1].startswith(("_", "."))
