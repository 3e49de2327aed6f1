"""File listing and renaming on any file system Spark is configured for.

PySpark has no public API to list or rename files, so all Hadoop FileSystem calls are isolated here.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from posixpath import basename, join
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from carrylens.session import get_shared_dir


class Folder:
    """A directory on a Hadoop file system. Input and output paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(root_path).toString()

    def url(self, path: str = "") -> str:
        """Return the fully qualified URL of a path, for Spark readers and writers."""
        return f"{self.root}/{path}" if path else self.root

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._at(path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, fetched from the JVM as a single string."""
        statuses = self._fs.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths_str = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        urls = paths_str[1:-1].split(f",{self.root.partition(':')[0]}:")
        return sorted(get_path_suffix(url, pattern.count("/") + 1) for url in urls)

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. If the target exists, treat the move as already done."""
        target_path = self._at(target)
        if self._fs.exists(target_path):
            return
        self._fs.mkdirs(target_path.getParent())
        cause = None
        try:
            if self._fs.rename(self._at(source), target_path):
                return
        except Py4JJavaError as error:
            cause = error
        if not self._fs.exists(target_path):
            raise OSError(
                f"cannot move {self.url(source)} to {self.url(target)}"
            ) from cause

    def merge(self, source: str, target: str) -> None:
        """Move the files in ``source`` to ``target``, in one rename if the target doesn't exist."""
        if self.exists(source):
            self.move(source, target)
        # If another writer creates the target concurrently, the rename nests the source inside it.
        for source_dir in (
            (source, join(target, basename(source))) if target else (source,)
        ):
            for file in self.find(join(source_dir, "*")):
                self.move(file, join(target, basename(file)))

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        """Create a small text file; it must not exist yet."""
        stream = self._fs.create(self._at(path), False)
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()

    def read_lines(self, path: str) -> list[str]:
        """Return the lines of a small text file, or [] if it is missing or moved concurrently."""
        try:
            stream = self._fs.open(self._at(path))
        except Py4JJavaError:
            if self.exists(path):
                raise
            return []
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory and delete it on exit."""
        temp_dir = f"{prefix}{uuid4().hex}"
        self._fs.mkdirs(self._at(temp_dir))
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._at(temp_dir), True)

    def _at(self, path: str) -> JavaObject:
        return self._hadoop_path(self.url(path))


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the URL of a temporary directory under the shared directory and delete it on exit."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    with shared_dir.scratch(f"carrylens/{name}-") as temp_dir:
        yield shared_dir.url(temp_dir)


def get_path_suffix(path: str, count: int) -> str:
    """Return the last ``count`` components of a path."""
    return "/".join(path.split("/")[-count:])
