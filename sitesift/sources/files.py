"""Small-file operations on any file system accessible to Spark."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from sitesift.session import scratch_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\,])", r"\\\1", path)


def get_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI, for use on executors.

    As with Spark's own readers, a ``file:`` location must be mounted on every node.
    """
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class HadoopFileSystem:
    """A wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def count_and_size(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def size(self, path: str) -> int:
        return self.count_and_size(path)[1]

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file, which limits read parallelism."""
        parquet = self._gateway.jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(self._path(path), self._conf)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def fingerprint(self, path: str) -> str:
        """Return a string that changes when files at ``path`` are added, removed or replaced."""
        modified_at = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return f"{self.qualified(path)} {self.count_and_size(path)} {modified_at}"

    def names(self, folder: str) -> list[str]:
        """Return a folder's non-hidden entry names, sorted, or ``[]`` if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``name, is_folder`` for a folder's direct children, using a paginated listing."""
        statuses = self._fs.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()

    def settings(self) -> dict[str, str]:
        """Return the Hadoop settings another process needs to access the same file systems."""
        return dict(self._conf.getValByRegex(r"^(fs|dfs|hadoop\.security)\."))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match's name, or None, without fetching every name from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_whole(
        self, path: str, parts: Iterable[bytes | str], replace: bool
    ) -> None:
        """Write a file atomically. Each part is either raw bytes or the path of a file to copy.

        Raises ``FileExistsError`` if the file already exists and ``replace`` is false.
        """
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_partial-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as output_stream:
            for part in parts:
                if isinstance(part, bytes):
                    output_stream.write(part)
                else:
                    self._copy_into(part, output_stream)
        if replace:
            self._rename_over(temp_path, target)
        elif self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)

    def _copy_into(self, path: str, output_stream) -> None:
        source = self._path(path)
        with closing(source.getFileSystem(self._conf).open(source)) as input_stream:
            input_stream.transferTo(output_stream)

    def _rename_over(self, source, target) -> None:
        """Rename and overwrite, which a plain rename won't do on some file systems (e.g. HDFS)."""
        options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
        options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(source, target, options)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path in the shared scratch space and delete it recursively on exit."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        hadoop_fs = HadoopFileSystem(spark, path)
        hadoop_fs._fs.delete(hadoop_fs._path(path), True)
