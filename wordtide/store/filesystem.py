"""Directory operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import copy
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

# Callback that deletes files replaced by a rewrite. The caller supplies it; jobs never delete files on their own.
RemovePathsFn = Callable[[Sequence[str]], None]


def print_files(files: Sequence[str]) -> None:
    """Print the paths of replaced files for external cleanup."""
    for file in files:
        print(file)


class Folder:
    """Hadoop path wrapper for the file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._hadoop_path(child.path)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> Iterator[str]:
        """Lazily yield the names of the directory's entries, or nothing if it does not exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of the `<column>=<integer>` subdirectories in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def make_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist. It is deleted on exit or by the returned callback."""
        self._make_new()
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            if self._fs.delete(self._path, True):
                self._fs.cancelDeleteOnExit(self._path)

        return cleanup

    def make_own(self) -> RemovePathsFn:
        """Create this directory, which must not exist, and return a callback that only deletes files inside it."""
        self._make_new()
        root_prefix = f"{self._fs.makeQualified(self._path).toString()}/"

        def remove_files(files: Sequence[str]) -> None:
            for file in files:
                path = self._fs.makeQualified(self._hadoop_path(file))
                if not path.toString().startswith(root_prefix):
                    raise ValueError(f"{file} is not in {self.path}")
                self._fs.delete(path, False)

        return remove_files

    def own_if_new(self) -> RemovePathsFn:
        """Return `make_own()` for a new directory, otherwise `print_files` to avoid deleting an earlier run's files."""
        return print_files if self.exists() else self.make_own()

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write a small text file to this path, which must not exist."""
        staging_path = self._hadoop_path(f"{self.path}.attempt-{uuid.uuid4().hex}")
        stream = self._fs.create(staging_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(staging_path, self._path):
            raise OSError(f"could not publish {self.path}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: int | str,
    ) -> None:
        """Atomically write `df` to the subdirectory `name`, unless it already exists.

        Rows are written to a staging directory that Spark's readers ignore, which is then renamed.
        Streaming checkpoints rely on the same atomic rename.
        """
        target = self / name
        if target.exists():
            return
        staging_dir = self / f"_attempt-{uuid.uuid4().hex}"
        df.write.options(**options).partitionBy(*partition_by).parquet(staging_dir.path)
        if not self._fs.rename(staging_dir._path, target._path):
            raise OSError(f"could not publish {staging_dir.path} as {target.path}")

    def _make_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
