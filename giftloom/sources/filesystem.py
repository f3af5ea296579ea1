"""Basic file operations on any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the :meth:`absolute` path with special characters percent-encoded."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def paths(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(f"/{pattern}")]

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with self.open_for_writing() as stream:
            stream.write(text.encode())

    def open_for_writing(self) -> closing:
        """Open a binary output stream that creates or overwrites this file."""
        return closing(self._fs.create(self._path, True))

    def copy_into(self, output_stream, skip_bytes: int = 0) -> int:
        """Append this file to a stream from :meth:`open_for_writing` and return the byte count."""
        with closing(self._fs.open(self._path)) as input_stream:
            input_stream.readNBytes(skip_bytes)
            return input_stream.transferTo(output_stream)

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._hadoop_path(target)):
            raise OSError(f"Could not move {self._path.toString()} to {target}")

    def make_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. Raise if it exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now, only if :meth:`make_temporary_folder` created it in this run."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def _glob(self, suffix: str):
        return self._fs.globStatus(self._path.suffix(suffix)) or ()

    def _hadoop_path(self, path: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)


def require_paths(spark: SparkSession, description: str, *paths: str) -> None:
    """Check that all paths exist, raising one ``FileNotFoundError`` that lists any missing ones."""
    missing_paths = [path for path in paths if not Location(spark, path).exists()]
    if missing_paths:
        raise FileNotFoundError(f"Missing {description}: {', '.join(missing_paths)}")
