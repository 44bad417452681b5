"""File operations using the Hadoop FileSystem API, so they work on any storage Spark writes to."""

import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark import SparkContext

# Unlike HDFS, the local file system lets a rename overwrite a file, so serialize across threads.
_RENAME_LOCK = threading.Lock()


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, context: SparkContext):
        self._path_type = context._jvm.org.apache.hadoop.fs.Path
        self._settings = context._jsc.hadoopConfiguration()

    def full_address(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, pattern: str, last_only: bool = False) -> list[str]:
        """List the file and directory names that match a glob pattern, in ascending order."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path) or []
        statuses = [matches[-1]] if matches and last_only else matches
        return [status.getPath().getName() for status in statuses]

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> bool:
        """Write to a temporary file and rename it, so readers never see a partial write.

        Returns False if the file already exists.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the JVM exits."""
        path = f"{parent}/quotefolio-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
