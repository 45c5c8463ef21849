"""File utilities built on the Hadoop FileSystem API, so they work on HDFS, object stores and local mounts."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations on paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = os.fspath(root)
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._system.getFileStatus(self._locate(name)).isFile()

    def stamp(self, name: str) -> str:
        """Return a fingerprint of a file's size and modification time, used to detect rewrites."""
        status = self._system.getFileStatus(self._locate(name))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def children(self, name: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )

    def partitions(self, name: str) -> list[str]:
        """List the ``<column>=<value>`` partition directories directly under a directory."""
        return [
            os.path.join(name, child) for child in self.children(name) if "=" in child
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fail if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._locate(name), self._locate(new_name)
        ):
            error_cls = FileExistsError if self.exists(new_name) else OSError
            raise error_cls(f"Cannot move {self.path(name)} to {self.path(new_name)}.")

    def remove(self, name: str) -> None:
        self._system.delete(self._locate(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a file or directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file; fail if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        self.move(temp_name, name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
