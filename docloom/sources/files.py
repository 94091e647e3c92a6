"""Folder listings and small metadata files on any file system accessible to Spark."""

import uuid
from contextlib import closing

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import to_java_array


class Folder:
    """A folder on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of this folder or subfolder ``name``, or ``[]`` if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._child(name))
        entries = (
            statuses[index].getPath().getName() for index in range(len(statuses))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def create_from_lines(self, name: str, lines: DataFrame) -> None:
        """Write the partitions of ``lines`` in parallel, then concatenate them in order into one new text file.

        ``lines`` must not be empty. HDFS concatenates part files without moving data. On file systems without concat
        support, the bytes are streamed through the driver.
        """
        temp_dir = f".draft-{uuid.uuid4().hex}"
        lines.write.text(f"{self.path}/{temp_dir}")
        first, *rest = (
            self._child(f"{temp_dir}/{file}")
            for file in self.names(temp_dir)
            if file.startswith("part-")
        )
        try:
            if rest:
                self._system.concat(
                    first,
                    to_java_array(
                        self._spark.sparkContext._gateway, self._path_class, rest
                    ),
                )
        except UnsupportedOperationException:
            first = self._copied([first, *rest], self._child(f"{temp_dir}/whole"))
        self.rename(f"{temp_dir}/{first.getName()}", name)
        self._system.delete(self._child(temp_dir), True)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.exists(new_name) or not self._system.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove_on_exit(self) -> None:
        """Mark this folder for deletion on exit. Use only for temporary folders that this application just created."""
        self._system.deleteOnExit(self._child(""))

    def _copied(self, sources: list, target):
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._system.create(target, False)) as output:
            for source in sources:
                with closing(self._system.open(source)) as stream:
                    copy_bytes(stream, output, self._system.getConf(), False)
        return target

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
