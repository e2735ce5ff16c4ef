"""Directory utilities for Hadoop-compatible file systems."""

import uuid
from typing import Any

from pyspark.sql import SparkSession


class NewFolder:
    """A uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def subfolder(self, name: str) -> str:
        """Return the path of a subdirectory, creating it if it does not exist."""
        file_system, path = resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        file_system.mkdirs(path)
        return f"{self.path}/{name}"

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete the directory, or only `subfolder` if given."""
        file_system, path = resolve_hadoop_path(self._spark, f"{self.path}/{subfolder}")
        file_system.delete(path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`. The catalog and the file writer resolve relative paths differently."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
