"""Small-file I/O and folder listings on any Hadoop file system that Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Unreachable storage raises an error instead of returning ``False``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the fully qualified ``path`` is under ``folder``, which need not be qualified."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return path.startswith(fs.makeQualified(hadoop_path).toString().rstrip("/") + "/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file directly under ``folder``, keyed by path."""
    return {
        status.getPath().toString(): status.getLen()
        for status in _list_data_files(spark, folder)
    }


def publish_files(spark: SparkSession, staged: str, folder: str) -> None:
    """Move the data files from ``staged`` into ``folder``. Safe to retry: a rerun completes an interrupted move."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    for source in [status.getPath() for status in _list_data_files(spark, staged)]:
        if not fs.rename(source, hadoop_path.suffix(f"/{source.getName()}")):
            raise OSError(f"could not move {source} into {folder}")


def _list_data_files(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [
        status
        for status in fs.listStatus(hadoop_path)
        if status.getPath().getName()[0] not in "._"
    ]


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string from the file's size and modification time, which changes on every rewrite."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}@{status.getModificationTime()}"


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file via a temporary file and a rename, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, options)


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
