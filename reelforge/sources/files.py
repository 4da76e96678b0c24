"""File system helpers that resolve paths through Spark's Hadoop configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves to the same location outside Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


class ScratchFolder:
    """A new scratch folder that can also be deleted explicitly before the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = create_scratch_folder(spark)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/reelforge-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
