"""File system backends: the Hadoop API for any file system, and direct OS access for locally mounted ones."""

from __future__ import annotations

import os
import re
import shutil
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether Spark treats ``path`` as an absolute path on the local file system."""
    if not re.match("/[^/]", path):
        return bool(re.match("file:(//)?/[^/]", path))
    default_fs = spark.conf.get(
        "fs.defaultFS", None
    ) or spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    return default_fs.startswith("file:")


class HadoopFileSystem:
    """A backend for the Hadoop file system containing the path ``anchor``, using the session's configuration."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        self._system = self._path(anchor).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        paths = self.strings(
            self._paths_of(self._system.listStatus(self._path(folder)))
        )
        return [path.rpartition("/")[2] for path in paths]

    def modified_at(self, path: str) -> float | None:
        try:
            return (
                self._system.getFileStatus(self._path(path)).getModificationTime()
                / 1000
            )
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None

    def write(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def delete(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def qualified(self, path: str) -> Any:
        return self._system.makeQualified(self._path(path))

    def strings(self, java_array: Any) -> list[str]:
        """Convert a JVM array to a list of strings in bulk, avoiding a Py4J call per element."""
        joined = self._as_sequence(java_array).mkString("\0")
        return joined.split("\0") if joined else []


class MountedFileSystem:
    """A backend for local disks and shared mounts.

    Without its native library, Hadoop spawns a process for every local file and directory it creates, which would take
    longer than unloading a small partition. Hadoop's ``.crc`` checksum files are moved along with their data files.
    """

    def exists(self, path: str) -> bool:
        return _to_local_path(path).exists()

    def names(self, folder: str) -> list[str]:
        local_path = _to_local_path(folder)
        names = os.listdir(local_path) if local_path.is_dir() else [local_path.name]
        return [
            name
            for name in names
            if not (name.startswith(".") and name.endswith(".crc"))
        ]

    def modified_at(self, path: str) -> float | None:
        try:
            return _to_local_path(path).stat().st_mtime
        except FileNotFoundError:
            return None

    def write(self, path: str, content: bytes) -> None:
        _to_local_path(path).parent.mkdir(parents=True, exist_ok=True)
        _to_local_path(path).write_bytes(content)

    def read(self, path: str) -> bytes:
        return _to_local_path(path).read_bytes()

    def make_folder(self, folder: str) -> None:
        _to_local_path(folder).mkdir(parents=True, exist_ok=True)

    def rename(self, source: str, target: str) -> None:
        source_path = _to_local_path(source)
        target_path = _to_local_path(target)
        source_path.rename(target_path)
        if (
            target_path.is_file()
            and (
                checksum_path := source_path.with_name(f".{source_path.name}.crc")
            ).exists()
        ):
            checksum_path.rename(target_path.with_name(f".{target_path.name}.crc"))

    def delete(self, path: str) -> None:
        if _to_local_path(path).is_dir():
            # Ignore errors, since tasks from a failed job may still be writing to the directory.
            shutil.rmtree(_to_local_path(path), ignore_errors=True)
        else:
            _to_local_path(path).unlink(missing_ok=True)


def _to_local_path(path: str) -> Path:
    return Path(re.sub("^file:(//)?", "", path))
