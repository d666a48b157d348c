"""File system operations that Spark's readers and writers do not provide. They act on paths, never on rows."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, TypeVar
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from lakeferry.storage.systems import HadoopFileSystem, MountedFileSystem, is_mounted

SUCCESS_MARKER = "_SUCCESS"
MAX_PARALLEL_CALLS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_visible(name: str) -> bool:
    """Return whether Spark reads a file or directory with this name."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def parent_of(path: str) -> str:
    return path.rpartition("/")[0]


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def parallel_map(func: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply ``func`` to the items concurrently, since file system calls are network-bound."""
    items = list(items)
    if len(items) <= 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


class FileSystemClient:
    """A client for the file system containing the path ``anchor``. Paths are plain strings."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._spark, self._anchor = spark, anchor
        self._system = (
            MountedFileSystem() if is_mounted(spark, anchor) else self._hadoop
        )

    @cached_property
    def _hadoop(self) -> HadoopFileSystem:
        return HadoopFileSystem(self._spark, self._anchor)

    def exists(self, path: str) -> bool:
        return self._system.exists(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
        return sorted(self._system.names(folder)) if self.exists(folder) else []

    def data_files(self, folder: str) -> list[str]:
        """Return the relative paths of the files Spark reads in ``folder`` and its partition directories."""
        names = list(filter(is_visible, self.names(folder)))
        partition_dirs = [name for name in names if "=" in name]
        listings = zip(
            partition_dirs,
            parallel_map(lambda name: self.names(f"{folder}/{name}"), partition_dirs),
        )
        nested_files = [
            f"{directory}/{name}"
            for directory, entries in listings
            for name in entries
            if is_visible(name)
        ]
        return [name for name in names if "=" not in name] + nested_files

    def modified_at(self, path: str) -> float | None:
        """Return the modification time in epoch seconds, by the storage system's clock, or None if the path is missing."""
        return self._system.modified_at(path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        return self._hadoop.qualified(path).toUri().toString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path without percent-encoding, as catalogs accept and display it."""
        return self._hadoop.qualified(path).toString()

    def feeds(self, folder: str, rows: DataFrame) -> bool:
        """Return whether any input file of ``rows`` is under ``folder``."""
        prefix = _strip_scheme(self.uri(folder)) + "/"
        return any(
            _strip_scheme(uri).startswith(prefix)
            for uri in self._hadoop.strings(rows._jdf.inputFiles())
        )

    def touch(self, path: str) -> None:
        self._system.write(path, b"")

    def mark_finished(self, folder: str) -> None:
        if not self.is_finished(folder):
            self.touch(f"{folder}/{SUCCESS_MARKER}")

    def is_finished(self, folder: str) -> bool:
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def write_json(self, path: str, document: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_path = f"{parent_of(path)}/.{uuid.uuid4().hex}"
        self._system.write(temp_path, json.dumps(document).encode())
        self.move(temp_path, path)

    def read_json(self, path: str) -> Any:
        return json.loads(self._system.read(path))

    def make_folder(self, folder: str) -> None:
        self._system.make_folder(folder)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. The target must not exist, but its parent directory must."""
        if self.exists(target):
            raise FileExistsError(f"could not move {source} to {target}")
        self._system.rename(source, target)


class ScratchPath:
    """A temporary path with a unique random name, so everything under it belongs to the current run.

    This is the only place where the library deletes files directly. Existing lake data is only
    ever replaced by Spark's ``overwrite`` save mode.
    """

    def __init__(self, files: FileSystemClient, parent: str, prefix: str):
        self.files = files
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def holds(self, path: str) -> bool:
        return f"{path}/".startswith(f"{self.path}/") and ".." not in path[
            len(self.path) :
        ].split("/")

    def remove(self, path: str | None = None) -> None:
        """Delete the entire scratch path, or only the given path under it."""
        path = path or self.path
        if not self.holds(path):
            raise PermissionError(f"{path} was not made by this run")
        self.files._system.delete(path)


def _strip_scheme(uri: str) -> str:
    parts = urlsplit(uri)
    return parts.netloc + unquote(parts.path)
