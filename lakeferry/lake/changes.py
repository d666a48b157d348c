"""Change log of the files that each run added to and removed from a table, for tables that support undo.

    <folder>/step-000001.json   ``added`` files with their source paths, ``removed`` files with their archive paths
    <folder>/kept/<step>/       archive of removed files, not visible to readers of the table

Each entry is written before any file is moved, and moves are idempotent, so the next run can complete it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from lakeferry.storage.files import (
    FileSystemClient,
    ScratchPath,
    parallel_map,
    parent_of,
)
from lakeferry.storage.records import VersionLog

APPEND = "append"
REPLACE = "replace"
UNDO = "undo"
ERASURE = "erasure"

ChangeLogEntry = dict[str, Any]


class ChangeLog:
    """Change log of one table, with paths relative to the lake's ``root``. Use only while holding the table lock.

    :param schema_log: the table's schema history, from which an undo may restore an earlier version.
    """

    def __init__(
        self, files: FileSystemClient, root: str, folder: str, schema_log: VersionLog
    ):
        self._files = files
        self._root = root
        self._descriptions = schema_log
        self._steps = VersionLog(files, folder, "step")
        self.folder = folder
        self.archive = f"{folder}/kept"
        self.run_id: int | None = None

    def is_kept(self) -> bool:
        return self._files.exists(self.folder)

    def count(self) -> int:
        return self._steps.count()

    def steps(self, after: int = 0) -> list[ChangeLogEntry]:
        return self._steps.since(after)

    @contextmanager
    def of_run(self, run_id: int | None) -> Iterator[None]:
        """Attribute writes in the block to this run. If ``run_id`` is None, nothing is logged or archived."""
        self.run_id = run_id
        try:
            yield
        finally:
            self.run_id = None

    def note_arrivals(self, moves: Sequence[tuple[str, str]]) -> None:
        """Log an append. Call before moving files from the staging directories into the table."""
        if self.run_id is not None and moves:
            file_maps = parallel_map(lambda move: self._arrivals(*move), moves)
            added = {
                path: source
                for file_map in file_maps
                for path, source in file_map.items()
            }
            self._steps.add(
                {"kind": APPEND, "run_id": self.run_id, "added": added, "removed": {}}
            )

    def note_erasure(self) -> None:
        if self.is_kept():
            self._steps.add(
                {"kind": ERASURE, "run_id": None, "added": {}, "removed": {}}
            )

    def replace(
        self,
        folder: str,
        write: Callable[[str], None],
        dynamic_overwrite: bool,
        may_publish: Callable[[], None],
    ) -> None:
        """Overwrite ``folder`` (only the written partitions if ``dynamic_overwrite``) and archive the old files."""
        staging = ScratchPath(self._files, self.archive, "new")
        try:
            write(staging.path)
            may_publish()
        except BaseException:
            staging.remove()
            raise
        added = self._arrivals(staging.path, folder)
        target_dirs = (
            sorted(set(map(parent_of, added)))
            if dynamic_overwrite
            else [self.relative(folder)]
        )
        self.swap(REPLACE, self.run_id, added, self._files_in(target_dirs))
        staging.remove()

    def take_out(self, folders: Iterable[str]) -> None:
        """Move all data files in these folders to the archive."""
        self.swap(REPLACE, self.run_id, {}, self._files_in(map(self.relative, folders)))

    def swap(
        self,
        kind: str,
        run_id: int,
        added: Mapping[str, str],
        removed: Iterable[str],
        description: dict | None = None,
    ) -> None:
        """Archive the ``removed`` files and move the ``added`` files from their source paths into the table."""
        archive_dir = self.relative(f"{self.archive}/{self.count() + 1}")
        # Strip leading underscores so that scans of the archive do not skip quarantine files as hidden.
        archived = {path: f"{archive_dir}/{path.lstrip('_')}" for path in removed}
        entry = {
            "kind": kind,
            "run_id": run_id,
            "added": dict(added),
            "removed": archived,
            "description": description,
        }
        self._steps.add(entry)
        self.finish_pending()

    def finish_pending(self) -> None:
        """Apply the latest entry if it is pending. Skips erasures, and appends, which their staged commit completes."""
        files, version = self._files, self.count()
        archive_dir = f"{self.archive}/{version}"
        if (
            not version
            or files.is_finished(archive_dir)
            or (entry := self._steps.latest())["kind"] in (APPEND, ERASURE)
        ):
            return
        self._move_all(entry["removed"].items())
        self._move_all((source, path) for path, source in entry["added"].items())
        written_dirs = {self._absolute(parent_of(path)) for path in entry["added"]}
        parallel_map(files.mark_finished, written_dirs)
        # Move empty directories out of the table, or they would be mistaken for exported partitions.
        for index, directory in enumerate(
            sorted(
                {self._absolute(parent_of(path)) for path in entry["removed"]}
                - written_dirs
            )
        ):
            if files.exists(directory) and not files.data_files(directory):
                files.move(directory, f"{archive_dir}/emptied-{index}")
        if entry["description"]:
            self._descriptions.add(entry["description"])
        files.mark_finished(archive_dir)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._absolute(path))

    def relative(self, path: str) -> str:
        return path.removeprefix(f"{self._root}/")

    def _absolute(self, path: str) -> str:
        return f"{self._root}/{path}"

    def _files_in(self, folders: Iterable[str]) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self._files.data_files(self._absolute(folder))
        ]

    def _arrivals(self, staging_dir: str, destination: str) -> dict[str, str]:
        names = self._files.data_files(staging_dir)
        return {
            self.relative(f"{destination}/{name}"): self.relative(
                f"{staging_dir}/{name}"
            )
            for name in names
        }

    def _move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        files, moves = self._files, [tuple(map(self._absolute, move)) for move in moves]
        parallel_map(files.make_folder, {parent_of(target) for _, target in moves})
        source_exists = parallel_map(lambda move: files.exists(move[0]), moves)
        parallel_map(
            lambda move: files.move(*move),
            [move for move, exists in zip(moves, source_exists) if exists],
        )
