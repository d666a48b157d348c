"""Idempotent appends that take effect exactly once, regardless of retries."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from lakeferry.storage.files import (
    FileSystemClient,
    ScratchPath,
    parallel_map,
    is_visible,
    parent_of,
)


class StagedCommit:
    """A commit that writes all files to a staging directory hidden from readers, then moves them into place.

    A failure during staging leaves no visible output. After a failure during publishing, a retry
    moves only the remaining files. With a ``receipt`` path, this also works across restarts: a
    commit with the same receipt resumes from the files staged by the earlier attempt.

    :param may_publish: pre-commit check that raises if the files must not be published.
    :param announce: callback invoked before any file is moved, with the pending (staged directory, destination) pairs.
    """

    def __init__(
        self,
        files: FileSystemClient,
        staging_folder: str,
        receipt: str | None = None,
        may_publish: Callable[[], None] = lambda: None,
        announce: Callable[[list[tuple[str, str]]], None] = lambda moves: None,
    ):
        self._files = files
        self._may_publish = may_publish
        self._announce = announce
        self._staging_folder = staging_folder
        self._receipt = receipt
        self._own: ScratchPath | None = None
        self._record = (
            files.read_json(receipt) if receipt and files.exists(receipt) else None
        )

    @property
    def is_staged(self) -> bool:
        return self._record is not None

    @property
    def note(self) -> Any:
        """The metadata stored with the staged files."""
        return self._record["note"]

    @property
    def names(self) -> list[str]:
        """The names of the staged files or directories."""
        return self._record["names"]

    def stage(self, write: Callable[[str], None], metadata: Any = None) -> None:
        """Call ``write`` with a new staging directory, unless an earlier attempt already staged the files."""
        if self.is_staged:
            return
        scratch = ScratchPath(self._files, self._staging_folder, "delivery")
        try:
            write(scratch.path)
            self._may_publish()
        except BaseException:
            scratch.remove()
            raise
        record = {
            "folder": scratch.name,
            "names": self._visible_names(scratch.path),
            "note": metadata,
        }
        if self._receipt:
            self._files.write_json(self._receipt, record)
        self._own, self._record = scratch, record

    def publish_to(self, destination: str) -> None:
        """Move the staged files into a single directory."""
        self._publish(
            [(self._staged, destination)] if self._files.exists(self._staged) else []
        )

    def publish_each(self, get_destination: Callable[[str], str]) -> list[str]:
        """Move each staged directory's files into ``get_destination(name)`` and return the directory names."""
        self._publish(
            [
                (f"{self._staged}/{name}", get_destination(name))
                for name in self._visible_names(self._staged)
            ]
        )
        return self.names

    @property
    def _staged(self) -> str:
        return f"{self._staging_folder}/{self._record['folder']}"

    def _visible_names(self, folder: str) -> list[str]:
        return list(filter(is_visible, self._files.names(folder)))

    def _move_directory(self, source: str, destination: str) -> None:
        files = self._files
        if files.exists(destination):
            names = self._visible_names(source)
            parallel_map(
                lambda name: files.move(f"{source}/{name}", f"{destination}/{name}"),
                names,
            )
            files.mark_finished(destination)
        else:
            files.mark_finished(source)
            files.move(source, destination)

    def _publish(self, moves: list[tuple[str, str]]) -> None:
        self._may_publish()
        self._announce(moves)
        for parent in {parent_of(destination) for _, destination in moves}:
            self._files.make_folder(parent)
        parallel_map(lambda move: self._move_directory(*move), moves)
        if self._own:
            self._own.remove()
