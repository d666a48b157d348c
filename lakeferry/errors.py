"""Exceptions raised by lakeferry. Error messages never contain database passwords."""


class LakeError(Exception):
    """Base class for all lakeferry errors."""


class RequestRejected(LakeError, ValueError):
    """An argument is missing, invalid or incompatible with the table layout. Nothing was written."""


class DestinationExists(LakeError):
    """The destination directory already exists and the save mode forbids writing to it. Nothing was written."""

    def __init__(self, destination: str):
        super().__init__(f"{destination} exists")
        self.destination = destination


class SchemaUnfit(LakeError):
    """The source schema is incompatible with the file format or the table's existing files."""


class TableBusy(LakeError):
    """Timed out waiting for a table lock held by another run."""


class RunFailed(LakeError):
    """A read or write failed on every attempt."""
