"""Table sources backed by files, the Spark catalog, a DataFrame, a database or a connector."""

from lakeferry.sources.base import (
    CatalogSource,
    DerivedSource,
    FolderSource,
    FrameSource,
    Source,
    SourceTable,
    as_source,
)
from lakeferry.sources.connector import ConnectorSource

__all__ = [
    "CatalogSource",
    "ConnectorSource",
    "DerivedSource",
    "FolderSource",
    "FrameSource",
    "Source",
    "SourceTable",
    "as_source",
]
