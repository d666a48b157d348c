"""Unload warehouse tables into a data lake with Spark, maintain the lake tables and report on runs."""

from lakeferry.errors import (
    DestinationExists,
    LakeError,
    RequestRejected,
    RunFailed,
    SchemaUnfit,
    TableBusy,
)
from lakeferry.lake.formats import Buckets
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.backfill import (
    backfill,
    reload_changed_partitions,
    resume_backfill,
)
from lakeferry.operators.batch import run_requests, unload_schema
from lakeferry.operators.bucket_joins import join_in_buckets
from lakeferry.operators.catalog import register_table
from lakeferry.operators.clustering import cluster, recluster
from lakeferry.operators.dispatch import Dispatcher
from lakeferry.operators.encryption import KeyVault, unload_encrypted
from lakeferry.operators.file_index import FileIndex
from lakeferry.operators.incremental import unload_increment
from lakeferry.operators.launcher import Launcher
from lakeferry.operators.offload import (
    append_late_rows,
    register_tiered_view,
    release_partitions,
)
from lakeferry.operators.related import Reference, unload_related
from lakeferry.operators.submissions import RunQueue, run_state
from lakeferry.operators.sync import sync_partitions
from lakeferry.operators.undo import keep_changes, undo_run
from lakeferry.operators.unload import unload, unload_partition, unload_table
from lakeferry.session import build_session
from lakeferry.sources import CatalogSource, ConnectorSource, FolderSource

__all__ = [
    "Buckets",
    "CatalogSource",
    "ConnectorSource",
    "DestinationExists",
    "Dispatcher",
    "FileIndex",
    "FolderSource",
    "KeyVault",
    "Lake",
    "LakeError",
    "LakeTable",
    "Launcher",
    "Reference",
    "RequestRejected",
    "RunFailed",
    "RunQueue",
    "SchemaUnfit",
    "TableBusy",
    "append_late_rows",
    "backfill",
    "build_session",
    "cluster",
    "join_in_buckets",
    "keep_changes",
    "recluster",
    "register_table",
    "register_tiered_view",
    "release_partitions",
    "reload_changed_partitions",
    "resume_backfill",
    "run_requests",
    "run_state",
    "sync_partitions",
    "undo_run",
    "unload",
    "unload_encrypted",
    "unload_increment",
    "unload_partition",
    "unload_related",
    "unload_schema",
    "unload_table",
]
