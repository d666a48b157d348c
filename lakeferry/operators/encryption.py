"""Column-level encryption of sensitive data in the lake, with one key per data subject.

Deleting a subject's key (crypto-shredding) makes its values unreadable in every partition, format, archive and backup
without rewriting any of them. Keys are only passed as row data, so they never appear in query plans, logs or messages.

A stored value is the key id followed by the Base64-encoded output of AES-256-GCM with a fresh random nonce.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, sql_string_literal
from lakeferry.functions.skew import broadcast_or_skew_join
from lakeferry.lake.keys import Bounds, KeyColumn
from lakeferry.lake.layout import TableName
from lakeferry.lake.tables import Lake
from lakeferry.operators.unload import UnloadResult, unload
from lakeferry.sources import Source, SourceTable, as_source
from lakeferry.storage.files import FileSystemClient
from lakeferry.storage.records import StateTable
from lakeferry.storage.shared import checkpoint_dataframe

KEY_BYTES = 32
KEY_ID_DIGITS = 8
_KEY_SCHEMA = "_subject string, _key_id string, _secret binary"


class KeyVault:
    """Stores one random key per subject, in a directory outside any lake that only trusted jobs can read.

    Subjects are identified by their string form, so tables with the same subjects can share a vault. Null is a subject.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._keys = StateTable(spark, self.folder, StructType.fromDDL(_KEY_SCHEMA))

    def encrypt(self, df: DataFrame, subject: str, columns: Sequence[str]) -> DataFrame:
        """Encrypt the given string columns, generating keys on the executors for subjects that have none.

        Nulls are encrypted too, so ciphertext reveals only the plaintext length. The column name is authenticated (AAD).
        """
        _require_string_columns(df, subject, columns)
        subjects_df = _with_subject(df, subject).select("_subject").distinct()
        new_subjects_df = checkpoint_dataframe(
            subjects_df.join(self._keys.read(), "_subject", "left_anti")
        )
        if not new_subjects_df.isEmpty():
            # A concurrent job may have created some of these keys in the meantime.
            self._keys.extend(
                lambda keys_df: _generate_keys(
                    new_subjects_df.join(keys_df, "_subject", "left_anti")
                )
            )
        secret_sql = "coalesce(_secret, raise_error('a subject without a key appeared while the source was read'))"

        def encrypt_column(name: str) -> Column:
            plaintext = f"coalesce(X'01' || binary({quoted(name)}), X'00')"
            ciphertext = f"aes_encrypt({plaintext}, {secret_sql}, 'GCM', 'NONE', X'', {sql_string_literal(name)})"
            return expr(
                rf"coalesce(_key_id, '') || replace(base64({ciphertext}), '\r\n')"
            )

        keyed_df = self._with_keys(df, subject)
        return keyed_df.withColumns(
            {name: encrypt_column(name) for name in columns}
        ).select(*map(quoted, df.columns))

    def decrypt(
        self,
        df: DataFrame,
        subject: str,
        columns: Sequence[str],
        readable: str = "readable",
    ) -> DataFrame:
        """Decrypt the columns and add a ``readable`` flag. If the key was deleted, it is false and the values are null.

        The read fails if a value was tampered with or moved to another column.
        """
        _require_string_columns(df, subject, columns)
        has_key = {
            name: f"coalesce(startswith({quoted(name)}, _key_id), false)"
            for name in columns
        }

        def decrypt_column(name: str) -> Column:
            ciphertext = f"unbase64(substr({quoted(name)}, {KEY_ID_DIGITS + 1}))"
            plaintext = f"aes_decrypt({ciphertext}, _secret, 'GCM', 'NONE', {sql_string_literal(name)})"
            return expr(f"IF({has_key[name]}, {plaintext}, NULL)")

        decrypted_columns = {
            readable: expr(" OR ".join(has_key.values())),
            **{name: decrypt_column(name) for name in columns},
        }
        decoded_columns = {
            name: expr(f"string(substr(nullif({quoted(name)}, X'00'), 2))")
            for name in columns
        }
        keyed_df = self._with_keys(df, subject)
        return (
            keyed_df.withColumns(decrypted_columns)
            .withColumns(decoded_columns)
            .drop("_subject", "_key_id", "_secret")
        )

    def forget(self, subjects_df: DataFrame) -> None:
        """Permanently delete the keys of the subjects in the first column. No lake is modified. Retry if interrupted.

        Rows unloaded later for a deleted subject get a new key, which cannot decrypt the earlier rows.
        """
        to_delete_df = checkpoint_dataframe(
            _with_subject(subjects_df, subjects_df.columns[0])
            .select("_subject")
            .distinct()
        )
        # The table retains its previous version, so a second update overwrites the copy that still has the keys.
        for _ in range(2):
            self._keys.update(
                lambda keys_df: keys_df.join(to_delete_df, "_subject", "left_anti")
            )

    def _with_keys(self, df: DataFrame, subject: str) -> DataFrame:
        return broadcast_or_skew_join(
            _with_subject(df, subject), self._keys.read(), ["_subject"], "left"
        )


@dataclass(frozen=True)
class EncryptingSource(Source):
    """A source that encrypts sensitive columns on read, for unloads, backfills and incremental loads.

    Encryption is non-deterministic, so a sync would reload every partition, and no partition can be released.
    """

    source: Source
    vault: KeyVault
    subject: str
    columns: Sequence[str]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def with_role(self, role: str) -> EncryptingSource:
        return replace(self, source=self.source.with_role(role))

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        with self.source.open(name) as source_table:
            yield _EncryptedTable(source_table, self)


class _EncryptedTable(SourceTable):
    def __init__(self, origin: SourceTable, settings: EncryptingSource):
        super().__init__(origin.frame)
        self._origin, self._settings = origin, settings

    def key(self, name: str) -> KeyColumn:
        if name in self._settings.columns:
            raise RequestRejected(
                f"{name} is encrypted, and as a key its values would name directories"
            )
        return self._origin.key(name)

    def rows(self, where: Column | None = None) -> DataFrame:
        return self._encrypted(self._origin.rows(where))

    def partitions(
        self,
        key: KeyColumn,
        values: Sequence[str] | None = None,
        between: Bounds | None = None,
    ) -> DataFrame:
        return self._encrypted(self._origin.partitions(key, values, between))

    def _encrypted(self, df: DataFrame) -> DataFrame:
        return self._settings.vault.encrypt(
            df, self._settings.subject, self._settings.columns
        )


def unload_encrypted(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    vault: KeyVault,
    subject: str,
    columns: Sequence[str],
    **settings: Any,
) -> UnloadResult:
    """Run ``unload``, encrypting ``columns`` with the key of each row's ``subject``. No plaintext is written."""
    source = as_source(source)
    lake = Lake.at(source.spark, root)
    with lake.run_log.recording_refusal(table):
        if f"{FileSystemClient(source.spark, vault.folder).uri(vault.folder)}/".startswith(
            f"{lake.files.uri(lake.root)}/"
        ):
            raise RequestRejected("the keys must be kept outside the lake")
    return unload(
        EncryptingSource(source, vault, subject, columns), table, lake, **settings
    )


def _with_subject(df: DataFrame, subject: str) -> DataFrame:
    subject_sql = KeyColumn.of(df.schema, subject).spelling_sql()
    return df.withColumn("_subject", expr(f"coalesce('=' || {subject_sql}, '')"))


def _generate_keys(subjects_df: DataFrame) -> DataFrame:
    def add_random_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_ids = pa.array(
                [secrets.token_hex(KEY_ID_DIGITS // 2) for _ in range(len(batch))],
                pa.string(),
            )
            keys = pa.array(
                [secrets.token_bytes(KEY_BYTES) for _ in range(len(batch))], pa.binary()
            )
            yield batch.append_column("_key_id", key_ids).append_column("_secret", keys)

    # Spark's built-in random functions are predictable from their seed, so they are unsafe for key generation.
    return subjects_df.mapInArrow(add_random_keys, _KEY_SCHEMA)


def _require_string_columns(
    df: DataFrame, subject: str, columns: Sequence[str]
) -> None:
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    } - {subject}
    if not columns or not string_columns.issuperset(columns):
        raise RequestRejected(
            "name one or more text columns to encrypt, other than the subject"
        )
