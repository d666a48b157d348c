"""Schema evolution for lake tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from lakeferry.errors import SchemaUnfit


@dataclass(frozen=True)
class SchemaChange:
    """The columns added and dropped in an extract, relative to the table's stored schema."""

    added: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped)


def plain(schema: StructType) -> StructType:
    """Normalize a schema to match how files store it: all fields nullable, with no source column metadata."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema.toNullable()]
    )


def evolve_schema(
    stored: StructType, incoming: StructType, by_position: bool
) -> tuple[StructType, SchemaChange]:
    """Return a merged schema that can read both existing and new files, along with the column changes.

    Columns can be added, dropped or reordered when they are resolved by name. Type changes are rejected because
    they would make part of the table unreadable, as would any change when columns are resolved by position.
    """
    old = {field.name.lower(): field for field in plain(stored)}
    new = {field.name.lower(): field for field in plain(incoming)}
    type_mismatches = [
        new[name].name
        for name in new
        if name in old and new[name].dataType != old[name].dataType
    ]
    if type_mismatches:
        raise SchemaUnfit(
            f"the table holds {', '.join(type_mismatches)} with another type; overwrite it whole"
        )
    if by_position and list(old) != list(new):
        raise SchemaUnfit(
            "headerless CSV cannot follow added, dropped or moved columns; overwrite it whole"
        )
    added = [field for name, field in new.items() if name not in old]
    dropped = [field for name, field in old.items() if name not in new]
    change = SchemaChange(tuple(f.name for f in added), tuple(f.name for f in dropped))
    return StructType([*old.values(), *added]), change
