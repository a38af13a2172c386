"""Table specs and the errors raised by writes that violate them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from millrace.tables.locations import Location

FILE_FORMATS = ("parquet", "orc")
SMALL_FILES_PER_MERGE = 50


class SchemaMismatchError(ValueError):
    """A write has columns or types that are incompatible with the table schema."""


class ConstraintViolationError(ValueError):
    """A write has a null or empty value in a required column."""


def _merge_types(existing: DataType, incoming: DataType, path: str) -> DataType:
    """Recursively extend the existing type with fields found only in the incoming type."""
    match existing, incoming:
        case StructType(), StructType():
            new = {field.name.lower(): field for field in incoming.toNullable()}
            fields = []
            for field in existing:
                dtype = _merge_types(
                    field.dataType,
                    new.pop(field.name.lower(), field).dataType,
                    f"{path}.{field.name}",
                )
                fields.append(
                    StructField(field.name, dtype, field.nullable, field.metadata)
                )
            return StructType([*fields, *new.values()])
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, incoming.elementType, path),
                existing.containsNull,
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            value_type = _merge_types(existing.valueType, incoming.valueType, path)
            return MapType(existing.keyType, value_type, existing.valueContainsNull)
    if existing != incoming:
        raise SchemaMismatchError(
            f"{path} is stored as {existing.simpleString()}, not as {incoming.simpleString()}"
        )
    return existing


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table.

    Attributes:
        name: ``zone.table``.
        schema: All columns, including partition columns.
        key: Primary key columns, used for merges and the change feed.
        partition_by: Partition columns.
        required: Columns that must not be null or empty.
        change_feed: Whether row-level changes are published for downstream consumers.
        storage_format: A file format that Spark can write, such as ``parquet`` or ``orc``.
        upserted: Whether a stream upserts into the table by key; see ``KeyedTable``.
        sorted_by: A low-cardinality column, such as a date, used to sort an upserted table's files.
        compact_at: Number of small files in a partition that triggers compaction on append; 0 disables it.
        left_to_spark: Whether the table uses Spark's native writers; see ``SparkTable``.
        retracted_by: Columns, in addition to the key and partition columns, that downstream
            consumers need to retract a row. A purge publishes no other columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    change_feed: bool = False
    storage_format: str = "parquet"
    upserted: bool = False
    sorted_by: str | None = None
    compact_at: int = SMALL_FILES_PER_MERGE
    left_to_spark: bool = False
    retracted_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_cols = {*self.key, *self.partition_by, *self.required} - set(
            self.schema.names
        )
        if unknown_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        if (self.change_feed or self.upserted) and not self.key:
            raise ValueError(f"{self.name} needs a key to tell its rows apart")

    def accepting(
        self, incoming_schema: StructType, merge_schema: bool = True
    ) -> TableSpec:
        """Return this spec with any new columns and nested fields added, if ``merge_schema`` allows it."""
        merged_schema = _merge_types(self.schema, incoming_schema, self.name)
        if merged_schema != self.schema and not merge_schema:
            names = ", ".join(
                field.name for field in merged_schema if field not in self.schema.fields
            )
            raise SchemaMismatchError(
                f"{self.name} lacks all or part of {names}, and schema evolution is off"
            )
        return replace(self, schema=merged_schema)

    def retraction_columns(self) -> list[str]:
        """Return all columns that downstream consumers need to retract a row."""
        retraction_cols = {*self.key, *self.partition_by, *self.retracted_by}
        return [name for name in self.schema.names if name in retraction_cols]

    def store(self, table_dir: Location) -> None:
        """Persist the spec alongside the data so the table can be registered in a new catalog."""
        definitions_dir = table_dir / "definitions"
        spec_dict = {**vars(self), "schema": self.schema.jsonValue()}
        (definitions_dir / len(definitions_dir.numbers())).write_json(spec_dict)

    @classmethod
    def stored(cls, table_dir: Location) -> TableSpec | None:
        """Load the latest spec from a table directory, or return None if there is none."""
        versions = (table_dir / "definitions").numbers()
        if not versions:
            return None
        spec_dict = (table_dir / "definitions" / versions[-1]).read_json()
        spec_dict["schema"] = StructType.fromJson(spec_dict["schema"])
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in spec_dict.items()}
        )
