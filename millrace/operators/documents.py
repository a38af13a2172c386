"""Apply change data capture (CDC) events from a document collection.

Events for a document are ordered by offset, then partition. ``c`` (create) and ``r`` (snapshot read)
replace it, ``d`` deletes it, and ``u`` patches it if it exists: ``$set`` is applied before ``$unset``,
and a patch with no ``$``-prefixed key replaces the whole document.

Events are not replayed sequentially. Each event either writes a field or leaves it unchanged, and a
create writes every field, so each field is resolved by last-write-wins. This is a max aggregation,
which supports partial aggregation before the shuffle and tolerates out-of-order or duplicate events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    explode,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.functions.conversions import cast_text
from millrace.functions.jsons import (
    as_leaf_text,
    as_string,
    eval_pair_once,
    get_field,
    eval_once,
    parse_document,
    parse_object,
)
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    number_block,
    build_validity_periods,
    with_running_aggregates,
)
from millrace.session import materialize

CREATE, READ, UPDATE, DELETE = "c", "r", "u", "d"

ID = "_id"
EXISTS = "_exists"
SET, UNSET = "$set", "$unset"

_SEEN = "_seen"
_PATCH = StructType(
    [StructField(name, MapType(StringType(), VariantType())) for name in (SET, UNSET)]
)


@dataclass(frozen=True)
class DocumentField:
    """A column mapped to a dotted document path. Its value is null if the path points to an object."""

    name: str
    path: str
    kind: DataType = StringType()


@dataclass(frozen=True)
class Collection:
    """A source database collection with its refined table name, ID column and fields."""

    table_name: str
    id_column: str
    fields: tuple[DocumentField, ...]

    def only(self, *names: str) -> list[DocumentField]:
        return [field for field in self.fields if field.name in names]


def has_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def document_id() -> Column:
    """Extract the document's string ``_id``, or null for unknown ops and unparseable events."""
    id_json = when(has_op(CREATE, READ), col("after")).when(
        has_op(UPDATE, DELETE), col("filter")
    )
    return eval_once(get_field(parse_document(id_json), ID), as_string)


def filter_readable_events(events: DataFrame) -> DataFrame:
    """Add the document ``_id`` column and drop events that have none."""
    # Use explode: a filter would be pushed below the projection and parse every event twice.
    return events.withColumn(ID, explode(array_compact(array(document_id()))))


def patch_keys() -> Column:
    """Return the top-level keys of an update's patch, or null if it is not a JSON object."""
    patch = when(has_op(UPDATE), col("patch"))
    return when(parse_document(patch).isNotNull(), json_object_keys(patch))


def parse_patch() -> Column:
    """Parse ``$set`` and ``$unset`` into maps of dotted path to variant; null if either holds a non-object."""
    patch = when(has_op(UPDATE), col("patch"))

    def null_if_invalid(parsed: Column, keys: Column) -> Column:
        unparsed_keys = array_compact(
            array(*(when(parsed[name].isNull(), name) for name in (SET, UNSET)))
        )
        return when(~arrays_overlap(unparsed_keys, keys), parsed)

    return eval_pair_once(
        parse_object(patch, _PATCH), json_object_keys(patch), null_if_invalid
    )


def replacement_document() -> Column:
    """Return the new document's JSON if the event replaces the whole document, otherwise null."""
    is_replacement = ~F.exists(patch_keys(), lambda name: name.startswith("$"))
    return when(has_op(CREATE, READ), col("after")).when(is_replacement, col("patch"))


def document_sequencing() -> Sequencing:
    return Sequencing([ID], ["offset", "partition"], number_block("offset"))


def _build_write_struct(value: Column) -> Column:
    return struct("offset", "partition", value.alias("value"))


def existence_write() -> Column:
    """Return the event's write to the document's existence flag, or null for updates."""
    return when(~has_op(UPDATE), _build_write_struct(~has_op(DELETE)))


def _field_write(field: DocumentField) -> Column:
    """Return the event's write to a field, or null if the event does not affect it."""
    segments = field.path.split(".")
    # A patch can target the field by its own path or by an ancestor's path.
    subpaths = {
        ".".join(segments[:depth]): segments[depth:]
        for depth in range(1, len(segments) + 1)
    }
    patch = col("_patch")
    replacement = col("_whole")
    is_unset = F.exists(map_keys(patch[UNSET]), lambda name: name.isin(*subpaths))
    # Setting a child path turns the field into an object, so its value becomes null.
    assignments = F.filter(
        map_entries(patch[SET]),
        lambda entry: entry["key"].isin(*subpaths)
        | entry["key"].startswith(f"{field.path}."),
    )
    last_assignment = try_element_at(assignments, lit(-1))
    assigned_value = coalesce(
        *(
            when(
                last_assignment["key"] == prefix,
                get_field(last_assignment["value"], *subpath),
            )
            for prefix, subpath in subpaths.items()
        )
    )
    return (
        when(
            replacement.isNotNull(),
            _build_write_struct(as_leaf_text(get_field(replacement, *segments))),
        )
        .when(is_unset, _build_write_struct(lit(None).cast("string")))
        .when(
            last_assignment.isNotNull(),
            _build_write_struct(as_leaf_text(assigned_value)),
        )
    )


def extract_document_writes(
    events: DataFrame, fields: Sequence[DocumentField], *passthrough_cols: str
) -> DataFrame:
    """Return each readable event's ``_id``, passthrough columns and per-field writes (null if unaffected)."""
    parsed_df = filter_readable_events(events).withColumns(
        {"_whole": parse_document(replacement_document()), "_patch": parse_patch()}
    )
    return parsed_df.select(
        ID,
        *passthrough_cols,
        col("offset").alias(_SEEN),
        existence_write().alias(EXISTS),
        *(_field_write(field).alias(field.name) for field in fields),
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return one row per document with the latest write to each field. Results can be merged with further writes.

    Deleted documents are kept as tombstones so that replaying an old event cannot restore them.
    """
    return writes.groupBy(ID).agg(
        *(F.max(name).alias(name) for name in writes.columns if name != ID)
    )


def _field_values(fields: Sequence[DocumentField], prefix: str = "") -> list[Column]:
    return [
        cast_text(col(prefix + f.name)["value"], f.kind).alias(f.name) for f in fields
    ]


def build_documents_from_writes(
    latest_writes: DataFrame, fields: Sequence[DocumentField]
) -> DataFrame:
    """Convert the latest writes to rows of ``_id``, field values, ``last_offset`` and ``_exists``."""
    exists = coalesce(col(EXISTS)["value"], lit(False)).alias(EXISTS)
    return latest_writes.select(
        ID, *_field_values(fields), col(_SEEN).alias("last_offset"), exists
    )


def get_current_documents(
    events: DataFrame, fields: Sequence[DocumentField]
) -> DataFrame:
    """Return ``_id``, the fields and ``last_offset`` for documents that exist after applying all events."""
    documents = build_documents_from_writes(
        get_latest_writes(extract_document_writes(events, fields)), fields
    )
    return documents.where(EXISTS).drop(EXISTS)


def compute_document_states(
    events: DataFrame, fields: Sequence[DocumentField]
) -> DataFrame:
    """Compute ``before`` and ``after`` structs of the document's fields for each readable event.

    A struct is null if the document does not exist at that point. The result also includes ``_id``,
    ``partition``, ``offset`` and ``timestamp``.
    """
    metadata_cols = ("partition", "offset", "timestamp")
    images = {"before": False, "after": True}
    write_cols = [EXISTS, *(field.name for field in fields)]
    running_df = with_running_aggregates(
        materialize(extract_document_writes(events, fields, *metadata_cols).distinct()),
        document_sequencing(),
        **{
            f"{image}_{name}": RunningAggregate(F.max, col(name), include_current_row)
            for image, include_current_row in images.items()
            for name in write_cols
        },
    )

    def build_image(image: str) -> Column:
        values = struct(*_field_values(fields, f"{image}_"))
        return when(col(f"{image}_{EXISTS}.value"), values).alias(image)

    return running_df.select(ID, *metadata_cols, *map(build_image, images))


def build_document_history(
    events: DataFrame, fields: Sequence[DocumentField]
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new validity period whenever a document's fields change."""
    changes = compute_document_states(events, fields).where(
        ~col("before").eqNullSafe(col("after"))
    )
    return build_validity_periods(
        materialize(changes), document_sequencing(), "timestamp"
    )
