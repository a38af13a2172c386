"""Making, reading and trimming change feeds.

A feed is a table's columns plus a change type, a commit version and a commit time. A row of the
table is live if the highest version that touches it has a post-image or, failing that, an insert.
None of this depends on the order in which changes are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    get,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.jsons import to_lossless_json
from millrace.functions.quoting import quote_identifier
from millrace.functions.times import DAY, timestamp_literal, seconds_between
from millrace.operators.joins import is_broadcastable, semi_join
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    number_block,
    with_running_aggregates,
)
from millrace.operators.ranking import get_max_rows, get_max_wide_rows
from millrace.session import materialize

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIME = "_commit_timestamp"
CHANGE_FIELDS = [
    StructField(CHANGE_TYPE, StringType()),
    StructField(COMMIT_VERSION, LongType()),
    StructField(COMMIT_TIME, TimestampType()),
]
CHANGE_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

RETRACTED = "_withdrawn"


def with_change_fields(rows: StructType) -> StructType:
    """The schema of a feed of such rows."""
    return StructType([*rows.fields, *CHANGE_FIELDS]).toNullable()


def is_insert() -> Column:
    return col(CHANGE_TYPE) == INSERT


def is_upsert() -> Column:
    """Whether a change carries the values that its row has afterwards."""
    return col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def change_sign() -> Column:
    """+1 for a change that adds values to the table, -1 for one that takes values away."""
    takes_away = col(CHANGE_TYPE).isin(DELETE, PREIMAGE)
    return when(is_upsert(), 1).when(takes_away, -1).otherwise(0)


def change_order() -> list[Column]:
    """The order in which the greatest change of a row decides about it."""
    kind = col(CHANGE_TYPE)
    return [
        col(COMMIT_VERSION),
        when(kind == POSTIMAGE, 2).when(kind == INSERT, 1).otherwise(0),
    ]


def as_changes(rows: DataFrame) -> DataFrame:
    """Changes as they are, and plain rows as inserts."""
    if CHANGE_TYPE in rows.columns:
        return rows
    return rows.withColumns(
        {CHANGE_TYPE: lit(INSERT), COMMIT_VERSION: lit(0).cast("bigint")}
    )


def max_change_by(
    order: Sequence[Column | str], *values: Column | str, ties: Sequence[Column] = ()
) -> Column:
    """An aggregate of changes: the values of the greatest row that was ever live, and whether it is ``_withdrawn``.

    Unless it is, it is the greatest live row. If it is, the changes that an aggregate has already
    passed over would be needed to tell which row took its place.
    """
    withdrawn = (~is_upsert()).alias(RETRACTED)
    return max_by(struct(*values, withdrawn), struct(*order, *change_order(), *ties))


def get_live_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows that the changes leave in the table, each as the change that gives its values."""
    return get_max_rows(changes, key, change_order()).where(is_upsert())


def get_rows_as_of(
    changes: DataFrame, key: Sequence[str], moment: str | datetime
) -> DataFrame:
    """The table as it stood at a moment, inclusive."""
    return get_live_rows(
        changes.where(col(COMMIT_TIME) <= timestamp_literal(moment)), key
    )


def get_changes_since(
    changes: DataFrame,
    version: int | None = None,
    timestamp: str | datetime | None = None,
) -> DataFrame:
    """The changes from a version on and from a commit time on, where given; both inclusive."""
    if version is not None:
        changes = changes.where(col(COMMIT_VERSION) >= version)
    if timestamp is not None:
        changes = changes.where(col(COMMIT_TIME) >= timestamp_literal(timestamp))
    return changes


def _value_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    names = [
        quote_identifier(name)
        for name in rows.columns
        if name not in (*key, *CHANGE_COLUMNS)
    ]
    return expr(f"struct({', '.join(names)})")


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The inserts, deletes and update images that turn one state of a table into another.

    Null equals null, and repeated rows count once.
    """
    values = _value_struct(new, key)
    before = col("before")
    after = col("after")
    # Maps have no equality of their own.
    has_maps = "map<" in new.schema.simpleString()
    same = (
        to_lossless_json(before).eqNullSafe(to_lossless_json(after))
        if has_maps
        else before.eqNullSafe(after)
    )
    differing = (
        old.select(*key, values.alias("before"))
        .unionByName(new.select(*key, values.alias("after")), allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            *(
                F.first(side, ignorenulls=True).alias(side)
                for side in ("before", "after")
            )
        )
        .where(~same)
    )
    images = create_map(
        when(after.isNull(), DELETE).otherwise(PREIMAGE),
        before,
        when(before.isNull(), INSERT).otherwise(POSTIMAGE),
        after,
    )
    return (
        differing.select(*key, explode(images).alias(CHANGE_TYPE, "_image"))
        .where(col("_image").isNotNull())
        .select(*key, "_image.*", CHANGE_TYPE)
    )


def derive_changes_from_snapshots(
    snapshots: DataFrame, key: Sequence[str], date: str, known_version: int = -1
) -> DataFrame:
    """The feed of a table known only from dated full exports, which are versions 0, 1, 2 ...

    With a ``known_version``, the first export is that version and gives no changes. All exports are
    compared in one shuffle: each row is the new state of its own version and the old state of the next.
    """
    # At most one value per calendar day.
    days = sorted(day for (day,) in snapshots.select(date).distinct().collect())
    calendar = lit(days).cast("array<date>")
    first = max(known_version, 0)
    version = col(COMMIT_VERSION)
    numbered = snapshots.withColumn(
        COMMIT_VERSION, array_position(calendar, col(date)) - 1 + first
    )
    wanted = version.between(known_version + 1, first + len(days) - 1)
    new = numbered.where(wanted).drop(date)
    old = numbered.withColumn(COMMIT_VERSION, version + 1).where(wanted)
    midnight = timestamp_seconds(
        unix_date(get(calendar, (version - first).cast("int"))).cast("bigint") * DAY
    )
    return diff_snapshots(old, new, [*key, COMMIT_VERSION]).withColumn(
        COMMIT_TIME, midnight
    )


def compute_net_changes(
    changes: DataFrame, key: Sequence[str], synced: Column
) -> DataFrame:
    """At most one change per row, for a consumer who has seen the changes that ``synced`` marks.

    The result has the key, ``net_change`` (insert, update or delete) and the row's other columns
    in the structs ``old`` and ``new``, null where it isn't live. Rows changed back give nothing.
    """
    touched = materialize(changes.where(~synced).select(*key).distinct())
    if is_broadcastable(touched):
        # A consumer who is little behind then doesn't pay for a shuffle of the whole history.
        changes = semi_join(changes, touched, key)
    state = when(is_upsert(), _value_struct(changes, key))
    order = struct(*change_order())
    old, new = col("old"), col("new")
    kind = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise("update")
    return (
        changes.groupBy(*key)
        .agg(
            max_by(state, when(synced, order)).alias("old"),
            max_by(state, when(~synced, order)).alias("new"),
            max_by(synced, order).alias("is_current"),
        )
        .where(~col("is_current") & ~old.eqNullSafe(new))
        .select(*key, kind.alias("net_change"), old, new)
    )


def apply_retention(
    changes: DataFrame, key: Sequence[str], cutoff: Column
) -> DataFrame:
    """All stored changes from the cutoff on, and of the earlier ones those that describe a live row.

    What an earlier trimming settled is alone with its key, and is ranked again only if another of
    its changes has expired since, or if too many have for a broadcast of their keys.
    """
    expired = col(COMMIT_TIME) < cutoff
    deciding = get_max_wide_rows(changes.where(expired), key, change_order())
    return changes.where(~expired).unionByName(deciding.where(is_upsert()))


def summarize_commits(changes: DataFrame, tenant: str) -> DataFrame:
    """What each commit did, how many rows the table then held, and the time since the last."""
    kind = col(CHANGE_TYPE)
    commits = changes.groupBy(COMMIT_VERSION).agg(
        F.max(COMMIT_TIME).alias("committed_at"),
        count_if(kind == INSERT).alias("inserted"),
        count_if(kind == POSTIMAGE).alias("updated"),
        count_if(kind == DELETE).alias("deleted"),
        count_distinct(tenant).alias("clients_touched"),
    )
    # No key is needed: the one window over all commits sees a row per 65,536 versions.
    summed = with_running_aggregates(
        commits,
        Sequencing([], [COMMIT_VERSION], number_block(COMMIT_VERSION)),
        rows_after=RunningAggregate(F.sum, col("inserted") - col("deleted")),
        previous=RunningAggregate(
            F.max, struct(COMMIT_VERSION, "committed_at"), with_this_row=False
        ),
    )
    pause = seconds_between("previous.committed_at", "committed_at")
    return summed.withColumn("seconds_since_previous", pause).drop("previous")
