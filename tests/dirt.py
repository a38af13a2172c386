"""Build deliberately corrupted copies of the exported tables, using synthetic edge-case values."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_EDGE_CASE_VALUES = {
    pa.string(): ["", " ", "É商", "😀", "a'b/c"],
    pa.float64(): [
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        1e15,
        0.125,
        -2.5,
    ],
}
# Rows that match on these columns (where present) are duplicates, and remain duplicates after corruption.
_KEY_COLUMNS = (
    "partition",
    "offset",
    "_kafka_partition",
    "_kafka_offset",
    "snapshot_date",
    "externalId",
)
_COMMIT_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")
_NON_NULL_COLUMNS = (
    "clientId",
    "timestamp",
    "_kafka_timestamp",
    "_raw_commit_timestamp",
)
_TABLES = (
    "raw_transaction_feed",
    "raw_cdc_client",
    "raw_receipt",
    "refined_transaction",
    "refined_transaction_feed",
    "payment_source_snapshots",
)


def write_dirty_copy(data_dir: str, target_dir: Path) -> None:
    """Copy the tables, replacing about 10% of cells with null, an edge-case value or a value from a sample row."""
    for name in _TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows, sample_rows = table.to_pylist(), table.slice(0, 5).to_pylist()
        for row in rows:
            rng = random.Random(
                repr([row.get(column) for column in (*_KEY_COLUMNS, *_COMMIT_COLUMNS)])
            )
            for field in table.schema:
                if (
                    field.name not in (*_KEY_COLUMNS, *_COMMIT_COLUMNS)
                    and rng.random() < 0.1
                ):
                    nulls = [] if field.name in _NON_NULL_COLUMNS else [None] * 5
                    sample_values = [
                        sample_row[field.name] for sample_row in sample_rows
                    ]
                    row[field.name] = rng.choice(
                        [*nulls, *sample_values, *_EDGE_CASE_VALUES.get(field.type, [])]
                    )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
