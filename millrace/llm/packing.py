"""Packing documents into fixed-length training sequences, splitting only those that exceed the length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.batches import iter_chunks, lengths_to_offsets
from millrace.llm.bin_completion import complete_bins
from millrace.llm.byte_pairs import BytePairEncoder, tokenizer_path
from millrace.llm.columns import text_or_empty
from millrace.llm.frames import unique_column_name
from millrace.session import materialize

SEQUENCE_TOKENS = 2048
# Shuffles don't scale to millions of partitions. Above this many shards, tasks pack several shards sequentially.
MOST_TASKS = 20_000


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Encode each text, append ``eos_token_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than the capacity. A null or empty text yields one
    piece containing only the EOS token. Texts are never truncated. Duplicate rows yield duplicate
    pieces, null ids are preserved, other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length``, and
        ``ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = BytePairEncoder.load(tokenizer or tokenizer_path())
    schema = StructType(
        [
            docs.schema["doc_id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pieces = []
            for row_index, ids in enumerate(encoder.encode(chunk["text"].to_pylist())):
                ids_with_eos = np.append(ids, np.uint32(eos_token_id)).astype(
                    "<u4", copy=False
                )
                for piece_index, end in enumerate(
                    range(len(ids) % capacity + 1, len(ids_with_eos) + 1, capacity)
                ):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            end - start,
                            ids_with_eos[start:end].tobytes(),
                        )
                    )
            row_indices, *columns = map(list, zip(*pieces, strict=True))
            yield pa.record_batch(
                [chunk["doc_id"].take(row_indices), *columns], schema=arrow_schema
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        split_partition, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, using as few sequences as the search can find.

    Pieces are hashed by row id into shards of bounded size, so no document id, source or group of
    duplicates can cause skew. Each shard is packed by bin completion, using only the lengths. Pieces
    of equal length are assigned in input order.

    The job fails if a ``length`` is null or outside 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Empty input returns no rows.

    Args:
        shard_pieces: Mean number of pieces per shard. Rounding wastes less than one sequence per shard.
        steps_per_piece: Search budget per piece in a shard. Once it is exhausted, the best packing so far
            is used, which includes every piece and is at least as good as best-fit decreasing.
    """
    row_id_col = unique_column_name(pieces, "serial")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        lengths = shard["length"].to_pylist()
        if shard["length"].null_count or lengths[0] < 1 or lengths[-1] > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = complete_bins(lengths, capacity, steps_per_piece * shard_pieces)
        packed_lengths = np.concatenate(bins)
        pieces_per_bin = np.array([*map(len, bins)])
        shard_offsets = lengths_to_offsets(packed_lengths)[:-1]
        bin_indices = np.repeat(np.arange(len(bins)), pieces_per_bin)
        offsets = (
            shard_offsets
            - shard_offsets[lengths_to_offsets(pieces_per_bin)[bin_indices]]
        )
        length_order = np.argsort(packed_lengths, kind="stable")
        sequence_ids = bin_indices * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                row_id_col: shard["serial"],
                "sequence_id": sequence_ids[length_order],
                "offset": offsets[length_order],
            }
        )

    assignments = (
        indexed.select(col(row_id_col).alias("serial"), "length")
        .withColumn("shard", pmod(xxhash64("serial"), lit(num_shards)))
        .repartition(min(num_shards, MOST_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{row_id_col} long, sequence_id long, offset long")
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The lengths let a trainer mask attention across document boundaries.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
