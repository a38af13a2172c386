"""Exact token counts for every prefix, so that truncation and token budget checks need no re-tokenization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when

from millrace.llm.batches import map_texts, lengths_to_offsets
from millrace.llm.byte_pairs import BytePairEncoder, tokenizer_path


def count_prefix_tokens(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute token counts for all prefixes of each text, in a single pass with no shuffle.

    Each count equals that of tokenizing the prefix on its own, without BOS or EOS tokens. Counts are
    not monotonic, since one more character may complete a longer token. The literal string of a
    special token counts as that token.

    Null and empty texts have no tokens. Texts are never truncated, duplicate rows are each counted,
    null ids are preserved, other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer_file: Path to a byte-level BPE file from the ``tokenizers`` library. Not needed on executors.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_tokens`` and two arrays: ``prefix_tokens[k]`` is the token count of
        the first k characters, and ``longest_prefix[b]`` is the length of the longest prefix within b tokens.
        Query them with :func:`tokens_in_prefix` and :func:`max_prefix_length`.
    """
    encoder = BytePairEncoder.load(tokenizer_file or tokenizer_path())

    def count_batch(texts: pa.Array) -> tuple:
        prefix_counts = encoder.prefix_counts(texts.to_pylist())
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return (
            n_bytes,
            [counts.item(-1) for counts in prefix_counts],
            _to_list_array(prefix_counts),
            _to_list_array([*map(_invert_counts, prefix_counts)]),
        )

    schema = "n_bytes bigint, n_tokens bigint, prefix_tokens array<int>, longest_prefix array<int>"
    return map_texts(docs, ["doc_id"], count_batch, schema)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return _get_clamped(col("prefix_tokens"), lit(n_chars))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Look up the character length of the longest prefix with at most ``max_tokens`` tokens."""
    return _get_clamped(col("longest_prefix"), lit(max_tokens))


def _get_clamped(array: Column, index: Column) -> Column:
    last_index = size(array) - 1
    return array[
        when(index > last_index, last_index)
        .when(index < 0, 0)
        .otherwise(index)
        .cast("int")
    ]


def _invert_counts(counts: np.ndarray) -> np.ndarray:
    """For each token budget up to the final count, return the last index whose count is within budget."""
    suffix_minima = np.minimum.accumulate(counts[::-1])
    return np.cumsum(np.bincount(suffix_minima), dtype=np.int32) - 1


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays]))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )
