"""Working through documents in Arrow batches whose size doesn't depend on the session's settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.columns import text_or_empty

# Work arrays take some tens of times the size of their text, so a task handles this much at a time.
CHUNK_BYTES = 1 << 20
_SPACE, _LETTER, _SYMBOL = 0, 1, 2
_KIND_OF_BYTE = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalnum()
            else _SYMBOL if byte > 32 else _SPACE
        )
        for byte in range(256)
    ],
    np.uint8,
)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray
    # Where each word starts in its text, in code points.
    starts: np.ndarray

    def text_of_each(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``text``. No text is cut."""
    for batch in batches:
        filled = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // size
        )
        edges = [*np.flatnonzero(np.diff(filled, prepend=-1)).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    carried: Sequence[str],
    compute: Callable[..., Sequence],
    columns: str,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """The ``carried`` columns, then those that DDL text names.

    ``compute`` gives the latter from a chunk's texts and its columns that ``arguments`` names.
    """
    schema = StructType([*docs.select(*carried).schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            passed_on = chunk.columns[: len(carried)]
            given = chunk.columns[len(carried) :]
            yield pa.record_batch([*passed_on, *compute(*given)], schema=arrow_schema)

    return docs.select(*carried, text_or_empty().alias("text"), *arguments).mapInArrow(
        of_partition, schema
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts in a row, and the offsets between the texts, without a copy."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between offsets; the reverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start if laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``starts[i]`` up to ``starts[i] + lengths[i]``, in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array, symbols: bool = False) -> TokenizedTexts:
    """Split texts into lower-case words at white space and punctuation.

    With ``symbols``, each run of punctuation is a word of its own.
    """
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    kinds = _classify_bytes(data)
    if not symbols:
        kinds &= _LETTER
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    is_word = kinds[edges[:-1]] != _SPACE
    words = split_bytes(
        data[kinds != _SPACE], lengths_to_offsets(np.diff(edges)[is_word])
    ).dictionary_encode()
    starts = edges[:-1][is_word]
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    first_words = np.searchsorted(starts, offsets)
    word_points, text_points = (
        at - np.searchsorted(continuations, at) for at in (starts, offsets[:-1])
    )
    within_text = word_points - np.repeat(text_points, np.diff(first_words))
    return TokenizedTexts(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        first_words,
        within_text,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Beyond ASCII, all is a letter but the Latin-1 signs and the general and CJK punctuation."""
    kinds = _KIND_OF_BYTE[data]
    leads = np.flatnonzero(data >= 0xC2)
    first_two = data[leads].astype(np.int32) << 8 | data[leads + 1]
    for signs, width in (
        (first_two >> 8 == 0xC2, 2),
        (np.isin(first_two, (0xE280, 0xE281, 0xE380)), 3),
    ):
        kinds[leads[signs, None] + np.arange(width)] = _SYMBOL
    return kinds
