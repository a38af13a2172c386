"""Byte-level BPE using dynamic programming over prefixes, applied to one chunk of texts at a time.

A prefix encodes to the tokens of a shorter prefix plus one more, so storing the last token and
token count of each prefix is enough to recover every prefix's encoding. The words in a chunk are
deduplicated, then encoded one byte position at a time, vectorized across words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.batches import (
    split_bytes,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Below this many remaining words, a vectorized NumPy step is slower than a per-word Python loop.
_SMALL_BATCH_WORDS = 24
_LETTER, _DIGIT, _SYMBOL, _SPACE = 1, 2, 3, 4
# Suffixes that the byte-level pre-tokenizer splits off along with their leading apostrophe.
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _PreTokenizedTexts(NamedTuple):
    """Concatenated texts split into words, which tokens never cross. Positions are character offsets."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_edges: np.ndarray
    word_edges: np.ndarray
    # Whitespace runs that are split because of the next character. A prefix ending in one leaves it unsplit.
    split_runs: np.ndarray
    # Positions of the second character of 're, 've and 'll. In a prefix ending there, the partial
    # contraction splits into two words.
    half_contractions: np.ndarray


class _PrefixTable(NamedTuple):
    """The last token and token count for every prefix of a set of distinct words."""

    last: np.ndarray
    count: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class BytePairEncoder:
    """Byte-level BPE encoder. Tokens are indexed internally by rank: the 256 bytes, then one per merge."""

    merges: pd.Index
    right_half: np.ndarray
    length: np.ndarray
    ids: np.ndarray
    special_ids: dict[str, int]
    character_kinds: dict[int, int]

    @classmethod
    def load(cls, path: str) -> BytePairEncoder:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), pre_tokenizer["use_regex"])
            != ("BPE", "ByteLevel", True)
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        tokens = [*_byte_alphabet(), *map("".join, pairs)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pair_ranks = np.array(
            [(ranks[left], ranks[right]) for left, right in pairs]
        ).reshape(-1, 2)
        if (
            len(ranks) < len(tokens)
            or (pair_ranks.max(axis=1) >= np.arange(256, len(tokens))).any()
        ):
            raise ValueError(
                f"the merges of {path} don't each make a new token from older ones"
            )
        return cls(
            merges=pd.Index(pair_ranks[:, 0] * len(tokens) + pair_ranks[:, 1]),
            right_half=np.concatenate((np.full(256, -1), pair_ranks[:, 1])),
            length=np.array([len(token) for token in tokens]),
            ids=np.array([model["vocab"][token] for token in tokens], np.uint32),
            special_ids={token["content"]: token["id"] for token in added_tokens},
            character_kinds={},
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs of each text. Special token strings are encoded as their special IDs."""
        segmented = [self._around_specials(text) for text in texts]
        plain_ids = iter(
            self._plain_ids([part for parts in segmented for part in parts[::2]])
        )
        special_ids = {
            token: np.array([token_id], np.uint32)
            for token, token_id in self.special_ids.items()
        }
        return [
            np.concatenate(
                [
                    special_ids[part] if i % 2 else next(plain_ids)
                    for i, part in enumerate(parts)
                ]
            )
            for parts in segmented
        ]

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token counts of each text's first 0, 1, 2, ... characters, as if encoded independently."""
        segmented = [self._around_specials(text) for text in texts]
        plain_counts = iter(
            self._plain_counts([part for parts in segmented for part in parts[::2]])
        )
        # A special token's string is encoded as plain text until the prefix includes its last character.
        partial_texts = [
            text + special[:-1]
            for parts in segmented
            for text, special in zip(parts[::2], parts[1::2])
        ]
        partial_counts = iter(
            self._plain_counts(partial_texts) if partial_texts else ()
        )
        results = []
        for parts in segmented:
            segment_counts, running_total = [[0]], 0
            for _ in parts[1::2]:
                segment_counts.append(running_total + next(partial_counts))
                running_total += next(plain_counts)[-1:].sum() + 1
                segment_counts.append([running_total])
            results.append(
                np.concatenate(
                    [*segment_counts, running_total + next(plain_counts)],
                    dtype=np.int32,
                )
            )
        return results

    def _around_specials(self, text: str) -> list[str]:
        """Split on special tokens, returning plain text at even indices and special tokens at odd indices."""
        specials = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        return (
            re.split(f"({'|'.join(map(re.escape, specials))})", text)
            if specials
            else [text]
        )

    def _plain_ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        split = self._split(texts)
        table, word_codes = self._solve(
            split_bytes(split.data, split.byte_offsets[split.word_edges])
        )
        token_counts = table.count[table.offsets[1:] - 1]
        starts = lengths_to_offsets(token_counts)
        ids = np.empty(starts[-1], np.uint32)
        word_idx = np.arange(len(token_counts))
        pos = table.offsets[1:] - 1
        while len(word_idx):
            ids[starts[word_idx] + table.count[pos] - 1] = self.ids[table.last[pos]]
            has_more = table.count[pos] > 1
            word_idx = word_idx[has_more]
            pos = (pos - self.length[table.last[pos]])[has_more]
        text_starts = lengths_to_offsets(token_counts[word_codes])[
            np.searchsorted(split.word_edges, split.text_edges)
        ]
        return np.split(
            ids[concat_ranges(starts[word_codes], token_counts[word_codes])],
            text_starts[1:-1],
        )

    def _plain_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        split = self._split(texts)
        boundaries = split.byte_offsets[split.word_edges]
        run_starts, run_ends = split.byte_offsets[split.split_runs]
        runs = split_bytes(
            split.data[concat_ranges(run_starts, run_ends - run_starts)],
            lengths_to_offsets(run_ends - run_starts),
        )
        table, codes = self._solve(
            pa.concat_arrays([split_bytes(split.data, boundaries), runs])
        )
        word_codes, runs = np.split(codes, [len(boundaries) - 1])
        token_counts = table.count[table.offsets[1:] - 1]
        byte_lengths = np.diff(boundaries)
        token_offsets = lengths_to_offsets(token_counts[word_codes]).astype(np.int32)
        counts_by_byte = (
            np.repeat(token_offsets[:-1], byte_lengths)
            + table.count[concat_ranges(table.offsets[word_codes], byte_lengths)]
        )
        counts = counts_by_byte[split.byte_offsets[1:] - 1]
        counts[split.split_runs[1] - 1] = (
            token_offsets[np.searchsorted(boundaries, run_starts)] + token_counts[runs]
        )
        counts[split.half_contractions] = counts[split.half_contractions - 1] + 1
        counts -= np.repeat(
            token_offsets[np.searchsorted(split.word_edges, split.text_edges[:-1])],
            np.diff(split.text_edges),
        )
        return np.split(counts, split.text_edges[1:-1])

    def _solve(self, words: pa.Array) -> tuple[_PrefixTable, np.ndarray]:
        """Build the prefix table for the distinct words and return it with each input word's dictionary index."""
        encoded = words.dictionary_encode()
        data, offsets = texts_to_bytes(encoded.dictionary)
        last_tokens = data.astype(np.int64)
        token_counts = np.ones(len(data), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        prefix_len = 1
        while True:
            active = ends - starts > prefix_len
            starts, ends = starts[active], ends[active]
            if len(starts) < _SMALL_BATCH_WORDS:
                break
            self._extend_all(last_tokens, token_counts, starts, starts + prefix_len)
            prefix_len += 1
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            self._finish_word(
                last_tokens[start:end], token_counts[start:end], prefix_len
            )
        return (
            _PrefixTable(last_tokens, token_counts, offsets),
            encoded.indices.to_numpy(),
        )

    def _extend_all(
        self,
        last_tokens: np.ndarray,
        token_counts: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Extend each word's prefix by one byte, merging it to the left until no merge applies."""
        while len(positions):
            tokens = last_tokens[positions]
            prev_positions = positions - self.length[tokens]
            merged = self._first_merge(last_tokens[prev_positions], tokens)
            has_merge = merged >= 0
            token_counts[positions[~has_merge]] = (
                token_counts[prev_positions[~has_merge]] + 1
            )
            positions = positions[has_merge]
            starts = starts[has_merge]
            merged = merged[has_merge]
            last_tokens[positions] = merged
            in_bounds = positions - self.length[merged] >= starts
            positions = positions[in_bounds]
            starts = starts[in_bounds]

    def _first_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the lowest-ranked merge across the boundary of each token pair, or -1 if there is none.

        Before the left token was formed, its right child was adjacent to the boundary, and so on
        recursively. A merge with one of these descendants applies only if its rank is lower than
        that of the descendant's parent.
        """
        best_ranks = np.full(len(left), -1)
        rows = np.arange(len(left))
        parent_ranks = len(self.length)
        while len(rows):
            merge_ranks = self.merges.get_indexer(left * len(self.length) + right) + 256
            applies = (merge_ranks >= 256) & (merge_ranks < parent_ranks)
            best_ranks[rows[applies]] = merge_ranks[applies]
            has_children = left >= 256
            rows = rows[has_children]
            right = right[has_children]
            parent_ranks = left[has_children]
            left = self.right_half[parent_ranks]
        return best_ranks

    def _finish_word(
        self, last_tokens: np.ndarray, token_counts: np.ndarray, prefix_len: int
    ) -> None:
        """Fill in the remaining prefixes of one long word. Scalar equivalent of :meth:`_extend_all`."""
        tokens = last_tokens.tolist()
        counts = token_counts.tolist()
        vocab_size = len(self.length)
        for pos in range(prefix_len, len(tokens)):
            while (prev_pos := pos - self.length.item(tokens[pos])) >= 0:
                left = tokens[prev_pos]
                parent_rank = vocab_size
                merged = None
                while left >= 0:
                    pair_key = left * vocab_size + tokens[pos]
                    if (
                        pair_key in self.merges
                        and (merge_rank := self.merges.get_loc(pair_key) + 256)
                        < parent_rank
                    ):
                        merged = merge_rank
                    left, parent_rank = self.right_half.item(left), left
                if merged is None:
                    counts[pos] = counts[prev_pos] + 1
                    break
                tokens[pos] = merged
        last_tokens[:], token_counts[:] = tokens, counts

    def _split(self, texts: Sequence[str]) -> _PreTokenizedTexts:
        """Pre-tokenize texts using the same rules as ``ByteLevel``.

        Each word is a contraction or a run of one character class with an optional leading space.
        """
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        # Pad with three characters to keep every lookahead in bounds.
        code_points = np.frombuffer((joined + "...").encode("utf-32-le"), np.uint32)
        kinds = self._kinds(code_points)
        text_edges = lengths_to_offsets(np.array([len(text) for text in texts]))
        continues_text = np.ones(len(code_points), bool)
        continues_text[text_edges] = False

        is_space = kinds == _SPACE
        is_boundary = ~continues_text
        is_boundary[1:] |= (kinds[1:] != kinds[:-1]) & (code_points[:-1] != ord(" "))
        run_starts = np.flatnonzero(is_boundary & is_space)
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & continues_text[1:] & ~is_boundary[:-1]
        )
        is_boundary[last_spaces] = True
        split_runs = np.stack(
            (run_starts[np.searchsorted(run_starts, last_spaces) - 1], last_spaces + 1)
        )

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        half_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & continues_text[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
            if len(suffix) == 2:
                half_contractions.append(matches + 1)

        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_edges = np.flatnonzero(is_boundary[: len(joined) + 1])
        return _PreTokenizedTexts(
            data,
            byte_offsets,
            text_edges,
            word_edges,
            split_runs,
            np.concatenate(half_contractions),
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        lookup = np.zeros(code_points.max() + 1, np.uint8)
        lookup[code_points] = True
        for code_point in np.flatnonzero(lookup).tolist():
            if code_point not in self.character_kinds:
                self.character_kinds[code_point] = _classify_character(chr(code_point))
            lookup[code_point] = self.character_kinds[code_point]
        return lookup[code_points]


def _classify_character(character: str) -> int:
    """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        _SPACE,
    )


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte.

    Printable, non-space bytes map to themselves; the rest map to code points starting at U+0100.
    """
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(substitutes))
        for byte in range(256)
    ]
