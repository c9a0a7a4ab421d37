"""Vectorised tokenisation and shingling of a batch of texts, run inside a Spark task."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables marking which byte values are part of a word.
_NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
_SHINGLE_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(
        cls, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> RaggedArray:
        """Build an array whose row ``i`` is a range of ``lengths[i]`` values from ``starts[i]``."""
        shifts = starts - step * (np.cumsum(lengths) - lengths)
        return cls.of_lengths(
            np.repeat(shifts, lengths) + step * np.arange(lengths.sum()), lengths
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls.of_lengths(pc.list_flatten(lists).to_numpy(), lengths)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of each text's UTF-8 bytes."""
        array = texts.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row offsets and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        index = RaggedArray.ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return index.holding(self.values[index.values])

    def sums(self) -> np.ndarray:
        nonempty = self.lengths > 0
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        sums[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.offsets] = True
        return self.holding(values).where(is_new[:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, dictionary-encoded as ``ids`` into ``vocabulary``.

    ``starts`` and ``ends`` are each token's byte offsets in ``source``.
    """

    vocabulary: pa.Array
    ids: RaggedArray
    source: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, without normalising."""
        return cls._split(texts, _NOT_WHITE_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Split into lowercased runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        tokens = cls._split(cleaned, _LETTER_OR_DIGIT)
        lowercased = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
        ids = tokens.look_up(lowercased.indices.to_numpy())
        return cls(
            lowercased.dictionary, ids, tokens.source, tokens.starts, tokens.ends
        )

    @classmethod
    def _split(cls, texts: pa.Array, token_byte_table: bytes) -> TokenizedTexts:
        source = RaggedArray.of_bytes(texts)
        in_token = np.frombuffer(
            source.values.tobytes().translate(token_byte_table), bool
        )
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[source.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        tokens = RaggedArray.of_lengths(source.values[in_token], ends - starts)
        encoded = tokens.to_binary().dictionary_encode()
        ids = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, source.offsets)
        )
        return cls(
            encoded.dictionary.cast(pa.large_string()), ids, source, starts, ends
        )

    def look_up(self, vocab_values: np.ndarray) -> RaggedArray:
        """Map each token to its entry in ``vocab_values``, which is indexed by token ID."""
        return self.ids.holding(vocab_values[self.ids.values])

    def code_points(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of the tokens in text ``row``."""
        lead_bytes = (
            np.flatnonzero(self.source[row] & 0xC0 != 0x80) + self.source.offsets[row]
        )
        starts, ends = (
            self.ids.holding(offsets)[row] for offsets in (self.starts, self.ends)
        )
        return np.searchsorted(lead_bytes, starts), np.searchsorted(lead_bytes, ends)

    def shingles(self, width: int) -> RaggedArray:
        """Return a 64-bit hash of each shingle of ``width`` tokens.

        A non-empty text with fewer tokens yields a single shingle.
        """
        lengths = self.ids.lengths
        padded, positions = pad_rows(
            self.look_up(hashes(self.vocabulary)), width - 1, 0
        )
        shingle_hashes = np.zeros(len(padded) - width + 1, np.int64)
        for shift in range(width):
            shingle_hashes *= _SHINGLE_HASH_MULTIPLIER
            shingle_hashes += padded[shift : shift + len(shingle_hashes)]
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        shingle_starts = RaggedArray.ranges(self.ids.offsets[:-1], counts)
        return shingle_starts.holding(shingle_hashes[positions[shingle_starts.values]])


def hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def pad_rows(
    rows: RaggedArray, pad_width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``rows`` with ``pad_width`` copies of ``fill_value`` between rows and at both ends.

    Return the padded array and the position of each original value in it.
    """
    positions = np.arange(len(rows.values)) + pad_width * (rows.owners + 1)
    padded = np.full(
        len(positions) + pad_width * (len(rows) + 1), fill_value, rows.values.dtype
    )
    padded[positions] = rows.values
    return padded, positions


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)
