"""Splitting a batch of texts into dictionary-encoded words, so that expensive work runs once per distinct word."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm import ragged

# Byte translation tables. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWER_CASE
)

MAX_REMEMBERED_WORDS = 1_500_000
MAX_REMEMBERED_LENGTH = 40
MEMO_SLOT_BITS = 22

# The size of each of a `RecordMemo`'s two buffers, one for words and one for records.
MEMO_BYTES = 24 << 20


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: text i has the entries `ids[bounds[i]:bounds[i + 1]]` of `vocabulary`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def distinct(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]

    def expand(self, records: list[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's record; return the flat `dtype` values and per-text offsets."""
        data, byte_offsets = self.join_records(pa.array(records, pa.large_binary()))
        return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize

    def join_records(self, records: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's record; return the concatenated bytes and per-text offsets."""
        data, byte_offsets = ragged.from_binary(
            records.cast(pa.large_binary()).take(self.ids)
        )
        return data, byte_offsets[self.bounds]


def from_lists(pieces: pa.Array) -> Words:
    """Convert lists of strings to `Words`, dropping empty strings."""
    encoded = pieces.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    piece_offsets = ragged.lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    return Words(
        ids[is_word],
        ragged.lengths_to_offsets(is_word)[piece_offsets],
        encoded.dictionary,
    )


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace, after applying an optional byte translation table."""
    if translation:
        data, offsets = ragged.from_binary(texts)
        translated = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        texts = ragged.to_binary(translated, offsets).view(pa.string())
    return from_lists(pc.ascii_split_whitespace(texts))


def whole_texts(texts: pa.Array) -> Words:
    """Treat each text as a single word."""
    return from_lists(ragged.to_lists(texts, np.arange(len(texts) + 1)))


class WordCache:
    """Applies `compute` to lists of words and keeps the results in a bounded cache."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        capacity: int = MAX_REMEMBERED_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, words: list[str]) -> list:
        results = list(map(self._known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(misses, self._compute([words[i] for i in misses])):
            results[i] = result
        if len(self._known) + len(misses) > self._capacity:
            # The current batch contains all frequent words, so rebuilding the cache from it evicts only rare ones.
            self._known, misses = {}, range(min(len(words), self._capacity))
        self._known.update(
            (words[i], results[i])
            for i in misses
            if len(words[i]) <= MAX_REMEMBERED_LENGTH
        )
        return results


def _prefix_suffix_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data, offsets = ragged.from_binary(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes, suffixes = (
        uint64_view[starts] << excess_bits
        for starts in (offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 8))
    )
    return ragged.mix64(ragged.mix64(prefixes) + suffixes + lengths)


class _StringBuffer:
    """A fixed-capacity buffer of strings, appended in place. Entry 0 is always the empty string."""

    def __init__(self, kind: pa.DataType, capacity: int):
        self._kind, self.count = kind, 1
        self._data = np.empty(MEMO_BYTES, np.uint8)
        self._bounds = np.zeros(capacity + 2, np.int32)

    def clear(self) -> None:
        """Remove all entries except the empty string."""
        self.count = 1

    def room_for(self, strings: pa.Array) -> int:
        """Return how many of the leading strings fit in the remaining capacity."""
        end_offsets = ragged.from_binary(strings)[1][1 : len(self._bounds) - self.count]
        return int(
            np.searchsorted(
                end_offsets, len(self._data) - self._bounds[self.count], "right"
            )
        )

    def add(self, strings: pa.Array) -> None:
        """Append strings, which must fit in the remaining capacity."""
        (data, offsets), used_bytes = (
            ragged.from_binary(strings),
            self._bounds[self.count],
        )
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return copies of the strings at the given indices."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(self._kind, self.count, buffers).take(indices)


class RecordMemo:
    """Like `WordCache`, but maps Arrow strings to Arrow binary records without a Python object per word.

    The cache is direct-mapped: a word's hash selects one entry, which is then compared with the word. Collisions
    evict entries, which costs time but never correctness. The cache is full at `capacity` words or at `MEMO_BYTES`.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = MAX_REMEMBERED_WORDS,
    ):
        self._compute = compute
        # Entry 0 maps the empty string, which is never a word, to an empty record. Unused slots also point to it.
        self._entries = np.zeros(1 << MEMO_SLOT_BITS, np.int32)
        self._words = _StringBuffer(pa.string(), capacity)
        self._records = _StringBuffer(pa.binary(), capacity)

    def _forget(self) -> None:
        self._entries.fill(0)
        self._words.clear()
        self._records.clear()

    def _remember(self, words: pa.Array, records: pa.Array, slots: np.ndarray) -> bool:
        """Cache as many words within the length limit as fit, and return whether all of them did."""
        cacheable = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= MAX_REMEMBERED_LENGTH
        )
        words = words.take(cacheable)
        records = records.take(cacheable)
        n_to_cache = min(self._words.room_for(words), self._records.room_for(records))
        self._entries[slots[cacheable[:n_to_cache]]] = self._words.count + np.arange(
            n_to_cache
        )
        self._words.add(words[:n_to_cache])
        self._records.add(records[:n_to_cache])
        return n_to_cache == len(cacheable)

    def __call__(self, words: pa.Array) -> pa.Array:
        slots = (_prefix_suffix_hashes(words) >> 64 - MEMO_SLOT_BITS).astype(np.intp)
        entries = np.where(
            pc.binary_length(words).to_numpy() > 0, self._entries[slots], 0
        )
        results = self._records.take(entries)
        is_miss = pc.not_equal(self._words.take(entries), words)
        if not is_miss.true_count:
            return results
        misses = words.filter(is_miss)
        computed = self._compute(misses)
        results = pc.replace_with_mask(results, is_miss, computed)
        if not self._remember(
            misses, computed, slots[is_miss.to_numpy(zero_copy_only=False)]
        ):
            self._forget()
            self._remember(words, results, slots)
        return results
