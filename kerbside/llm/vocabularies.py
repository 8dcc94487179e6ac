"""Broadcasting public tokenizer files to executors and encoding texts with them."""

import base64
import itertools
import os
import re
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from kerbside.llm import ragged
from kerbside.llm.words import RecordMemo, Words, split_words, whole_texts

# Token ids in binary columns and checksums: little-endian unsigned 32-bit integers.
TOKEN = "<u4"
TOKEN_BYTES = 4

# The published pre-tokenization regex for byte-level rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20
_WORDS_PER_CALL = 1024

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[{_LETTERS}]*[{re.escape(_MARKS)}]*$"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(spark: SparkSession, build: Callable, *paths: str) -> Callable:
    """Broadcast local files and return a getter that calls `build` on their contents once per Python worker."""
    contents = [Path(path).read_bytes() for path in paths]
    if sum(map(len, contents)) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{paths} hold more than {MAX_VOCABULARY_BYTES} bytes, too much for tokenizer files"
        )
    broadcast = spark.sparkContext.broadcast({"contents": contents})

    def get_or_build():
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["contents"])
        return broadcast.value["built"]

    return get_or_build


def load_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` rank file into a mapping from token to rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a `tokenizers` file with truncation and padding disabled, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_unit_splitter(tokenizer: Tokenizer) -> Callable[[pa.Array], Words]:
    """Return a splitter into units that encode independently: words if whitespace is dropped, else whole texts."""
    probe = " It's a\t\tprobe,\r\n\v\f 1 2 ! ? "
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (probe, *probe.split())
    )
    return (
        split_words if text_ids == list(itertools.chain(*ids_per_word)) else whole_texts
    )


def _batch_units(units: pa.Array) -> list[pa.Array]:
    return [
        units.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(units), _WORDS_PER_CALL)
    ]


def _join_lines(units: pa.Array) -> str:
    return pc.binary_join(ragged.to_lists(units, np.array([0, len(units)])), "\n")[
        0
    ].as_py()


def _encode_with_full_pipeline(tokenizer: Tokenizer, units: pa.Array) -> pa.Array:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
        for batch in _batch_units(units)
    )
    return pa.array(
        [
            np.array(encoding.ids, TOKEN).tobytes()
            for batch in encoded_batches
            for encoding in batch
        ],
        pa.binary(),
    )


def _encode_pieces(
    bare: Tokenizer, ends_piece: np.ndarray, pieces: pa.Array
) -> pa.Array:
    encodings = (
        bare.encode_batch_fast([_join_lines(batch)])[0]
        for batch in _batch_units(pieces)
    )
    ids = np.concatenate([np.array(encoding.ids, TOKEN) for encoding in encodings])
    return ragged.to_binary(ids, np.append(0, np.flatnonzero(ends_piece[ids]) + 1))


class _FastPathEncoder:
    """Encodes words of Latin-1 letters, with optional trailing punctuation, directly with the tokenizer's model.

    Normalisation and pre-tokenization take two thirds of the library's time, but reduce to a per-character mapping
    for such words. This holds for vocabularies with an end-of-word suffix; `applies` records whether a self-test
    confirmed it. Words that differ only in case or punctuation share a piece, which is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer):
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_token_conflict = any(
            re.match(_PLAIN_WORD, token.content) for token in added_tokens
        )
        self.applies = (
            bool(word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer)
            and not has_token_conflict
        )
        if not self.applies:
            return
        bare_tokenizer = Tokenizer(tokenizer.model)
        bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        ends_piece = np.zeros(tokenizer.get_vocab_size(), bool)
        ends_piece[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(word_suffix)
            ]
        ] = True
        self._spellings = {ord(" "): " ", ord("\n"): "\n"}
        for character in _LETTERS + _MARKS:
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(character)
            )
            self._spellings[ord(character)] = "".join(piece for piece, _ in pieces)
        self._encode_pieces = RecordMemo(
            partial(_encode_pieces, bare_tokenizer, ends_piece)
        )
        words = [
            f"{letter}he{letter}{mark}" for letter in _LETTERS for mark in ("", *_MARKS)
        ]
        probes = pa.array(
            [*words, *map("".join, itertools.product(("", "the"), _MARKS, _MARKS))]
        )
        self.applies = self.encode(probes).equals(
            _encode_with_full_pipeline(tokenizer, probes)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. `words` must not be empty."""
        separated = pc.binary_join_element_wise(
            pc.ascii_rtrim(words, _MARKS), pc.utf8_ltrim(words, _LETTERS), " "
        )
        normalised = pc.split_pattern(
            pa.array([_join_lines(separated).translate(self._spellings)]), "\n"
        ).flatten()
        pieces = split_words(normalised)
        return ragged.to_binary(
            *pieces.join_records(self._encode_pieces(pieces.vocabulary))
        )


def _encode_units(
    tokenizer: Tokenizer, plain: _FastPathEncoder, units: pa.Array
) -> pa.Array:
    if (
        not plain.applies
        or not (is_plain := pc.match_substring_regex(units, _PLAIN_WORD)).true_count
    ):
        return _encode_with_full_pipeline(tokenizer, units)
    fallback_records = _encode_with_full_pipeline(
        tokenizer, units.filter(pc.invert(is_plain))
    )
    records = pa.concat_arrays([fallback_records, plain.encode(units.filter(is_plain))])
    return records.take(pc.sort_indices(pc.sort_indices(is_plain)))


class Encoder:
    """Encodes texts as the `tokenizers` library does without special tokens, and appends `end_id` to each."""

    def __init__(self, end_id: int, content: bytes):
        self._end_id = end_id
        tokenizer = load_tokenizer(content)
        self._split = make_unit_splitter(tokenizer)
        # Avoid reference cycles, so the caches are freed as soon as a worker drops the encoder for the next stage.
        self._encode_units = RecordMemo(
            partial(_encode_units, tokenizer, _FastPathEncoder(tokenizer))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        units = self._split(texts)
        data, byte_offsets = units.join_records(
            self._encode_units(units.vocabulary.cast(pa.string()))
        )
        offsets = byte_offsets // TOKEN_BYTES
        return np.insert(
            data.view(TOKEN), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))
