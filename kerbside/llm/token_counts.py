"""Byte-pair encoding (BPE) token counts, computed without materializing token ids."""

import heapq
import itertools
import json
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from kerbside.llm import corpus, ragged
from kerbside.llm.vocabularies import (
    RANK_FILE_PATTERN,
    load_ranks,
    load_tokenizer,
    cache_per_worker,
    make_unit_splitter,
)
from kerbside.llm.words import MAX_REMEMBERED_WORDS, WordCache, from_lists

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# SentencePiece encodes spaces as U+2581 and allows them only at the start of a piece.
_METASPACE_PATTERN = re.compile("\u2581*[^\u2581]+|\u2581+")


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], float]) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Symbols are stored in a linked list and candidate pairs in a heap. Stale heap entries are skipped when popped,
    so n symbols take O(n log n) time.
    """
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(itertools.pairwise(symbols))
        if pair in ranks
    ]
    heapq.heapify(heap)
    # None is a sentinel for both ends: it follows the last symbol and, as index -1, precedes the first.
    nodes = [*symbols, None]
    next_indices = list(range(1, len(nodes) + 1))
    prev_indices = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_indices[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := ranks.get((nodes[prev_index], merged))) is not None:
            heapq.heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, nodes[next_index]))) is not None:
            heapq.heappush(heap, (rank, left))
    return len(symbols) - n_merges


class TokenCounter:
    """Counts tokens using the merges in a `tokenizers` file. The library only normalizes and pre-tokenizes."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        if "merges" not in model or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only byte-pair vocabularies without {', '.join(_UNSUPPORTED_OPTIONS)} can be counted"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        tokenizer = load_tokenizer(content)
        self._split = make_unit_splitter(tokenizer)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        # Cache piece counts too, since words that differ only in case or punctuation share pieces.
        self._count_pieces = WordCache(
            lambda pieces: map(self._count_piece, pieces), MAX_REMEMBERED_WORDS * 2 // 3
        )
        self._count_units = WordCache(
            self._count_new_units, MAX_REMEMBERED_WORDS * 2 // 3
        )

    def _count_piece(self, piece: str) -> int:
        symbols = [*piece[:-1], piece[-1] + self._word_end]
        return count_bpe_tokens(
            [symbol for symbol in symbols if symbol in self._alphabet], self._ranks
        )

    def _count_new_units(self, units: list[str]) -> list[int]:
        pieces, offsets, added_token_counts = [], [0], []
        for unit in units:
            segments = self._added.split(unit)
            pieces += [
                piece
                for segment in segments
                for piece, _ in self._cut(self._normalise(segment))
            ]
            offsets.append(len(pieces))
            added_token_counts.append(len(segments) - 1)
        unique_pieces = list(dict.fromkeys(pieces))
        counts = dict(zip(unique_pieces, self._count_pieces(unique_pieces)))
        return (
            ragged.sums(
                np.fromiter(map(counts.get, pieces), np.int64), np.array(offsets)
            )
            + added_token_counts
        ).tolist()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        units = self._split(texts)
        return ragged.sums(
            np.array(self._count_units(units.distinct()), np.int64)[units.ids],
            units.bounds,
        )


class RankedTokenCounter:
    """Counts tokens for a vocabulary with no merge list. A pair's merge rank is the rank of the token it forms.

    `cut` pre-tokenizes text into pieces that merges cannot cross. `spell` splits a piece into its initial symbols.
    """

    def __init__(
        self,
        token_ranks: Mapping[str, float],
        cut: Callable[[str], list[str]],
        spell: Callable[[str], list[str]],
    ):
        merge_ranks = {
            (token[:i], token[i:]): rank
            for token, rank in token_ranks.items()
            for i in range(1, len(token))
        }
        self._cut = cut
        self._count_pieces = WordCache(
            lambda pieces: (
                count_bpe_tokens(spell(piece), merge_ranks) for piece in pieces
            )
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pieces = from_lists(
            pa.array(map(self._cut, texts.to_pylist()), pa.list_(pa.string()))
        )
        return ragged.sums(
            np.array(self._count_pieces(pieces.distinct()), np.int64)[pieces.ids],
            pieces.bounds,
        )


def _load_tiktoken_counter(content: bytes) -> RankedTokenCounter:
    """Load a byte-level counter that stores bytes as Latin-1 characters. Pieces in the vocabulary skip merging."""
    token_ranks = {
        token.decode("latin-1"): rank for token, rank in load_ranks(content).items()
    }

    def piece_to_symbols(piece: str) -> list[str]:
        encoded = piece.encode().decode("latin-1")
        return [encoded] if encoded in token_ranks else list(encoded)

    return RankedTokenCounter(
        token_ranks, regex.compile(RANK_FILE_PATTERN).findall, piece_to_symbols
    )


def _load_sentencepiece_counter(content: bytes) -> RankedTokenCounter:
    """Load a character-level counter that merges by descending score, with byte fallback for unknown characters."""
    model = SentencePieceProcessor(model_proto=content)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_token_checks)
    )
    token_ranks = {
        model.id_to_piece(token_id): -model.get_score(token_id)
        for token_id in regular_ids
    }

    def char_to_symbols(character: str) -> list[str]:
        return (
            [character]
            if character in token_ranks
            else [f"<0x{byte:02X}>" for byte in character.encode()]
        )

    counter = RankedTokenCounter(
        token_ranks,
        cut=lambda text: _METASPACE_PATTERN.findall(model.normalize(text)),
        spell=lambda piece: [
            symbol for character in piece for symbol in char_to_symbols(character)
        ],
    )
    # The library does not expose the model type, so validate on sampled tokens and an out-of-vocabulary character.
    probe_text = "".join(itertools.islice(token_ranks, 0, None, 16)) + "\U0010fffd"
    if counter(pa.array([probe_text]))[0] != len(model.encode(probe_text)):
        raise ValueError("only byte-pair models with byte fallback can be counted")
    return counter


COUNTER_FACTORIES = {
    ".json": TokenCounter,
    ".model": _load_sentencepiece_counter,
    ".tiktoken": _load_tiktoken_counter,
}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document.

    Counts match the vocabulary's own library: `tokenizers` for `.json`, `sentencepiece` for `.model` and `tiktoken`
    for `.tiktoken`. No BOS or EOS tokens are added. A special token in the text counts as one token with `tokenizers`
    and as ordinary text with the others. Null or empty text has 0 bytes and 0 tokens. No text is shuffled. See
    `kerbside.llm` for malformed row handling.
    """
    suffix = Path(tokenizer_path).suffix
    if suffix not in COUNTER_FACTORIES:
        raise ValueError(
            f"a vocabulary's name must end in one of {', '.join(COUNTER_FACTORIES)}"
        )
    get_counter = cache_per_worker(
        docs.sparkSession, COUNTER_FACTORIES[suffix], tokenizer_path
    )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": get_counter()(batch["text"]),
            }
        )

    return corpus.map_text_batches(
        corpus.prepare_texts(docs),
        count_batch,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
