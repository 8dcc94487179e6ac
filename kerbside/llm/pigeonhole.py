"""Signatures for an exact Jaccard join by partitioning the token universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H tokens. Hash the tokens into segments, and give the segments quotas of 0, 1 or
2 that add up to H + 1: by the pigeonhole principle, in some segment the sets differ by less than its quota. With a
quota of 1 their subsets there are equal; with 2 they are equal, or one is the other with a token deleted. So each
set is indexed under its subsets and their one-deletion neighbours, and probes the shortest posting lists.

The larger set of a pair probes for the smaller one. Signatures use only a set's `core`, the tokens it shares with
at least one other set. Each remaining token is a guaranteed mismatch and lowers H.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.llm import ragged
from kerbside.llm.tally import contiguous_column

ENTRY_SCHEMA = "key bigint, doc_id bigint, size int, shared int, probing boolean"

# Extra segments let even very small sets avoid probing the empty subset, a hot key shared by many sets.
SPARE_SEGMENTS = 8

SUBSET, NEIGHBOUR = KINDS = (0, 1)


class _Signatures(NamedTuple):
    """Set index, probe/index flags and subset key per (set, band, segment); segment and neighbour key per token."""

    sets: np.ndarray
    probes: np.ndarray
    is_indexed: np.ndarray
    subsets: np.ndarray
    token_segments: np.ndarray
    neighbours: np.ndarray


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that 2 ** (b - 1) < size <= 2 ** b."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _max_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum symmetric difference size between each set and a similar set that is no larger."""
    return 2 * sizes * (100 - percent) // (100 + percent)


def _get_set_sizes(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return sets["size"].to_numpy().astype(np.int64), sets["shared"].to_numpy().astype(
        np.int64
    )


def _build_signatures(sets: pa.Table, percent: int) -> _Signatures:
    """Segment each set for its own size band, used for probing, and for every band that may hold a larger match."""
    sizes, n_shared = _get_set_sizes(sets)
    max_match_sizes = n_shared * (100 + percent) // percent - sizes
    own_bands = _size_band(sizes)
    n_bands = _size_band(np.maximum(max_match_sizes, sizes)) - own_bands + 1
    set_idx = ragged.parent_indices(ragged.lengths_to_offsets(n_bands))
    bands = ragged.concat_ranges(own_bands, n_bands)
    n_segments = _max_difference(1 << bands, percent) + SPARE_SEGMENTS
    segment_offsets = ragged.lengths_to_offsets(n_segments)
    set_band_idx = ragged.parent_indices(segment_offsets)

    core_tokens = ragged.from_binary(contiguous_column(sets, "core"))[0].view(np.uint64)
    tokens = core_tokens[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(n_shared)[set_idx], n_shared[set_idx]
        )
    ]
    token_set_band_idx = ragged.parent_indices(
        ragged.lengths_to_offsets(n_shared[set_idx])
    )
    token_segments = (
        segment_offsets[token_set_band_idx]
        + tokens.view(np.int64) % n_segments[token_set_band_idx]
    )

    # A subset's key is the sum of its tokens and a per-segment seed, so deleting a token is a subtraction.
    subset_keys = ragged.mix64(
        bands[set_band_idx] << 40
        | np.arange(len(set_band_idx)) - segment_offsets[set_band_idx]
    )
    np.add.at(subset_keys, token_segments, tokens)
    is_probe = bands == own_bands[set_idx]
    is_indexed = (max_match_sizes >= sizes)[set_idx]
    neighbour_keys = subset_keys[token_segments] - tokens
    return _Signatures(
        set_idx[set_band_idx],
        is_probe[set_band_idx],
        is_indexed[set_band_idx],
        subset_keys,
        token_segments,
        neighbour_keys,
    )


def list_keys(percent: int, sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all subset and neighbour keys of `sets` (`size`, `shared`, `core`), and the kind of each key."""
    signatures = _build_signatures(sets, percent)
    kinds = np.repeat(KINDS, [len(signatures.subsets), len(signatures.neighbours)])
    return np.concatenate([signatures.subsets, signatures.neighbours]), kinds


def allocate_quotas(
    sets: np.ndarray,
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    required_units: np.ndarray,
) -> np.ndarray:
    """Return each segment's quota by greedily allocating each set's `required_units`, lowest cost first.

    A segment's second unit requires its first, so its cost is clamped to at least that of the first.
    """
    set_idx = np.repeat(sets, 2)
    costs = np.column_stack(
        [first_costs, np.maximum(first_costs, second_costs)]
    ).ravel()
    order = np.argsort(set_idx << 32 | costs.clip(max=(1 << 32) - 1), kind="stable")
    ranks = (
        np.arange(len(order))
        - ragged.lengths_to_offsets(np.bincount(set_idx))[set_idx[order]]
    )
    return np.bincount(
        order[ranks < required_units[set_idx[order]]] // 2, minlength=len(sets)
    )


def entries(
    percent: int, sets: pa.Table, totals_of: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Build the sets' probe and index entries, pruning those whose posting list lengths rule out a match."""
    sizes, n_shared = _get_set_sizes(sets)
    signatures = _build_signatures(sets, percent)
    n_segments = len(signatures.subsets)
    token_segments = signatures.token_segments
    key_counts = totals_of(
        np.concatenate([signatures.subsets, signatures.neighbours])
    ).astype(np.int64)
    n_equal = key_counts[:n_segments, SUBSET] - 1
    n_longer = key_counts[:n_segments, NEIGHBOUR]
    n_shorter = key_counts[n_segments:, SUBSET]
    n_one_edit = n_longer + np.bincount(token_segments, n_shorter, n_segments).astype(
        np.int64
    )

    max_diffs = np.minimum(
        _max_difference(sizes, percent), n_shared * (100 - percent) // percent
    ) - (sizes - n_shared)
    quotas = np.zeros(n_segments, np.int64)
    is_probe = signatures.probes
    quotas[is_probe] = allocate_quotas(
        signatures.sets[is_probe],
        n_equal[is_probe],
        n_one_edit[is_probe],
        max_diffs + 1,
    )

    # Index neighbours under the bitwise complement of their key, since two neighbours must not match each other.
    token_sets = signatures.sets[token_segments]
    entry_specs = [
        (True, signatures.subsets, signatures.sets, (quotas > 0) & (n_equal > 0)),
        (True, ~signatures.subsets, signatures.sets, (quotas == 2) & (n_longer > 0)),
        (
            True,
            signatures.neighbours,
            token_sets,
            (quotas[token_segments] == 2) & (n_shorter > 0),
        ),
        (
            False,
            signatures.subsets,
            signatures.sets,
            signatures.is_indexed & (n_equal + n_longer > 0),
        ),
        (
            False,
            ~signatures.neighbours,
            token_sets,
            signatures.is_indexed[token_segments] & (n_shorter > 0),
        ),
    ]
    set_metadata = sets.select(["doc_id", "size", "shared"])
    return pa.concat_tables(
        set_metadata.take(set_idx[mask])
        .add_column(0, "key", pa.array(keys[mask].view(np.int64)))
        .append_column("probing", pa.repeat(probing, mask.sum()))
        for probing, keys, set_idx, mask in entry_specs
    )
