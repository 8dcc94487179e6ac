"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from kerbside.llm import ragged


def _run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values in a sorted array."""
    return np.maximum.accumulate(
        np.arange(len(sorted_values)) * ragged.run_start_mask(sorted_values)
    )


def compute_bucket_pointers(
    ngrams: np.ndarray, ngram_length: int, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first `depth` symbols.

    `ngrams[p]` packs the `ngram_length` symbols at position p into one integer. `suffixes` must be distinct positions
    with at least `depth` symbols remaining. Two suffixes share a pointer if and only if those symbols are equal.

    Suffixes are first bucketed by n-gram. Buckets with multiple suffixes are then refined using the previously
    refined pointers of the suffixes at a fixed offset, so each pass doubles the depth.
    """
    if depth <= ngram_length:
        keys = ngrams[suffixes].astype(np.uint64)
        order = np.argsort(keys)
        pointers = np.empty(len(suffixes), np.int64)
        pointers[order] = _run_start_indices(keys[order])
        return pointers

    prev_depth = ngram_length << ((depth - 1) // ngram_length).bit_length() - 1
    offset = depth - prev_depth
    is_required = np.zeros(len(ngrams), bool)
    is_required[suffixes] = is_required[suffixes + offset] = True
    required_suffixes = np.flatnonzero(is_required)
    prev_pointers = np.empty(len(ngrams), np.int64)
    prev_pointers[required_suffixes] = compute_bucket_pointers(
        ngrams, ngram_length, required_suffixes, prev_depth
    )

    buckets = prev_pointers[suffixes]
    bucket_sizes = np.bincount(buckets)
    pointers = ragged.lengths_to_offsets(bucket_sizes)[buckets]
    tied_indices = np.flatnonzero(bucket_sizes[buckets] > 1)
    keys = pointers[tied_indices] << 32 | prev_pointers[suffixes[tied_indices] + offset]
    order = np.argsort(keys)
    keys = keys[order]
    pointers[tied_indices[order]] += _run_start_indices(keys) - _run_start_indices(
        keys >> 32
    )
    return pointers
