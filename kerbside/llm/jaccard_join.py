"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Separate exact duplicates and count the shingles of the remaining texts across the corpus. Prune texts that share
   too few shingles with the rest of the corpus to have a match.
2. Build an inverted index of the remaining sets with `pigeonhole`. Every similar pair shares a posting list.
3. Verify candidate pairs against their text. Skipping already connected pairs keeps the cost linear for large
   clusters: each document is first compared with one likely match, and only posting lists that still span multiple
   clusters are searched exhaustively. In that search, a small sketch prunes most false positives within the join.

Hashes are used only to generate candidates, so collisions cannot produce false matches.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import draws
from kerbside.llm import corpus, pigeonhole, ragged
from kerbside.llm.components import connected_components
from kerbside.llm.tally import ShardedKeyCounter, contiguous_column, plan_shards
from kerbside.llm.words import LOWER_CASE, split_words
from kerbside.operators.joins import broadcast_if_small
from kerbside.workspace import materialize_to_parquet

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

SHARD_BYTES = 4 << 20
SHARD_TOKENS = 300_000

# Long posting lists are salted into buckets (strips) of about this many probes or members, which are joined pairwise.
STRIP_ENTRIES = 1024

# 512-bit sketch of the shared shingles (`core`). Each bit is the parity of the number of shingles that hash to it.
_SKETCH = [f"sketch_{word}" for word in range(8)]
_PROFILES = (
    "doc_id bigint, size int, shared int, core binary, text string, "
    + " bigint, ".join(_SKETCH)
    + " bigint"
)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of 64-bit hashes, with per-text offsets."""
    words = split_words(texts, LOWER_CASE)
    # Pad non-empty texts shorter than `width` words so that they produce one shingle.
    n_words = np.diff(words.bounds)
    padding = np.maximum(width - n_words, 0) * (n_words > 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles = ragged.ngram_hashes(hashes, width)[
        ragged.window_starts(ragged.lengths_to_offsets(n_words + padding), width)
    ]
    offsets = ragged.lengths_to_offsets(np.maximum(n_words + padding - width + 1, 0))
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = ragged.run_start_mask(shingles, ragged.parent_indices(offsets))
    return shingles[is_first], ragged.lengths_to_offsets(is_first)[offsets]


def _list_shingles(width: int, shard: pa.Table) -> tuple[np.ndarray, int]:
    return _build_shingle_sets(contiguous_column(shard, "text"), width)[0], 0


def _build_profiles(
    width: int, percent: int, shard: pa.Table, totals_of: Callable
) -> pa.Table:
    """Count total and shared shingles per text. `core`, `text` and the sketch are null if no match is possible."""
    shingles, offsets = _build_shingle_sets(contiguous_column(shard, "text"), width)
    is_shared = totals_of(shingles)[:, 0] > 1
    core_offsets = ragged.lengths_to_offsets(is_shared)[offsets]
    sizes = np.diff(offsets)
    n_shared = np.diff(core_offsets)
    is_candidate = pa.array((sizes > 0) & (100 * n_shared >= percent * sizes))
    core_hashes = shingles[is_shared]
    sketches = np.zeros((len(_SKETCH), len(sizes)), np.uint64)
    sketch_indices = (core_hashes >> np.uint64(6)).astype(np.int64) % len(
        _SKETCH
    ) * len(sizes) + ragged.parent_indices(core_offsets)
    np.bitwise_xor.at(
        sketches.ravel(), sketch_indices, np.uint64(1) << (core_hashes & np.uint64(63))
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "size": sizes.astype(np.int32),
            "shared": n_shared.astype(np.int32),
            "core": pc.if_else(
                is_candidate, ragged.to_binary(core_hashes, core_offsets), None
            ),
            "text": pc.if_else(is_candidate, contiguous_column(shard, "text"), None),
            **{
                name: pc.if_else(is_candidate, words, None)
                for name, words in zip(_SKETCH, sketches.view(np.int64))
            },
        }
    )


class _Index(NamedTuple):
    """Exact duplicates (`copies`), `profiles` of distinct texts, and index `entries` with one `group` per document."""

    copies: corpus.ExactDuplicates
    profiles: DataFrame
    entries: DataFrame


def _build_index(docs: DataFrame, width: int, percent: int) -> _Index:
    if not 0 < percent <= 100:
        raise ValueError("the threshold must be 1 to 100 percent")
    exact_duplicates = corpus.find_exact_duplicates(corpus.prepare_texts(docs))
    shingle_counter = ShardedKeyCounter(
        plan_shards(docs, exact_duplicates.original_bytes, SHARD_BYTES)
    )
    list_shingles = partial(_list_shingles, width)
    build_profiles = partial(_build_profiles, width, percent)
    profiles = corpus.snapshot_and_clean_shuffle(
        shingle_counter.apply(
            exact_duplicates.originals, list_shingles, build_profiles, _PROFILES
        )
    )

    candidate_sets = profiles.filter("core IS NOT NULL")
    n_tokens = candidate_sets.agg(F.sum("shared")).first()[0] or 0
    posting_counter = ShardedKeyCounter(
        plan_shards(docs, n_tokens, SHARD_TOKENS), len(pigeonhole.KINDS)
    )
    list_keys = partial(pigeonhole.list_keys, percent)
    build_entries = partial(pigeonhole.entries, percent)
    entries = corpus.snapshot_and_clean_shuffle(
        posting_counter.apply(
            candidate_sets.drop("text", *_SKETCH),
            list_keys,
            build_entries,
            pigeonhole.ENTRY_SCHEMA,
        )
    )
    probed_entries = entries.join(
        materialize_to_parquet(entries.filter("probing").select("key").distinct()),
        "key",
        "left_semi",
    )
    with_sketches = corpus.snapshot_and_clean_shuffle(
        probed_entries.join(
            broadcast_if_small(candidate_sets.select("doc_id", *_SKETCH)), "doc_id"
        )
    )
    return _Index(
        exact_duplicates, profiles, with_sketches.withColumn("group", F.col("doc_id"))
    )


def _verify_batches(
    width: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    def count_overlap(text: pa.Scalar, other_text: pa.Scalar) -> tuple[int, int]:
        left, right = (
            get_shingles(scalar.as_buffer().to_pybytes())
            for scalar in (text, other_text)
        )
        intersection = len(left & right)
        return intersection, len(left) + len(right) - intersection

    for batch in filter(len, batches):
        intersection, union = np.array(
            list(map(count_overlap, batch["text"], batch["other_text"]))
        ).T
        pairs = batch.select(["doc_id", "other_id"]).append_column(
            "similarity", pa.array(intersection / union)
        )
        yield pairs.filter(pa.array(100 * intersection >= percent * union))


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard `similarity`."""
    texts = profiles.filter("text IS NOT NULL").select("doc_id", "text")
    text_pairs = candidates.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.mapInArrow(
        partial(_verify_batches, width, percent),
        "doc_id bigint, other_id bigint, similarity double",
    )


def _find_active_posting_lists(entries: DataFrame, iteration: int) -> DataFrame:
    """Find posting lists that contain a probe and a member from different groups.

    Each row has the list's largest group as `main`, the number of `pairs` not entirely within that group, and a
    `pivot`. On the first iteration the pivot is the member with the highest fraction of shared shingles, the most
    likely source of duplicates; afterwards it is random. Each row also has the salt bucket counts (`*_strips`) for
    probes and members, inside and outside the main group.
    """
    is_probe = F.col("probing")
    random_value = draws.uniform(iteration, "pivot", "doc_id")
    rank = F.when(
        ~is_probe,
        (
            random_value
            if iteration
            else random_value * 1e-6 - F.col("shared") / F.col("size")
        ),
    )
    group_stats = entries.groupBy("key", "group").agg(
        F.count_if(is_probe).cast("double").alias("probes"),
        F.count_if(~is_probe).alias("members"),
        F.min(rank).alias("rank"),
        F.min_by("doc_id", rank).alias("pivot"),
    )
    intra_group_pairs = F.col("probes") * F.col("members")
    entry_counts = {
        "main_probe_strips": F.max_by("probes", intra_group_pairs),
        "outer_probe_strips": F.sum("probes") - F.max_by("probes", intra_group_pairs),
        "member_strips": F.sum("members"),
        "outer_member_strips": F.sum("members")
        - F.max_by("members", intra_group_pairs),
    }
    posting_lists = group_stats.groupBy("key").agg(
        (F.sum("probes") * F.sum("members") - F.max(intra_group_pairs)).alias("pairs"),
        F.max_by("group", intra_group_pairs).alias("main"),
        F.min_by("pivot", "rank").alias("pivot"),
        F.min_by("group", "rank").alias("pivot_group"),
        *(
            (count / STRIP_ENTRIES + 1).cast("int").alias(name)
            for name, count in entry_counts.items()
        ),
    )
    return posting_lists.filter("pairs > 0")


def _find_pivot_candidates(entries: DataFrame) -> DataFrame:
    """Pair each document with the pivot from another group that it co-occurs with in the most posting lists."""
    cooccurrences = (
        entries.filter(F.col("group") != F.col("pivot_group"))
        .groupBy("doc_id", "pivot")
        .count()
    )
    return cooccurrences.groupBy("doc_id").agg(
        F.max(F.struct("count", "pivot"))["pivot"].alias("other_id")
    )


def _salt_join_side(
    side: DataFrame, salt_count_col: str, other_salt_count_col: str
) -> DataFrame:
    """Assign each entry a salt (`strip`) and replicate it for every salt on the other side of the join (`faces`)."""
    salt = F.pmod(F.hash("doc_id"), F.col(salt_count_col)).alias("strip")
    return side.select(
        "*",
        salt,
        F.explode(F.sequence(F.lit(0), F.col(other_salt_count_col) - 1)).alias("faces"),
    )


def _find_remaining_candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each probe with every member of its posting list in another group, pruning by set size and sketch.

    The join is salted on both sides to spread the pairs of a long posting list across tasks.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"probe.{name}").cast("bigint"), F.col(f"met.{name}").cast(
            "bigint"
        )

    # The Hamming distance between sketches is a lower bound on the size of the cores' symmetric difference.
    hamming_distance = sum(
        F.bit_count(left.bitwiseXOR(right))
        for left, right in map(get_column_pair, _SKETCH)
    )
    max_overlap = F.least(
        *get_column_pair("shared"),
        (sum(get_column_pair("shared")) - hamming_distance) / 2,
    )
    (size, other_size), (doc_id, other_id), (group, other_group) = map(
        get_column_pair, ("size", "doc_id", "group")
    )
    is_larger = (size > other_size) | ((size == other_size) & (doc_id > other_id))
    is_candidate = (
        is_larger
        & (group != other_group)
        & ((100 + percent) * max_overlap >= percent * (size + other_size))
    )
    salted_keys_match = F.expr(
        "probe.key = met.key AND probe.strip = met.faces AND probe.faces = met.strip"
    )

    def join_candidates(
        probe_filter: Column,
        member_filter: Column,
        probe_salt_count_col: str,
        member_salt_count_col: str,
    ) -> DataFrame:
        probes = _salt_join_side(
            entries.filter(probe_filter), probe_salt_count_col, member_salt_count_col
        ).alias("probe")
        members = _salt_join_side(
            entries.filter(member_filter), member_salt_count_col, probe_salt_count_col
        ).alias("met")
        # Force a sort-merge join to prevent a broadcast: the planner's size estimate ignores the replicated rows.
        pairs = probes.join(members.hint("merge"), salted_keys_match & is_candidate)
        return pairs.select(doc_id.alias("doc_id"), other_id.alias("other_id"))

    is_probe = F.col("probing")
    in_main = F.col("group") == F.col("main")
    outer_probe_pairs = join_candidates(
        is_probe & ~in_main, ~is_probe, "outer_probe_strips", "member_strips"
    )
    main_probe_pairs = join_candidates(
        is_probe & in_main,
        ~is_probe & ~in_main,
        "main_probe_strips",
        "outer_member_strips",
    )
    return outer_probe_pairs.union(main_probe_pairs).distinct()


def _cluster_similar_documents(index: _Index, width: int, percent: int) -> DataFrame:
    """Compute the connected components of the verified similar pairs that share a posting list."""

    def merge_verified_pairs(components: DataFrame, candidates: DataFrame) -> DataFrame:
        return connected_components(
            components.union(
                _verify_candidates(candidates, index.profiles, width, percent).drop(
                    "similarity"
                )
            )
        )

    entries = index.entries
    n_entries = index.entries.count()
    iteration = 0
    prev_n_pairs = float("inf")
    components = entries.select(
        F.col("doc_id").alias("node"), F.col("doc_id").alias("component")
    ).limit(0)
    while True:
        posting_lists = corpus.snapshot_and_clean_shuffle(
            _find_active_posting_lists(entries, iteration)
        )
        n_pairs = posting_lists.agg(F.sum("pairs")).first()[0]
        if not n_pairs:
            return components
        active_entries = corpus.snapshot_and_clean_shuffle(
            entries.join(posting_lists.drop("pairs"), "key")
        )
        # Switch to exhaustive search once its cost is linear, or once a pivot round fails to halve the pair count.
        if n_pairs <= n_entries or n_pairs > prev_n_pairs / 2:
            return merge_verified_pairs(
                components, _find_remaining_candidates(active_entries, percent)
            )
        components = merge_verified_pairs(
            components, _find_pivot_candidates(active_entries)
        )
        with_components = active_entries.join(
            broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
        )
        entries = with_components.withColumn(
            "group", F.coalesce("component", "doc_id")
        ).select(*entries.columns)
        iteration, prev_n_pairs = iteration + 1, n_pairs


def _expand_exact_duplicates(index: _Index, classes: DataFrame, name: str) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the class id column `name` for the profiles in `classes` and their duplicates.

    An exact duplicate inherits the class id of its original, unless its text has no words.
    """
    originals = materialize_to_parquet(
        classes.select("doc_id", F.col("size").cast("bigint").alias("n_shingles"), name)
    )
    class_lookup = originals.toDF("original_id", "n_shingles", "inherited")
    class_id = F.when(F.col("n_shingles") > 0, F.col("inherited")).otherwise(
        F.col("doc_id")
    )
    return originals.union(
        index.copies.later.join(class_lookup, "original_id").select(
            "doc_id", "n_shingles", class_id
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the lowest id in its near-duplicate cluster.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct sequences of
    `shingle_words` words; a shorter document forms a single shingle. Two documents match if their Jaccard similarity
    is at least `percent` / 100, and clusters are the connected components of those matches. A text with no words
    matches nothing, not even its exact duplicates. See `kerbside.llm` for how invalid rows are handled.
    """
    index = _build_index(docs, shingle_words, percent)
    components = _cluster_similar_documents(index, shingle_words, percent).toDF(
        "doc_id", "component"
    )
    with_components = index.profiles.join(components, "doc_id", "left")
    return _expand_exact_duplicates(
        index,
        with_components.withColumn("component_id", F.coalesce("component", "doc_id")),
        "component_id",
    )


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts (`links`) and the mapping from documents to texts (`members`).

    `members` has `doc_id`, `n_shingles` and `text_id`, the lowest id with the same text. `links` has the larger
    `text_id` of each pair as `doc_id`, the smaller as `other_id`, and their Jaccard `similarity`.
    """

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return each matching pair once, as defined by `find_near_duplicates`, without expanding exact duplicates.

    A cluster of n near duplicates has up to n * (n - 1) / 2 pairs, so use `find_near_duplicates` if only clusters are
    needed. A document with no words is its own `text_id`. See `kerbside.llm` for how invalid rows are handled.
    """
    index = _build_index(docs, shingle_words, percent)
    active_entries = corpus.snapshot_and_clean_shuffle(
        index.entries.join(
            corpus.snapshot_and_clean_shuffle(
                _find_active_posting_lists(index.entries, 0)
            ),
            "key",
        )
    )
    links = _verify_candidates(
        _find_remaining_candidates(active_entries, percent),
        index.profiles,
        shingle_words,
        percent,
    )
    id_cols = ("doc_id", "other_id")
    members = _expand_exact_duplicates(
        index, index.profiles.withColumn("text_id", F.col("doc_id")), "text_id"
    )
    return SimilarPairs(
        links.withColumns(
            {"doc_id": F.greatest(*id_cols), "other_id": F.least(*id_cols)}
        ),
        members,
    )
