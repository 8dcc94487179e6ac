import json
import runpy
import string
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbside.llm import vocabularies, words
from kerbside.llm.token_counts import (
    COUNTER_FACTORIES,
    TokenCounter,
    count_bpe_tokens,
    count_tokens,
)
from kerbside.llm.vocabularies import (
    RANK_FILE_PATTERN,
    Encoder,
    load_ranks,
    vocabulary_path,
)
from kerbside.llm.words import WordCache
from tests.llm import plain
from tests.support import assert_same_rows

_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "<|endoftext|>", "\u0301", "aaa", "the", "Σ"]
) | st.text(max_size=6)

# Regular expression engines differ on code points that only newer versions of Unicode assign.
_ASSIGNED_UNICODE_TEXT = st.text(
    st.characters(max_codepoint=0x1FFFF, exclude_categories=["Cn", "Cs"]), max_size=6
)
_ASSIGNED_UNICODE_FRAGMENTS = (
    st.sampled_from(
        [" ", " " * 19, "\n", "'s", "<s>", "<0x0A>", "\u2581", "aaa", "the"]
    )
    | _ASSIGNED_UNICODE_TEXT
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    content = Path(vocabulary_path(request.param)).read_bytes()
    return request.param, TokenCounter(content), Encoder(7, content)


@pytest.fixture(
    scope="module", params=["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]
)
def ranked_vocabulary(request):
    """Return the path, token counter and reference encode function for a vocabulary that ranks whole tokens."""
    path = Path(vocabulary_path(request.param))
    content = path.read_bytes()
    if path.suffix == ".model":
        reference = SentencePieceProcessor(model_proto=content)
    else:
        ranks = load_ranks(content)
        reference = tiktoken.Encoding(
            path.stem,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
    return str(path), COUNTER_FACTORIES[path.suffix](content), reference.encode


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_bpe_tokens(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert count_bpe_tokens(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_bpe_tokens([], {}) == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_counts_and_ids_match_reference_tokenizer(vocabulary, texts):
    name, counter, encoder = vocabulary
    expected = [plain.token_ids(text, name) for text in texts]
    assert counter(pa.array(texts)).tolist() == list(map(len, expected))
    assert encoder(pa.array(texts))[0].tolist() == [
        token_id for ids in expected for token_id in (*ids, 7)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(_ASSIGNED_UNICODE_FRAGMENTS, max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_ranked_vocabulary_counts_match_reference_tokenizer(ranked_vocabulary, texts):
    _, counter, encode = ranked_vocabulary
    assert counter(pa.array(texts)).tolist() == [len(encode(text)) for text in texts]


def test_count_tokens_edge_cases_with_ranked_vocabulary(case, ranked_vocabulary):
    (docs, texts), (path, _, encode) = case, ranked_vocabulary
    expected = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(count_tokens(docs, path), expected)


def test_rejects_unknown_vocabulary_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(spark.range(0), "vocabulary.txt")


def test_rejects_unsupported_tokenizer_config(tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_bytes())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte-pair"):
        TokenCounter(json.dumps(config).encode())


def test_full_word_cache_evicts_entries_and_returns_correct_values():
    misses = []
    cache = WordCache(
        lambda uncached: misses.extend(uncached) or map(len, uncached), capacity=3
    )
    assert [
        cache(batch) for batch in (["a", "bb"], ["bb", "ccc", "d"], ["a", "d"])
    ] == [[1, 2], [2, 3, 1], [1, 1]]
    assert misses == ["a", "bb", "ccc", "d", "a"]


def test_record_cache_handles_hash_collisions_and_eviction():
    misses = []
    colliding = ["12345678-a-12345678", "12345678-b-12345678"]
    cache = words.RecordMemo(
        lambda uncached: misses.extend(uncached.to_pylist())
        or uncached.cast(pa.binary()),
        capacity=3,
    )
    for batch in (
        ["a", "é"],
        ["é", "ccc", "d"],
        ["a", "d"],
        [],
        colliding[:1],
        colliding[1:],
        ["x" * 41],
        ["x" * 41],
    ):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            word.encode() for word in batch
        ]
    assert misses == ["a", "é", "ccc", "d", "a", *colliding, "x" * 41, "x" * 41]


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text("aAsStTéÉßÿ    " + string.punctuation, max_size=40))
def test_punctuated_text_ids_match_reference_tokenizer(vocabulary, text):
    name, _, encoder = vocabulary
    assert encoder(pa.array([text]))[0].tolist() == [*plain.token_ids(text, name), 7]


def test_ids_are_correct_when_words_and_empty_strings_collide_in_cache(
    tokenizer_path, monkeypatch
):
    monkeypatch.setattr(words, "MEMO_SLOT_BITS", 1)
    encoder = Encoder(7, Path(tokenizer_path).read_bytes())
    for text in (" Two  blanks, then ... one ", "  ", "one  more  7", "") * 2:
        assert encoder(pa.array([text]))[0].tolist() == [*plain.token_ids(text), 7]


def test_word_is_encoded_once_regardless_of_case_and_punctuation(
    tokenizer_path, monkeypatch
):
    encoder = Encoder(7, Path(tokenizer_path).read_bytes())
    encoded_words = []
    text = "kerb Kerb, KERB?! kerb, lane?!"
    original_encode = vocabularies.Tokenizer.encode_batch_fast
    expected = [*plain.token_ids(text), 7]

    def encode_spy(tokenizer, texts, **options):
        encoded_words.extend(" ".join(texts).split())
        return original_encode(tokenizer, texts, **options)

    monkeypatch.setattr(vocabularies.Tokenizer, "encode_batch_fast", encode_spy)
    assert encoder(pa.array([text]))[0].tolist() == expected
    assert sorted(word for word in encoded_words if word[0].isalpha()) == [
        "kerb",
        "lane",
    ]


def test_count_tokens_edge_cases(case, tokenizer_path):
    docs, texts = case
    expected = [
        (doc_id, len(text.encode()), len(plain.token_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(count_tokens(docs, tokenizer_path), expected)


def test_cli_job_counts_sample_tokens(
    spark, sample_dir, sample_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "document_token_counts", sample_dir, f"--save={tmp_path}/counts"],
    )
    runpy.run_module("kerbside.llm")
    counts = {
        doc_id: len(plain.token_ids(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/counts"), expected)
