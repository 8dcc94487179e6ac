"""Small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu la ne ri so tu".split()
_STOPWORDS = "the of and to in is that it with as".split()

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "count row shard group pool path blob_id findings spans start length label score kept n_words n_bytes n_tokens "
    "component_id original_id digest features fingerprint width"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with `n_words` words in total."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"] * rng.randint(
            len(words) == 1, 1
        )
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 40),
    -5: generate_text(1, 40),
    0: None,
    1: "",
    2: " \t\r\n\v\f ",
    3: "one",
    4: "ONE",
    5: " \t\r\n\v\f ",
    6: "Ünï ÜNÏ e\u0301 \u0301x İstanbul ΟΔΟΣ ǅ 漢字かな 😀👍🏽 a\u00a0b a\u2028b a\x1cb a\x85b \x00 \ufeff"
    * 3,
    7: "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> it's we'll 'd 1234 3.14 </w> ...!!!",
    8: generate_text(2, 30_000),
    9: "z" * 70_000,
    10: "z" * 120 + "\n" + "again and " * 400,
    11: f"{generate_text(3, 30)}\r\n{generate_text(1, 40)}\n\n{generate_text(1, 40)}\n \n \n😀 Token = 'abc123xyz' {generate_text(4, 9)}",
    12: apply_random_edits(generate_text(2, 30_000), 5, 40),
    13: "the greater of two texts",
    2**63 - 1: f"{generate_text(6, 25)} {generate_text(2, 60)}",
}


def documents(
    spark: SparkSession, rows: Iterable[tuple] | dict, **columns: list
) -> DataFrame:
    """Build a DataFrame from (`doc_id`, `text`) pairs and additional string columns."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    extra_columns = {
        "lang": [None] * len(pairs),
        "source": [None] * len(pairs),
    } | columns
    table |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(table))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `EDGE_CASE_TEXTS` with duplicate rows, duplicate and null IDs, and conflicting columns."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (11, EDGE_CASE_TEXTS[11]),
        (0, None),
        (13, "a lesser text"),
        (13, None),
        (None, generate_text(1, 40)),
    ]
    return documents(
        spark,
        rows,
        **{name: ["x"] * len(rows) for name in (*CONFLICTING_COLUMNS, "a.b")},
    )


def fill_null_texts(texts: dict[int, str | None]) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in texts.items()}


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in rows.to_pylist()]
