"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "id edition node content copies first path seed at words key size shard position group record "
    "lane task block score lang_pred ids n_tokens vector norm stripe component count row passages"
).split()

# Text fragments whose boundaries often trigger tokenization bugs.
EDGE_CASE_FRAGMENTS = [
    *"'strevldma1!é中🥹▁ﬁ㍿¨ \n\t\x00\x1c\x85\xa0​　﻿",
    *("ll", "  ", "The", "22", "é", "ｶﾞ", "===", "<|endoftext|>", "<|", "<s>"),
]


def make_edge_case_texts(count: int) -> list[str | None]:
    """Return null, empty, blank, duplicate and very long texts, plus random edge-case strings."""
    rng = random.Random(count)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]
    long_texts = ["ab" * 3000, " " * 700, "long, long text. " * 140_000]
    return [None, "", " ", "same", "same", *long_texts, *texts]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=9)) for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if n in positions else word
        for n, word in enumerate(words)
    ]


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).withColumns(extra_columns)
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from texts or word lists, with sequential ids starting at 0."""
    return table(
        spark, enumerate(" ".join(t) if isinstance(t, list) else t for t in texts)
    )
