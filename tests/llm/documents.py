"""Synthetic documents for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "spans",
    "version",
    "first",
    "copy",
    "ids",
    "label",
    "score",
    "fingerprint",
    "start",
)
_SYLLABLES = "ka lo mi tu re sa no vi é ün zo pe dra".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


#: Nulls, empty and very long texts, duplicate rows, duplicate IDs and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉCOLE Straße\xa0  日本語 😀 \x00 \x1c tab\there"),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 90)),
    (None, generate_text(908, 50)),
    (None, None),
    (-7, generate_text(909, 30)),
    (910, generate_text(910, 70_000)),
    (911, "a" * 20_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus the conflicting columns."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def with_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the conflicting column values to each row to match :func:`create_documents_df`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def generate_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate short texts that combine token boundary edge cases."""
    fragments = [*"  \n\n\t\r.,'\"<_1\xa0\x85\x1c\x7f 　é©日😀▁ﬁＡ́�\x00", "   "]
    fragments += [
        "the",
        "ing",
        "Hello",
        "'s",
        "'ll",
        "ü",
        "2024",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=n % 25)) for n in range(count)]
