"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block copies count digest key kind node rank row score size spans target weight".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go ku la mé no pu ri sa tö vu we",
) -> str:
    """Generate ``num_words`` random words, each 2 to 15 bytes long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def create_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns every operator must tolerate."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    return with_conflicting_columns(df.coalesce(partitions))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, "no break wide \x1cfile\x85next \x00 😀 ﻿汉字"),
    (905, "x" * 70_000),
    (906, generate_text(906, 30_000)),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(908, 70)),
    (None, generate_text(907, 60)),
    (None, None),
    (-(2**63), generate_text(909, 55)),
    (2**63 - 1, generate_text(909, 55)),
]
