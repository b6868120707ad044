"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.tables import make_df

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """text_hash digest run place copies best kept score terms predicted lang_pred distance
fingerprint size node owner shingles cuts start end high low again item_ids key samples one_stays
n_tokens n_chars parts index trainable""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "İ ẞ 茶\U0001f375 ▁ \x00\xa0<s>", "é" * 5000]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of CLASHING_COLUMNS as a map column, which Spark can neither compare nor hash."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CLASHING_COLUMNS}
    )


def make_documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the clashing columns."""
    df = make_df(spark, list(rows), "doc_id bigint, text string")
    return with_clashing_columns(df.repartition(partitions))


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words of two to six characters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of random words."""
    return " ".join(words(rng, num_words)) + "."
