"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ru te na so".split(),
    "bb": "sch ung ein ber keit ü zu".split(),
    "cc": "eau que ou è ment lo ai".split(),
    "dd": "при вет ко да ны же".split(),
}


def generate_text(language: str, num_words: int, seed: object) -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of `names`, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )
