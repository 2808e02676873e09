"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": "th er on an re he in ed nd ha st ou ing wh".split(),
    "south": "ra do co ta mi ña ción ue as ez ja bo ll ó".split(),
    "east": "ко ра ни ст ва то ли на ск ов де ми ть ый".split(),
}

# Names of the operators' output and intermediate columns, plus some edge cases.
CONFLICTING_COLUMN_NAMES = """
    row row_key score predicted kept group count size offset stream block node bucket runs cut new
    label wins lang_pred secrets replaced removed_words _word _bits _suspect_0 _lookup_key_0 a.b
""".split()


def words(random: Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "north") -> str:
    return " ".join(words(random, count, language))


def junk(random: Random, count: int) -> str:
    return " ".join(
        f"{word.upper()}{random.choice(['!!!', '###'])}"
        for word in words(random, count)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text, lang, source) DataFrame with 3 partitions; omitted fields are null."""
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_other_columns(df: DataFrame, *overwritten_columns: str) -> bool:
    other_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in overwritten_columns
    ]
    row = df.first()
    return len(set(df.columns)) == len(df.columns) and all(
        row[c] == "own" for c in other_columns
    )
