"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÉTÉ été",
    "日本語のテキスト 🙂",
    "a\x00b",
    "a\x0bb\x0cc\xa0d",
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "carried",
        "members",
        "rank",
        "count",
        "key",
        "digest",
        "node",
        "component",
        "kept",
        "hash",
    ),
    *(
        "group",
        "weight",
        "place",
        "score",
        "spans",
        "doc",
        "vector",
        "_slice",
        "_lane",
        "a.b",
    ),
)


def make_random_text(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if f"{name} " not in schema
    )
    return (
        create_small_dataframe(spark, list(rows), schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def make_text_dataframe(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    records = df.toArrow().to_pylist()
    records_by_id = {record[id_column]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id
