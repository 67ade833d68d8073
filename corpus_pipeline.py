"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are materialized as Parquet, so losing an executor recomputes at most part of one stage. All stages
except the last preserve the schema of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import language, minhash, mixing, packing, secrets
from skyledger.llm.frames import pack_row, read_table, unpack_row
from skyledger.llm.queries import (
    END_OF_DOCUMENT,
    MAX_REPETITIONS,
    MIX_BUDGET,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    TOKENIZER,
)
from skyledger.llm.tokens import tokenizer_path
from skyledger.runtime import materialize, create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and drop documents with no confident match."""
    return language.keep_known_languages(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, 80% similarity)."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, threshold=0.8)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, leaving the rest of each document unchanged."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    packed_df = pack_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=mixing.word_count()
    )
    mixed_df = mixing.mix_sources(
        packed_df, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPETITIONS, F.col("size")
    )
    return unpack_row(mixed_df)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy and assign its chunks to positions in 2,048-token sequences."""
    return packing.pack_documents(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, releasing each output once the next one is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.release()
        previous_folder = folder
    return docs
