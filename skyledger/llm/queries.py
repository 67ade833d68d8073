"""Queries that apply each corpus operator to a full table, called as `query(spark, data_dir)`.

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). The queries return sizes and
digests instead of the operators' large outputs, so that runs can be audited and compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language,
    minhash,
    mixing,
    neighbours,
    packing,
    repeats,
    secrets,
    sharding,
    tokens,
    warc,
)
from skyledger.llm.frames import read_table, utf8_bytes
from skyledger.runtime import materialize, create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPETITIONS = 2
SHARDS = 24
NEIGHBOURS = 20
QUERY_EVERY = 20
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
REPEAT_BYTES = 400


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, including repeats, in a mix of 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    # A surrogate row ID keeps duplicate input rows separate when their copies are counted.
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(row_id, "doc_id", "source", mixing.word_count().alias("size"))
    )
    mix = mixing.mix_sources(
        doc_sizes,
        SOURCE_WEIGHTS,
        MIX_BUDGET,
        MAX_REPETITIONS,
        size=F.col("size"),
        keep_unused=True,
    )
    per_document = mix.groupBy("row", "doc_id", "size", "source_size", "target")
    return per_document.agg((F.col("size") * F.count("copy")).alias("taken")).drop(
        "row"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record, then read the records back and return their metadata."""
    archive = warc.Archive(spark, create_scratch_folder(spark).path)
    archive.write(warc.build_page_records(read_table(spark, data_dir, "pages")))
    return archive.read().select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and the spans of all its findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    kinds = secrets.PATTERN_KINDS
    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_stats), SHARDS, F.col("group"), F.col("size")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of every 20th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences and its token IDs' CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokens.tokenizer_path(TOKENIZER)
    pieces = tokens.token_pieces(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with word bigram similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=2, threshold=0.8)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a digest of the rest."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
