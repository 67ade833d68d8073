"""Exact substring deduplication of a corpus using suffix arrays.

A single corpus-wide suffix array would shuffle many bytes for each byte of text. Instead, windows
are bucketed by a content-defined anchor (see `windows`), so that identical windows always share a
bucket. Anchors that occur once are filtered out by hash alone, and each remaining bucket gets its
own suffix arrays (see `suffix_sort`), which identify duplicates from the actual bytes.

An oversized bucket is sorted in slices. A segment that is distinct within one slice may still occur
in another, so it is reprocessed with a longer anchor, until every bucket fits in a single slice.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import Batches, chunk_text_batches, rebatch_by_group
from skyledger.llm.frames import staged, utf8_bytes
from skyledger.llm.groups import salted_join_groups, summarize_groups
from skyledger.llm.windows import Segmenter, find_repeated_windows
from skyledger.runtime import materialize

# The text checksum is part of the join key, so rows with null or duplicate IDs can still be matched.
_DOC_KEY_TYPE = "struct<doc_id: long, checksum: long>"


def remove_repeats(
    docs: DataFrame, length: int = 400, slice_size: int = 1024
) -> DataFrame:
    """Remove every repeated substring of `length` UTF-8 bytes from `docs` (doc_id, text).

    All occurrences are removed, including overlapping ones and those within the same text; matches
    never cross document boundaries. For each row, returns doc_id, n_bytes, `spans` (the sorted,
    maximal removed ranges as start and exclusive end) and `kept`, the remaining bytes, which may be
    cut mid-character.

    Null text is treated as empty, duplicate rows count as repeats of each other, other columns are
    ignored, and empty input produces empty output.
    """
    if length < 1 or slice_size < 2:
        raise ValueError(
            "the length must be positive, and a slice must hold at least two segments"
        )
    doc_key = F.struct("doc_id", F.crc32(utf8_bytes("text"))).cast(_DOC_KEY_TYPE)
    texts = docs.select(doc_key.alias("doc"), utf8_bytes("text").alias("text"))
    with_spans = texts.join(
        _find_repeated_spans(texts, length, slice_size), "doc", "left"
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    with_spans = with_spans.select("doc.doc_id", n_bytes, spans, "text")
    return with_spans.mapInArrow(
        _remove_spans, with_spans.withColumnRenamed("text", "kept").schema
    )


@staged
def _find_repeated_spans(texts: DataFrame, length: int, slice_size: int) -> DataFrame:
    fragments = texts.withColumn("origin", F.lit(0).cast("long"))
    span_dfs = []
    for anchor_length in chain(
        [-(-length // 4), length - length // 20], repeat(length)
    ):
        segments = materialize(_build_segments(fragments, length, anchor_length))
        candidates = _find_candidate_segments(fragments, segments, slice_size)
        compared = materialize(_compare_segments(candidates, length))
        for df, end_col in ((segments, "echo"), (compared, "end")):
            repeated = df.filter(F.col(end_col) > 0)
            span_dfs.append(
                repeated.selectExpr("doc", "origin + start", f"origin + {end_col}")
            )
        fragments = compared.filter("text IS NOT NULL").select("doc", "origin", "text")
        if fragments.isEmpty():
            return _merge_spans(
                reduce(DataFrame.union, span_dfs).toDF("doc", "start", "end")
            )


def _build_segments(fragments: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split `fragments` (doc, origin, text) into segments, returning metadata without the text."""

    def segment_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(length, anchor_length)
        for batch in chunk_text_batches(batches):
            for columns in segmenter.segments(batch["text"]):
                keys = batch.select(["doc", "origin"]).take(columns.pop("row"))
                yield pa.record_batch(
                    {"doc": keys["doc"], "origin": keys["origin"], **columns}
                )

    fields = "origin long, start long, end long, anchor long, bucket long, echo long"
    return fragments.mapInArrow(segment_batches, f"doc {_DOC_KEY_TYPE}, {fields}")


def _find_candidate_segments(
    fragments: DataFrame, segments: DataFrame, slice_size: int
) -> DataFrame:
    """Return segments that share a bucket, with their bytes and `slice` (-1 for unsplit buckets)."""

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            row_indices = np.repeat(
                np.arange(len(batch)), batch["cuts"].value_lengths()
            )
            texts, ranges = batch["text"].to_pylist(), batch["cuts"].flatten()
            spans = np.column_stack(
                [row_indices, ranges.field("start"), ranges.field("end")]
            ).tolist()
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "origin": np.add(
                        batch["origin"].take(row_indices), ranges.field("start")
                    ),
                    **{
                        name: ranges.field(name)
                        for name in ("anchor", "bucket", "slice")
                    },
                    "text": [texts[row][start:end] for row, start, end in spans],
                }
            )

    segment_key = ("doc", "origin", "start")
    buckets = summarize_groups(segments, "bucket", min_members=2)
    n_slices = F.ceil(F.col("members") / slice_size)
    slice_id = (
        F.when(n_slices > 1, F.pmod(F.xxhash64(*segment_key), n_slices))
        .otherwise(-1)
        .alias("slice")
    )
    ranges = F.collect_set(
        F.struct("start", "end", "anchor", "bucket", slice_id)
    ).alias("cuts")
    candidates = salted_join_groups(
        segments.drop("echo"), buckets, "bucket", *segment_key
    )
    candidates = materialize(candidates.groupBy("doc", "origin").agg(ranges))
    fields = "origin long, anchor long, bucket long, slice long, text binary"
    return fragments.join(candidates, ["doc", "origin"]).mapInArrow(
        extract_segments, f"doc {_DOC_KEY_TYPE}, {fields}"
    )


def _compare_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return each segment's repeated span, and its `text` if it needs a cross-slice comparison."""

    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in rebatch_by_group(
            chunk_text_batches(batches, 2 * 2**20), "bucket", "slice"
        ):
            start, end = find_repeated_windows(
                batch["text"], np.asarray(batch["anchor"]), group_ids, length
            )
            text_codes = np.asarray(batch["text"].dictionary_encode().indices)
            _, distinct_rows = np.unique(
                group_ids << 32 | text_codes, return_index=True
            )
            is_resolved = np.ones(len(batch), bool)
            is_resolved[distinct_rows] = np.asarray(batch["slice"])[distinct_rows] < 0
            text = batch["text"].take(pa.array(np.arange(len(batch)), mask=is_resolved))
            columns = [batch["doc"], batch["origin"], start, end, text]
            yield pa.record_batch(columns, ["doc", "origin", "start", "end", "text"])

    partitioned = segments.repartition("bucket", "slice").sortWithinPartitions(
        "bucket", "slice"
    )
    return partitioned.mapInArrow(
        compare_batches,
        f"doc {_DOC_KEY_TYPE}, origin long, start long, end long, text binary",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted `spans` array."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "doc", "run"
    )
    runs = runs.agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
    return runs.groupBy("doc").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        cleaned_texts = []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            offsets = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in batched(offsets, 2))
            )
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(cleaned_texts, pa.binary())
        )
