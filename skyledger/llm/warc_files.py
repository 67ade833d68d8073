"""Read and write WARC files as the (header, payload) rows that the archive stores."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.arrays import Batches
from skyledger.llm.warc import RECORD_END, record_bytes

_BYTES_PER_BATCH = 16 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINES = RECORD_END.encode()
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write `records` (header, payload) to a new directory of gzipped WARC files.

    Spark's text writer passes bytes through unchanged, and commits each file only once.
    """
    serialized = records.select(record_bytes().cast("string"))
    writer = serialized.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records (header, payload) from all plain or gzipped WARC files at `path`.

    A task loads one raw file into memory, so it must be under 2 GB on disk, and decompresses it
    record by record. A truncated or malformed file fails the read.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for header, payload in _parse_records(content.as_py()):
            records.append({"header": header, "payload": payload})
            batch_bytes += len(header) + len(payload)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while not header.endswith(_BLANK_LINES) and (line := stream.readline()):
            header += line
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINES)) != _BLANK_LINES:
            raise ValueError(f"WARC record is cut off: {header[:200]!r}")
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, separator, block = block.partition(_BLANK_LINES)
            header += http_header + separator
        yield header, block
