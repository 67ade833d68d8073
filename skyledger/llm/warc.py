"""A content-addressed archive of WARC records (ISO 28500).

A record consists of a `header` (the raw bytes of its WARC and HTTP headers) and a `payload`. The
archive has two Parquet tables: deduplicated payloads keyed by SHA-256 digest, and headers with the
digest of their payload. Joining them on the digest reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import null_to_empty, utf8_bytes
from skyledger.llm.groups import salted_join_groups, summarize_groups

RECORD_END = "\r\n\r\n"

_HEADERS_SCHEMA = "header binary, digest binary"
_PAYLOADS_SCHEMA = "digest binary, payload binary, members long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's `conv` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32, the conventional format in WARC headers."""
    sha1_hex = F.sha1(payload)
    parts = (
        F.lpad(F.conv(F.substring(sha1_hex, i, 10), 16, 32), 8, "0")
        for i in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a WARC header field, or null if it is missing. HTTP headers are not searched."""
    warc_header = F.substring_index(F.concat(header).cast("string"), RECORD_END, 1)
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(warc_header, pattern, 1), F.lit(""))


def extract_page_id(field: str) -> Column:
    """Extract the page id from a field such as WARC-Refers-To in `build_page_records` output."""
    return F.regexp_extract(header_field(field), r"^<urn:page:(-?\d+)>$", 1).try_cast(
        "long"
    )


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one WARC record (header, payload) per row of `pages` (page_id, url, html).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    becomes a response record and the rest become revisit records that refer to it. A revisit row
    keeps the full payload, which is archived under the same digest but omitted on serialization.

    Null html becomes an empty payload, and a null url becomes "about:blank". Whitespace and control
    characters in a url are replaced with "%20" so they cannot corrupt the header. Duplicate rows
    produce duplicate records. A page with a null id is always a response. Other columns are
    ignored.
    """
    digest = _sha256(utf8_bytes("html")).alias("digest")
    df = pages.select("page_id", "url", utf8_bytes("html").alias("payload"), digest)
    duplicates = summarize_groups(
        df, "digest", F.max("page_id").alias("original"), min_members=2
    )
    df = salted_join_groups(df, duplicates, "digest", "page_id", how="left")

    payload_size = F.octet_length("payload").cast("long")
    is_revisit = (F.col("page_id") != F.col("original")) & (
        payload_size >= min_revisit_bytes
    )
    url = F.regexp_replace(
        F.nullif(null_to_empty("url"), F.lit("")), r"[\x00-\x20\x7F]", "%20"
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32("payload")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(payload_size),
        },
    )
    return df.select(
        F.concat(warc_header, http_header).cast("binary").alias("header"), "payload"
    )


def record_bytes() -> Column:
    """Serialize a (header, payload) row as a WARC record, without the trailing blank lines.

    The record is truncated to its Content-Length, so a revisit record includes no payload.
    """
    warc_header_size = F.octet_length(
        F.substring_index(F.col("header").cast("string"), RECORD_END, 1)
    )
    record_size = (
        warc_header_size + len(RECORD_END) + header_field("Content-Length").cast("int")
    )
    return F.concat("header", "payload").substr(F.lit(1), record_size)


@dataclass(frozen=True)
class Archive:
    """The headers and payloads tables, stored under `path` on any Spark-supported file system."""

    spark: SparkSession
    path: str

    @property
    def headers(self) -> DataFrame:
        """Each record's raw `header` and the `digest` of its payload."""
        return self.spark.read.schema(_HEADERS_SCHEMA).parquet(f"{self.path}/headers")

    @property
    def payloads(self) -> DataFrame:
        """Each distinct `payload` with its `digest` and the number of records that reference it."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{self.path}/payloads")

    def write(self, records: DataFrame) -> None:
        """Write `records` (header, payload) to a new archive; never overwrite an existing one.

        Payloads are deduplicated by byte equality, with partial aggregation in each task, and the
        write fails on a digest collision. Null payloads are stored as empty. Headers are written
        last, so a readable archive is always complete.
        """
        payload = F.coalesce("payload", F.lit(b"")).alias("payload")
        df = records.select("header", payload).withColumn("digest", _sha256("payload"))
        distinct_payloads = df.groupBy("digest", "payload").agg(
            F.count("*").alias("members")
        )
        distinct_payloads.write.parquet(f"{self.path}/payloads")
        if (
            not self.payloads.groupBy("digest")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(
                f"different payloads share a SHA-256 digest in {self.path}"
            )
        df.select("header", "digest").write.parquet(f"{self.path}/headers")

    def read(self) -> DataFrame:
        """Read the archived records (header, payload), in no particular order.

        Each payload is verified against its digest once; a corrupt or missing one fails the read.
        """
        valid_payloads = self.payloads.filter(_sha256("payload") == F.col("digest"))
        df = salted_join_groups(
            self.headers, valid_payloads, "digest", "header", how="left"
        )
        error_msg = F.concat(
            F.lit("payload missing or damaged: "), F.lower(F.hex("digest"))
        )
        return df.select(
            "header", F.coalesce("payload", F.raise_error(error_msg)).alias("payload")
        )


def _sha256(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _record_id(id_col: str) -> Column:
    return F.concat(
        F.lit("<urn:page:"), null_to_empty(F.col(id_col).cast("string")), F.lit(">")
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(RECORD_END))
