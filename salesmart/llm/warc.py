"""Write, read and deduplicate web archives in the WARC 1.1 format (ISO 28500).

A DataFrame of records has these columns:

- `record_type`, `record_id`, `target_uri`, `date` and `page_id`, from the record's header;
- `payload_digest`, the SHA-1 of the full payload in lower-case hexadecimal;
- `refers_to`, the `record_id`, `target_uri` and `date` of the original response (revisits only);
- `http_headers` and `payload`, the two parts of the record's block. A revisit has no payload.
"""

from __future__ import annotations

import base64
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import map_in_slices, text_or_empty
from salesmart.operators.frames import materialize
from salesmart.operators.joins import balanced_lookup
from salesmart.session import map_concurrently
from salesmart.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SLICE_BYTES = 4 * 1024 * 1024
# A gzip member ends with its uncompressed size, whose last byte is zero up to this limit.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_PARSED_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def build_response_records(
    pages: DataFrame, date: str | Column = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`, ignoring other columns.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Record ids
    are derived from the page's values, so duplicate rows produce identical records.
    """
    payload = text_or_empty("html").cast("binary")
    url = F.nullif(text_or_empty("url"), F.lit(""))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    records = pages.select(
        F.lit("response").alias("record_type"),
        F.coalesce(url, F.lit("about:blank")).alias("target_uri"),
        F.lit(date).alias("date"),
        F.col("page_id").cast("long"),
        F.sha1(payload).alias("payload_digest"),
        F.when(F.lit(False), _make_reference("", "", "")).alias("refers_to"),
        F.format_string(_HTTP_HEADERS, F.length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    record_id = _make_record_id("page_id", "target_uri", "date", "payload_digest")
    return records.withColumn("record_id", record_id)


def deduplicate(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` into revisit records.

    The response with the largest `page_id` (nulls rank lowest), then the largest `record_id`, is
    kept as the original; its exact duplicates remain responses. New revisits get a new id, and
    existing ones are updated to refer to the new original. Only headers are shuffled to find the
    originals.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    header = F.struct(
        "page_id", F.struct("record_id", "target_uri", "date").alias("reference")
    )
    eligible_header = F.when(is_eligible, header).alias("own")
    headers = materialize(records.select("payload_digest", eligible_header))
    originals = materialize(
        headers.groupBy("payload_digest")
        .agg(
            F.max("own")["reference"].alias("original"),
            F.count("own").alias("n_responses"),
        )
        .where("n_responses > 1")
        .drop("n_responses")
    )
    records = records.drop("original")
    joined = balanced_lookup(
        records, originals, "payload_digest", probe=headers, spread_by=["record_id"]
    )
    is_duplicate = is_eligible & (F.col("record_id") != F.col("original.record_id"))
    is_revisit = is_duplicate | (F.col("record_type") == "revisit")
    return joined.withColumns(
        {
            "record_type": F.when(is_duplicate, "revisit").otherwise(
                F.col("record_type")
            ),
            "record_id": F.when(is_duplicate, _make_record_id("record_id")).otherwise(
                F.col("record_id")
            ),
            "refers_to": F.coalesce(F.when(is_revisit, F.col("original")), "refers_to"),
            "payload": F.when(is_duplicate, F.lit(b"")).otherwise(F.col("payload")),
        }
    ).drop("original")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given `columns` of each revisit's original response.

    Revisits are joined on payload digest. If several responses match, the one with the largest
    `page_id` is used. `original` is null for other record types and for unmatched revisits.
    `records` is scanned several times.
    """
    records = records.drop("original", "revisited")
    join_key = F.when(F.col("record_type") == "revisit", F.col("payload_digest"))
    originals = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("payload_digest").alias("revisited"))
        .agg(
            F.max_by(F.struct(*columns), F.struct("page_id", "record_id")).alias(
                "original"
            )
        )
    )
    keyed_records = records.withColumn("revisited", join_key)
    resolved = balanced_lookup(
        keyed_records, originals, "revisited", spread_by=["record_id"]
    )
    return resolved.drop("revisited")


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 3
) -> None:
    """Write one `.warc.gz` file per partition to a new directory, compressing records separately.

    Content lengths and block digests are recomputed. Output goes through Spark's own writer, so
    any file system that Spark supports works, and task retries leave no duplicate files.
    """

    def compress_record(record: bytes) -> bytes:
        chunks = (
            record[i : i + _MAX_MEMBER_BYTES]
            for i in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        return b"".join(
            gzip.compress(chunk, compression_level, mtime=0) for chunk in chunks
        )

    def compress_batch(batch: pa.Array) -> pa.Array:
        # Strip the trailing zero byte, which the text writer adds back as the line separator.
        return pa.array(
            [compress_record(record)[:-1] for record in batch.to_pylist()], pa.binary()
        )

    compressed = map_in_slices(
        compress_batch, _serialise_record(), "binary", _SLICE_BYTES
    )
    records.select(compressed.cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    spark = records.sparkSession
    map_concurrently(
        spark,
        lambda path: files.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz"),
        files.glob_paths(spark, output_dir, "part-*.txt"),
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from the `.warc` and `.warc.gz` files in a directory.

    Each task loads one compressed file at a time and streams its records. Response digests are
    recomputed from the payload. A corrupt file raises an error that includes its path.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _iter_record_batches(content.as_buffer())
                except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{path} is not a whole archive: {error!r}"
                    ) from error

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(f"warc-{name}"))

    archives = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    parsed = archives.select("path", "content").mapInArrow(
        parse_archives,
        "fields map<string, string>, http_headers binary, payload binary",
    )
    is_revisit = get_field("type") == "revisit"
    original = _make_reference(
        *map(get_field, ["refers-to", "refers-to-target-uri", "refers-to-date"])
    )
    digest = F.when(is_revisit, get_field("payload-digest")).otherwise(
        F.sha1("payload")
    )
    return parsed.select(
        get_field("type").alias("record_type"),
        get_field("target-uri").alias("target_uri"),
        get_field("date").alias("date"),
        get_field("page-id").try_cast("long").alias("page_id"),
        digest.alias("payload_digest"),
        F.when(is_revisit, original).alias("refers_to"),
        "http_headers",
        "payload",
        get_field("record-id").alias("record_id"),
    )


def _make_reference(
    record_id: Column | str, target_uri: Column | str, date: Column | str
) -> Column:
    fields = {"record_id": record_id, "target_uri": target_uri, "date": date}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _make_record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialise_record() -> Column:
    block = F.concat("http_headers", "payload")
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(F.col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to.record_id"),
        "WARC-Refers-To-Target-URI": F.col("refers_to.target_uri"),
        "WARC-Refers-To-Date": F.col("refers_to.date"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.sha1(block)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def _iter_record_batches(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.open(stream)
    rows, batch_bytes = [], 0
    for fields, block in _parse_records(stream):
        if fields["warc-type"] in ("response", "revisit"):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, sep, payload = (
                block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
            )
            fields["warc-payload-digest"] = _digest_to_hex(
                fields.get("warc-payload-digest", "")
            )
            rows.append(
                {"fields": fields, "http_headers": headers + sep, "payload": payload}
            )
            batch_bytes += len(block) + 1000
        if batch_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise EOFError("the last record is cut off")
        yield fields, block


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Normalise a labelled digest to lower-case hex. Most crawlers encode SHA-1 in base32."""
    value = labelled_digest.partition(":")[2]
    if labelled_digest.lower().startswith("sha1:") and len(value) == 32:
        return base64.b32decode(value, casefold=True).hex()
    return value.lower() or None
