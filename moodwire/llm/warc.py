"""Write web pages to WARC archives and read them back with digest verification."""

import io
import math
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    struct,
)

from moodwire.llm.batches import CHUNK_BYTES, CHUNK_ROWS, map_values
from moodwire.llm.key_filter import bloom_might_contain
from moodwire.llm.warc_records import (
    WarcRecord,
    sha256_digest,
    gzip_member,
    read_records,
    serialize_record,
)
from moodwire.session import materialize
from moodwire.sources.filesystem import HadoopPath

# Target size of an archive, the unit of read parallelism. Applied as a record limit per file,
# based on the mean record size.
ARCHIVE_BYTES = 64 << 20

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_OVERHEAD_BYTES = 500

_RECORDS_SCHEMA = (
    "path string, offset long, headers map<string, string>, http_headers map<string, string>,"
    " payload binary, error string"
)
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_TYPES = pa.int64(), _HEADERS_TYPE, _HEADERS_TYPE, pa.binary(), pa.string()


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per `page_id`, `url`, `html` row to a new directory of `.warc.gz` files.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. `extract_page_id` recovers the page id from
    a record id. Only potential revisits are shuffled; other pages are written by their scan tasks.

    NULL html becomes an empty payload, a NULL url becomes `about:blank`, and a row with a NULL id
    is always a response. Duplicate rows are all written and never revisit a row with the same id.
    Pages are never truncated, and other columns are ignored. Empty input produces no records.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), make_valid_utf8("url"), payload)
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "digest", sha2("payload", 256)
    )
    page_digests = pages.select("page_id", "digest", length("payload").alias("n_bytes"))
    page_digests = materialize(page_digests, "page-digests")
    mean_bytes = (
        page_digests.agg(avg("n_bytes")).first()[0] or 0
    ) + _RECORD_OVERHEAD_BYTES
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_records(rows: pa.StructArray) -> pa.Array:
        members = (
            gzip_member(_build_page_record(date, **row)) for row in rows.to_pylist()
        )
        return pa.array(map(_strip_trailing_zero, members), pa.binary())

    revisits = materialize(_find_revisits(page_digests), "revisits")
    is_candidate = bloom_might_contain(col("page_id"), revisits.select("page_id"))
    revisit_candidates = pages.filter(is_candidate).join(
        revisits, ["page_id", "digest"], "left"
    )
    annotated_pages = pages.filter(~is_candidate).unionByName(
        revisit_candidates, allowMissingColumns=True
    )
    encoded_record = map_values(
        struct("page_id", "url", "payload", "original"), encode_records, "binary"
    )
    # The text writer passes raw bytes through on any file system and uses Spark's commit protocol.
    writer = annotated_pages.select(encoded_record.cast("string")).write
    writer = writer.option("maxRecordsPerFile", math.ceil(archive_bytes / mean_bytes))
    writer.text(path, compression="none", lineSep="\0")
    for part in HadoopPath(spark, path).glob("part-*.txt"):
        part.move_over(HadoopPath(spark, f"{part.path.removesuffix('.txt')}.warc.gz"))


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read the records of all `.warc.gz` files at or below `path`. Each file is read by one task.

    The columns are `path`, `offset`, `headers`, `http_headers`, `payload` and `error`. Records with
    invalid compression, framing or digests have `error` set and do not abort the read.

    By default, Spark loads each file in full from any configured store. With `streamed`, tasks
    instead open the files through Arrow's file systems and read one record at a time, which suits
    gigabyte-scale archives.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                if streamed:
                    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
                        quote(uri, safe="/:@")
                    )
                    stream = file_system.open_input_file(file_path)
                else:
                    stream = io.BytesIO(batch["content"][row_index].as_py())
                with stream:
                    yield from _to_record_batches(uri, read_records(stream))

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path)
    return files.select(["path"] if streamed else ["path", "content"]).mapInArrow(
        parse_archives, _RECORDS_SCHEMA
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a `WARC-Record-ID` or `WARC-Refers-To` written by `write_warc`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _find_revisits(page_digests: DataFrame) -> DataFrame:
    """Return each duplicate page's `page_id`, `digest` and the `original` page id it revisits."""
    eligible = page_digests.filter(col("n_bytes") >= MIN_REVISIT_BYTES)
    id_ranges = eligible.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    # Materialize the originals as a plain join input so Spark can split skewed digest partitions.
    originals = materialize(
        id_ranges.filter(col("first") < col("last")), "original-pages"
    )
    duplicates = eligible.join(originals, "digest").filter(
        col("page_id") > col("first")
    )
    return duplicates.select(
        "page_id", "digest", col("first").alias("original")
    ).distinct()


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = sha256_digest(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original is None:
        return serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}:{digest}>",
    }
    return serialize_record(headers | revisit_headers, http_header)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the NUL line separator restores on write.

    This is the most significant byte of the uncompressed size, so it is zero below 16 MB. Larger
    records first get an empty member appended, which readers skip.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _to_record_batches(
    path: str, records: Iterator[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    while True:
        buffer, n_bytes = [], 0
        for record in records:
            buffer.append(record)
            n_bytes += len(record.payload or b"")
            if n_bytes >= CHUNK_BYTES or len(buffer) == CHUNK_ROWS:
                break
        if not buffer:
            return
        columns = map(pa.array, zip(*buffer), _RECORD_TYPES)
        yield pa.record_batch(
            [pa.array([path] * len(buffer)), *columns], ["path", *WarcRecord._fields]
        )
