"""Read and write web pages as WARC archives. Each task streams whole files, one record at a time.

Tasks open files through Arrow, so the folder must be on a file system accessible to both Spark and
Arrow: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plantflow.jvm import absolute_path, create_folder, create_marker, path_exists
from plantflow.llm.batches import ship_library_to_workers, iter_slices
from plantflow.llm.columns import text_or_empty
from plantflow.llm.warc_records import (
    WarcRecord,
    compress_record,
    digest,
    build_header_block,
    read_records,
)
from plantflow.operators.joins import (
    semi_join_parent,
    lookup_join,
    get_shuffle_partitions,
)
from plantflow.storage.scratch import materialize

# The WARC 1.1 revisit profile for a payload that is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 2000
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new `folder`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the largest `page_id` become response records and the
    rest become revisit records. A row with a null id is always a response, and a null URL is written as
    `about:blank`. Pages are never truncated, duplicate rows each get a record, other columns are ignored,
    and empty input produces no archives. Files are renamed into place once complete, so task retries do
    not duplicate records.
    """
    spark = pages.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    create_folder(spark, folder)
    location = absolute_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        task = TaskContext.get()
        fs, path = _resolve_arrow_path(location)
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for chunk in chain([first_chunk], chunks):
                archive.write(
                    b"".join(
                        _build_page_record(date, **page) for page in chunk.to_pylist()
                    )
                )
        fs.move(temp_path, f"{path}/part-{task.partitionId():05}.warc.gz")
        yield pa.record_batch({"part": [task.partitionId()]})

    ship_library_to_workers(spark)
    written_partitions = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "part long"
    )
    written_partitions.write.format("noop").mode("append").save()
    create_marker(spark, f"{folder}/_SUCCESS")


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `*.warc.gz` files under `path` into one row per record, verifying lengths and digests.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, where `payload`
    is null and `refers_to` is the id of the original page. Third-party archives have no page ids.
    A corrupt record fails the job if `strict`; otherwise it is returned with the error in `problem`.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, file_path = _resolve_arrow_path(archive)
            with fs.open_input_file(file_path) as file:
                for record in read_records(file):
                    if strict and record.problem:
                        raise ValueError(
                            f"{archive} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    ship_library_to_workers(spark)
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return (
        listing.select("path")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the `payload` of each revisit record from `read_archives` using the record it references.

    The payload stays null if that record is missing or corrupt. No rows are dropped or duplicated. `records`
    is scanned several times, so materialize it first. Only referenced payloads are copied.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    valid_payloads = non_revisits.where(F.isnull("problem")).selectExpr(
        "record_id AS refers_to_record", "payload"
    )
    originals = semi_join_parent(
        valid_payloads, revisits, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    return non_revisits.unionByName(
        lookup_join(revisits, originals, ["refers_to_record"], "left")
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column pointing each page with a duplicated payload to the page that stores it in full."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", _payload_dedup_key(F.col("payload")))
    page_metadata = materialize(
        hashed_pages.withColumn("size", F.length("payload")).drop("payload")
    )
    eligible = page_metadata.where(
        F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes)
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicates = (
        eligible.groupBy("content")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(
        hashed_pages,
        materialize(duplicates.drop("copies")),
        ["content"],
        "left",
        page_metadata,
    ).drop("content")


def _payload_dedup_key(payload: Column) -> Column:
    """Hash the payload with SHA-256, since SHA-1 is vulnerable to collision attacks."""
    return F.unhex(F.sha2(payload, 256))


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    payload_digest = digest(payload)
    http_header_block = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or page_id in (None, original["page_id"]):
        return compress_record(headers, http_header_block + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return compress_record(headers | revisit_headers, http_header_block)


def _record_id(page_id: int | None, url: str | None, payload_digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {payload_digest}').urn}>"
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _record_to_row(archive: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    payload = record.payload
    payload_digest = get_header("warc-payload-digest") or (
        None if payload is None else digest(payload)
    )
    return {
        "page_id": _parse_int64(get_header("warc-page-id")),
        "url": get_header("warc-target-uri"),
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "captured_at": get_header("warc-date"),
        "refers_to": _parse_int64(get_header("warc-refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": payload,
        "payload_bytes": (
            _parse_int64(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": payload_digest,
        "archive": archive,
        "offset": record.offset,
        "problem": record.problem,
    }


def _parse_int64(text: str | None) -> int | None:
    is_number = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
