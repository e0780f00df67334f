"""Read and write web pages as dictionary-compressed WARC archives.

Records are compressed individually to allow random access. A dictionary trained on the records
recovers most of the lost compression ratio. Tasks stream their own files through ``pyarrow.fs``, so
the directory can be a shared path or any URI that it supports.
"""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.functions import col
from billfold.llm import warc_format
from billfold.llm.batches import CHUNK_BYTES, chunks
from billfold.operators.joins import join_lookup
from billfold.operators.sizing import get_shuffle_partitions
from billfold.storage.in_tasks import resolve_location, open_file
from billfold.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PLACEHOLDER_URL = "about:blank"


@dataclass(frozen=True)
class ArchiveSettings:
    """Configuration for writing archives.

    The dictionary is at most ``dictionary_bytes`` and is trained on a bounded sample: the first
    ``sample_bytes`` of each of about ``sample_records`` records. A task rolls over to a new file at
    ``archive_bytes``. Payloads under ``min_revisit_bytes`` are not deduplicated, because storing
    them again is cheaper than referencing the original.
    """

    level: int = 6
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2000
    sample_bytes: int = 2**14
    archive_bytes: int = 2**30
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to new files in ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads,
    the one with the lowest id is a ``response`` and the others are ``revisit`` records referencing
    it. Null ids sort last and ties are broken by URL; exact duplicates of the response's row are
    also responses. A null URL is written as ``about:blank``, and spaces and control characters are
    percent-encoded. The dictionary is omitted if there are too few records to train it, and empty
    input produces no files.

    Returns the index: each record's ``page_id``, ``record_type``, ``archive``, ``offset`` and
    ``length``. Files are moved to their final path only once complete, and a retried task
    overwrites its own output.
    """
    records = _plan_records(pages, settings.min_revisit_bytes)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        stem=f"{output_dir.rstrip('/')}/pages-{uuid.uuid4().hex[:12]}",
        date=date,
        dictionary=_train_dictionary(records, pages.count(), date, settings),
        settings=settings,
    )
    return materialize(
        records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)), "index"
    )


def read_archives(index: DataFrame) -> DataFrame:
    """Read the response and revisit records from every file listed in the ``archive`` column.

    Each row has ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (a revisit's
    original page), and the full payload's ``payload_bytes`` and ``payload_digest`` (SHA-256). Only
    responses include the ``payload``. The read fails if a payload differs from its declared digest.
    """
    files = (
        index.select("archive")
        .distinct()
        .repartition(get_shuffle_partitions(index.sparkSession))
    )
    return files.mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add payload size and digest, replacing duplicate payloads with an ``original`` reference."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(
        col("page_id").isNull().alias("unnumbered"),
        col("page_id").cast("bigint").alias("page_id"),
        F.coalesce("url", F.lit(_PLACEHOLDER_URL)).alias("url"),
    )
    records = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = F.nullif("original", "page")
    return join_lookup(records, originals.drop("copies"), ["digest"]).withColumns(
        {"original": original, "payload": F.when(original.isNull(), col("payload"))}
    )


def _train_dictionary(
    records: DataFrame, record_count: int, date: str, settings: ArchiveSettings
) -> bytes:
    num_buckets = max(record_count // settings.sample_records, 1)
    sample = (
        records.where(F.pmod(F.xxhash64("page"), F.lit(num_buckets)) == 0)
        .withColumn("payload", F.substring("payload", 1, settings.sample_bytes))
        .limit(2 * settings.sample_records)
    )
    rendered = sorted(_render_record(row, date) for row in sample.toArrow().to_pylist())
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, rendered, k=1024, d=8, level=settings.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _render_record(row: dict, date: str) -> bytes:
    """Serialize a row from ``_plan_records`` as a WARC record."""

    def build_record_id(page: dict) -> str:
        name = f"{page['page_id']} {page['url']} {date} {row['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_uri(page: dict) -> str:
        return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])

    page, original = row["page"], row["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = warc_format.build_http_header(row["size"]) + (row["payload"] or b"")
    return warc_format.serialize_record(fields, block)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    stem: str,
    date: str,
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    compress = warc_format.create_compressor(dictionary, settings.level).compress
    rows = (row for chunk in chunks(batches, "payload") for row in chunk.to_pylist())

    def write_archive(archive: str, first_row: dict) -> Iterator[dict]:
        filesystem, path = resolve_location(archive)
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{name}.{task.taskAttemptId()}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as out:
            offset = out.write(warc_format.build_dictionary_frame(dictionary))
            for row in itertools.chain([first_row], rows):
                length = out.write(compress(_render_record(row, date)))
                record_type = REVISIT if row["original"] else RESPONSE
                entry = (row["page"]["page_id"], record_type, archive, offset, length)
                yield dict(zip(_INDEX_SCHEMA.names, entry))
                offset += length
                if offset >= settings.archive_bytes:
                    break
        filesystem.move(temp_path, path)

    for file_index, first_row in enumerate(rows):
        archive = f"{stem}-{task.partitionId():06d}-{file_index:04d}.warc.zst"
        yield from _to_record_batches(
            write_archive(archive, first_row), _INDEX_SCHEMA, "length"
        )


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            with open_file(archive) as stream:
                rows = (
                    _record_to_row(fields, block)
                    for fields, block in warc_format.read_records(stream)
                    if fields.get("warc-type") in (RESPONSE, REVISIT)
                )
                yield from _to_record_batches(rows, _RECORD_SCHEMA, "payload_bytes")


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    """Parse a record containing an HTTP response, or only its headers, into a row."""

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    message = io.BytesIO(block)
    size = parse_int(warc_format.read_fields(message).get("content-length"))
    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
    )
    payload = None
    digest = declared_digest and declared_digest[1]
    if fields["warc-type"] == RESPONSE:
        payload = message.read()
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} is not the stated one"
            )
    return {
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, size_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``CHUNK_BYTES``, estimating row size from ``size_col``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += (row[size_col] or 0) + len(schema)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
