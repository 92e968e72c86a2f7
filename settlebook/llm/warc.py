"""Write web pages to dictionary-compressed WARC files and read them back.

Tasks read and write the files directly through Arrow file systems. Files are content-addressed and
are committed only once a completed task lists them in the manifest, so a failed or retried task
cannot add or corrupt records.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2

from settlebook.instants import UTC, now
from settlebook.llm import warc_format
from settlebook.llm.runtime import (
    SLICE_BYTES,
    Batches,
    arrow_schema,
    map_batches,
    slices,
    checkpoint_to_storage,
    text_or_empty,
)
from settlebook.sources.folders import Folder

# Payloads below this size are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Roll over to a new file once the uncompressed records reach this size.
TARGET_FILE_BYTES = 64 << 20
MANIFEST_DIR = "_manifest"

_MANIFEST_SCHEMA = (
    "file string, bytes long, records array<struct<page_id long, offset long>>"
)
_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string,"
    " refers_to_record string, payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters and digits.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder.

    Payloads of 100 bytes or more are deduplicated: the page with the lowest page_id is written as a
    response, and the others as revisit records that refer to it. Returns the manifest (file, bytes,
    records), where `records` holds each record's page_id and offset.

    Null html is stored as an empty payload, and long payloads are not truncated. A null or empty
    url becomes `urn:page:<id>`, and characters not allowed in a URI are percent-encoded. Duplicate
    rows and ids each get a record, and a page with a null id is never a revisit target. Other
    columns are ignored. Empty input produces no WARC files.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, path)
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    # Only digests are shuffled to find duplicates. If there are few, Spark broadcasts them and the
    # pages are not shuffled; otherwise it splits the pages of a skewed digest across many tasks.
    duplicates_df = (
        payloads_df.filter(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records_df = payloads_df.join(
        checkpoint_to_storage(duplicates_df.drop("copies"), "copied-payloads"),
        "digest",
        "left",
    )
    date = f"{(captured_at or now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(
        _write_files, folder.uri(), date, file_bytes, arrow_schema(_MANIFEST_SCHEMA)
    )
    map_batches(records_df, write_fn, _MANIFEST_SCHEMA).write.parquet(
        (folder / MANIFEST_DIR).path
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive folder's manifest, as returned by `write_archives`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST_DIR}/part-*")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records and payloads in an archive folder. Revisit records have empty payloads.

    The columns are file, record_id, record_type, page_id, url, refers_to_record, payload_digest and
    payload. The job fails if a file is truncated or a response does not match its digest.
    """
    files_df = read_manifest(spark, path).select("file", "bytes")
    read_fn = partial(
        _read_files, Folder(spark, path).uri(), arrow_schema(_RECORDS_SCHEMA)
    )
    return map_batches(
        files_df.repartition(max(files_df.count(), 1)), read_fn, _RECORDS_SCHEMA
    )


def fetch_record(folder_uri: str, file_name: str, offset: int) -> dict:
    """Read a single record at an offset from the manifest, without scanning the file."""
    filesystem, folder = _file_system(folder_uri)
    with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
        return _record_to_row(file_name, *next(warc_format.parse(stream, offset)))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) per record.

    For a revisit, `payload_bytes` and `refers_to` are the size and page_id of the referenced
    response, or null if that response is missing.
    """
    payload_bytes = length("payload").cast("long")
    records_df = checkpoint_to_storage(
        records_df.withColumn("payload_bytes", payload_bytes).drop("payload"),
        "warc-records",
    )
    is_revisit = col("record_type") == "revisit"
    responses_df = records_df.filter(~is_revisit)
    originals_df = responses_df.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits_df = records_df.filter(is_revisit).drop("payload_bytes")
    revisits_df = revisits_df.join(
        checkpoint_to_storage(originals_df.distinct(), "originals"),
        "refers_to_record",
        "left",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _page_to_record(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", _URI_SAFE_CHARS
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.build_http_header(len(page["payload"]))
    if not is_revisit:
        return warc_format.record(fields, http_header + page["payload"])
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(page["original_id"], page["digest"])
    return warc_format.record(fields, http_header)


def _record_to_row(file_name: str, fields: dict[str, str], block: bytes) -> dict:
    payload = warc_format.extract_http_payload(block)
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if (
        fields["warc-type"] == "response"
        and hashlib.sha256(payload).hexdigest() != digest
    ):
        raise ValueError(f"a payload in {file_name} does not match its digest")
    return {
        "file": file_name,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _write_files(
    folder_uri: str, date: str, file_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    filesystem, folder = _file_system(folder_uri)
    chunks = (
        batch[row_slice] for batch in batches for row_slice in slices(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    entries = (
        {"page_id": page["page_id"], "record": _page_to_record(page, date)}
        for page in pages
    )
    for file_entries in _batch_by_size(entries, "record", file_bytes):
        dictionary_frame, frames = warc_format.compress(
            [entry["record"] for entry in file_entries]
        )
        content = b"".join((dictionary_frame, *frames))
        file_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{folder}/{file_name}")
        offsets = accumulate(map(len, frames), initial=len(dictionary_frame))
        index = [
            (entry["page_id"], offset) for entry, offset in zip(file_entries, offsets)
        ]
        yield pa.record_batch([[file_name], [len(content)], [index]], schema=schema)


def _read_files(folder_uri: str, schema: pa.Schema, batches: Batches) -> Batches:
    filesystem, folder = _file_system(folder_uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as stream:
            if stream.size() != entry["bytes"]:
                raise ValueError(
                    f"{entry['file']} does not have the size that was written"
                )
            rows = (
                _record_to_row(entry["file"], *parsed)
                for parsed in warc_format.parse(stream)
            )
            for row_batch in _batch_by_size(rows, "payload", SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(row_batch, schema)


def _batch_by_size(
    rows: Iterator[dict], field: str, target_bytes: int
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing once the total length of `field` reaches `target_bytes`."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[field])
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _file_system(folder_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(folder_uri, ":/@"))
