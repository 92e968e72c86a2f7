"""Tests for writing and reading WARC files, using synthetic pages."""

from __future__ import annotations

import hashlib
import random
import shutil

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from settlebook.llm import warc, warc_format
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def pages(spark, rows, num_partitions=3):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def html(seed: int) -> str:
    return f"<html><nav>{generate_text(0, 150)}</nav><p>{generate_text(seed, 20)}</p></html>"


def test_edge_case_pages_round_trip_and_revisits_reference_lowest_page_id(
    spark, tmp_path
):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    rows = [
        (1, None, None, None),
        (2, "", "", None),
        (3, "http://example.org/é x\r\nWARC-Type: revisit", warc_like_payload, None),
        (4, "http://example.org/4", generate_text(1, 300_000), None),
        (6, "http://example.org/6", "é" * 50, 5),
        (5, "http://example.org/5", "é" * 50, None),
        (5, "http://example.org/5", "é" * 50, None),
        (5, "http://example.org/5", html(5), None),
        (None, "http://example.org/", "é" * 50, 5),
        (7, "http://example.org/7", "x" * 99, None),
        (8, "http://example.org/8", "x" * 99, None),
    ]
    archive_dir = str(tmp_path / "with space")
    warc.write_archives(pages(spark, [row[:3] for row in rows]), archive_dir)
    records_df = warc.read_archives(spark, archive_dir)

    payloads = [
        (page_id, (text or "").encode(), original_id)
        for page_id, _, text, original_id in rows
    ]
    assert sort_rows(records_df.select("page_id", "payload")) == sort_rows(
        (page_id, b"" if original_id else data)
        for page_id, data, original_id in payloads
    )
    assert sort_rows(warc.resolve_revisits(records_df).drop("url")) == sort_rows(
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, data, original_id in payloads
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert urls[1] == "urn:page:1"
    assert urls[3] == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_archive_starts_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    rows = [(n, f"http://example.org/{n}", html(n)) for n in range(1, 400)]
    manifest = warc.write_archives(
        pages(spark, rows, 1), str(tmp_path), file_bytes=300_000
    ).collect()
    assert len(manifest) > 1 and sum(
        len(archive.records) for archive in manifest
    ) == len(rows)

    file_name, file_size, index = manifest[0]
    content = (tmp_path / file_name).read_bytes()
    assert content[:4] == bytes.fromhex("5d2a4d18")
    assert 8 + int.from_bytes(content[4:8], "little") == index[0].offset
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : index[0].offset])
    )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    offsets = [entry.offset for entry in index] + [file_size]
    decompressed = [
        decompressor.decompress(content[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert all(record.startswith(b"WARC/1.1\r\n") for record in decompressed)
    assert file_size < 0.5 * sum(
        len(zstandard.compress(record)) for record in decompressed
    )

    page_id, offset = index[17]
    assert (
        warc.fetch_record(tmp_path.as_uri(), file_name, offset)["payload"]
        == html(page_id).encode()
    )


def test_read_ignores_orphan_files_and_fails_on_truncated_archive(spark, tmp_path):
    (archive,) = warc.write_archives(
        pages(spark, [(1, "u", html(1))]), str(tmp_path)
    ).collect()
    shutil.copy(tmp_path / archive.file, tmp_path / "left-by-a-lost-task.warc.zst")
    assert warc.read_archives(spark, str(tmp_path)).count() == 1
    (tmp_path / archive.file).write_bytes((tmp_path / archive.file).read_bytes()[:-5])
    with pytest.raises(PythonException, match="size"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_compress_builds_dictionary_for_any_record_count_and_size():
    rng = random.Random(0)
    for count in (1, 2, 7, 40):
        for block in (b"", b"a" * 10**6, rng.randbytes(50_000)):
            dictionary_frame, frames = warc_format.compress(
                [warc_format.record({}, block)] * count
            )
            assert len(dictionary_frame) > 8 and len(frames) == count


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).count() == 0
