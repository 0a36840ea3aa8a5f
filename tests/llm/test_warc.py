"""Test that WARC archives round-trip via the index and are readable by standard zstd tools."""

import io
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from curbcast.llm import joins, seekable, warc
from tests.llm.support import generate_text
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, digest int"
SMALL_LAYOUT = warc.ArchiveLayout(frame_bytes=4000, bundle_bytes=5000)


def write_archive(spark, folder, rows):
    warc.write_archive(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(2),
        str(folder),
        layout=SMALL_LAYOUT,
    )
    return warc.read_index(spark, str(folder))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_round_trip_with_revisits(spark, tmp_path, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic adversarial input: a payload and a URL that mimic WARC headers.
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    bodies = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        fake_headers,
        generate_text(Random(1), 200_000),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        (9, None, fake_headers),
        (9, None, fake_headers),
        (None, "http://b\r\nA: é", "é" * 50),
    ]
    folder = f"file://{tmp_path}/an archive"
    records_df = warc.read_records(write_archive(spark, folder, rows), folder)

    original_ids = {3: 2, 9: 6, None: 2}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            len(payload),
        )
        + (sha256(payload).hexdigest(), None if page_id in original_ids else payload)
        for page_id, _, html in [rows[-1], *rows[:-1]]
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_rows(records_df, *columns) == expected
    by_page = {
        record.page_id: record for record in records_df.drop("payload").collect()
    }
    assert by_page[3].refers_to_record == by_page[2].record_id
    assert (by_page[9].url, by_page[None].url) == (
        "about:blank",
        "http://b%0D%0AA:%20%C3%A9",
    )


def test_bundles_are_standard_zstd_and_lookup_reads_one_frame(spark, tmp_path):
    rng, folder = Random(2), tmp_path / "archive"
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(rng, 80))
        for page_id in range(120)
    ]
    index_df = write_archive(spark, folder, rows)
    bundles = list(Path(folder, "bundles").iterdir())
    decompress = zstandard.ZstdDecompressor().stream_reader
    decompressed = b"".join(
        decompress(path.read_bytes(), read_across_frames=True).read()
        for path in bundles
    )
    assert (
        len(bundles) > 2
        and decompressed.count(b"WARC/1.1\r\nWARC-Type: response") == 120
    )

    entry = index_df.filter("frame = 1 AND offset > 0").first()
    bundle = folder / "bundles" / entry.bundle
    content = bytearray(bundle.read_bytes())
    (folder / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(content[:100])
    assert warc.read_records(index_df, str(folder)).count() == 120
    content[50] ^= 0xFF
    bundle.write_bytes(content)
    (record,) = warc.read_records(
        index_df.filter(index_df.record_id == entry[0]), str(folder)
    ).collect()
    assert record.payload.decode() == rows[entry.page_id][2]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_records(index_df, str(folder)).count()
    with pytest.raises(ValueError, match="seek table"):
        seekable.read_seek_table(io.BytesIO(content[:-1]))


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    folder = tmp_path / "archive"
    assert (
        warc.read_records(write_archive(spark, folder, []), str(folder)).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_archive(spark, folder, [])
