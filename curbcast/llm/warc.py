"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``. A bundle packs records
into independent frames and ends with a seek table. The index maps each record id to its bundle, its
frame, and its offset and length within that frame, so reading a record decompresses only one frame.

Tasks write bundles under unique names. A bundle only becomes part of the archive through the index,
which Spark commits last, so orphaned bundles from failed or duplicate task attempts are never read.
"""

import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, isnull, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm import seekable
from curbcast.llm.batches import SLICE_BYTES, split_ranges_by_size, byte_lengths
from curbcast.llm.joins import join_group_summaries, collect_salt_mask
from curbcast.sources.files import Location

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_END_OF_HEADERS = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class ArchiveLayout:
    """Target sizes for frames (uncompressed) and bundles (compressed). Records are never split,
    and payloads smaller than ``min_revisit_bytes`` are not deduplicated."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 100


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of ``page_id, url, html`` to a new folder on shared storage.

    Identical payloads are deduplicated: the first page by id (nulls last), then URL, is written as
    a response and the rest as revisits. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    if Location(pages.sparkSession, folder).exists():
        raise FileExistsError(f"{folder} already exists")
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit(_PLACEHOLDER_URL)).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    canonical = F.min(
        struct(isnull("page_id").alias("is_last"), "page_id", "url")
    ).alias("first")
    duplicates = pages.where(F.length("payload") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = duplicates.agg(
        canonical, collect_salt_mask("page_id"), count("*").alias("copies")
    )
    duplicates = duplicates.where("copies > 1").drop("copies")
    records = join_group_summaries(pages, duplicates, ["digest"], "page_id", "left")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    bundles_path = Location(pages.sparkSession, f"{folder}/bundles").resolved()
    write_fn = partial(_write_bundles, folder=bundles_path, date=date, layout=layout)
    records.mapInArrow(write_fn, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which maps each record to its location."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Return the records for the given index entries, reading only the frames that contain them.

    Response payloads are verified against their digests. A revisit has a null ``payload`` but
    includes the original payload's size and digest, and the ids of the referenced record and page.
    """
    frame_group = floor(col("frame") / _FRAMES_PER_READ)
    # Set the partition count explicitly: AQE would size partitions by the index, not by the records.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = entries.select("bundle", "frame", "offset", "length").repartition(
        num_partitions, "bundle", frame_group
    )
    locations = locations.sortWithinPartitions("bundle", "frame", "offset")
    bundles_path = Location(entries.sparkSession, f"{folder}/bundles").resolved()
    return locations.mapInArrow(
        partial(_read_record_batches, folder=bundles_path),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for ``folder`` and the path within it."""
    if folder.startswith("/"):
        return LocalFileSystem(), folder
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _serialize_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's partial index entry and its serialised WARC record."""
    canonical = page["first"] or page
    digest = page["digest"]
    is_revisit = (canonical["page_id"], canonical["url"]) != (
        page["page_id"],
        page["url"],
    )
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                canonical["page_id"], canonical["url"], digest
            ),
            "WARC-Refers-To-Target-URI": quote(canonical["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": canonical["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _END_OF_HEADERS
        + block
        + _END_OF_HEADERS
    )
    return {"record_id": headers["WARC-Record-ID"], "page_id": page["page_id"]}, record


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_END_OF_HEADERS)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])]


def _parse_record(record: bytes) -> dict:
    headers, block = _split_headers(record)
    http_headers, payload = _split_headers(block)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "record_id": headers["WARC-Record-ID"],
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _pack_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[list[dict], bytearray]]:
    entries, content = [], bytearray()
    for entry, record in records:
        if content and len(content) + len(record) > frame_bytes:
            yield entries, content
            entries, content = [], bytearray()
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
    if content:
        yield entries, content


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(page, date)
        for batch in batches
        for start, stop in split_ranges_by_size(
            byte_lengths(batch["payload"]), SLICE_BYTES
        )
        for page in batch[start:stop].to_pylist()
    )
    pending_frames = _pack_frames(records, layout.frame_bytes)
    compressor = zstandard.ZstdCompressor(level=layout.level, write_checksum=True)
    fs, path = _resolve_filesystem(folder)
    for first_frame in pending_frames:
        name, frames = f"{uuid.uuid4().hex}.warc.zst", []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
            for entries, content in chain([first_frame], pending_frames):
                location = {"bundle": name, "frame": len(frames)}
                compressed = compressor.compress(content)
                frames.append(
                    seekable.Frame(file.tell(), len(compressed), len(content))
                )
                file.write(compressed)
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], INDEX_SCHEMA
                )
                if file.tell() >= layout.bundle_bytes:
                    break
            file.write(seekable.build_seek_table(frames))


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as file:
            frames = seekable.read_seek_table(file)
            for frame_idx, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = seekable.decompress_frame(file, frames[frame_idx])
                spans = map(itemgetter("offset", "length"), frame_entries)
                records = [
                    _parse_record(content[offset : offset + length])
                    for offset, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
