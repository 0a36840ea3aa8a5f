"""Helpers for the Zstandard seekable format: independent frames followed by a seek table.

The table is a skippable frame, so any Zstandard tool can still decompress the whole file. It lists
the compressed and decompressed size of every frame, and ends with a footer holding the frame count.
"""

import os
import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers and little-endian layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)
_HAS_CHECKSUMS, _CHECKSUM_BYTES = 0x80, 4


class Frame(NamedTuple):
    """A frame's file offset, compressed size and decompressed size, in bytes."""

    offset: int
    size: int
    content_size: int


def build_seek_table(frames: Sequence[Frame]) -> bytes:
    """Serialize the seek table to append after the last frame."""
    entries = b"".join(
        struct.pack(_ENTRY, frame.size, frame.content_size) for frame in frames
    )
    table = entries + struct.pack(_FOOTER, len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table


def read_seek_table(file: BinaryIO) -> list[Frame]:
    """Parse the seek table. Raise ``ValueError`` if the file is truncated or in another format."""
    footer_offset = file.seek(0, os.SEEK_END) - _FOOTER_BYTES
    file.seek(max(footer_offset, 0))
    num_frames, flags, magic = struct.unpack(
        _FOOTER, file.read(_FOOTER_BYTES).ljust(_FOOTER_BYTES)
    )
    entry_size = _ENTRY_BYTES + (_CHECKSUM_BYTES if flags & _HAS_CHECKSUMS else 0)
    if magic != SEEKABLE_MAGIC or num_frames * entry_size > footer_offset:
        raise ValueError("the file does not end with a seek table")
    file.seek(footer_offset - num_frames * entry_size)
    table = file.read(num_frames * entry_size)
    entries = [
        struct.unpack_from(_ENTRY, table, i * entry_size) for i in range(num_frames)
    ]
    offsets = list(accumulate((size for size, _ in entries), initial=0))
    if offsets[-1] + _HEADER_BYTES + len(table) != footer_offset:
        raise ValueError("the seek table does not match the file's size")
    return [Frame(offset, *entry) for offset, entry in zip(offsets, entries)]


def decompress_frame(file: BinaryIO, frame: Frame) -> bytes:
    """Read and decompress only the given frame. Raise ``zstandard.ZstdError`` if it is corrupt."""
    file.seek(frame.offset)
    return zstandard.decompress(file.read(frame.size), frame.content_size)
