"""Word tokenisation and shingling for batches of texts, using NumPy arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbcast.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    byte_lengths,
    from_bytes,
    lengths_to_offsets,
    texts_to_byte_buffer,
)

# Lookup table of byte pairs that can end a whitespace character or SentencePiece's space marker.
_ENDS_WITH_WHITESPACE = np.zeros(1 << 16, bool)
for _blank in [*filter(str.isspace, map(chr, range(0x3001))), "\u2581"]:
    _end = _blank.encode()[-2:]
    _ENDS_WITH_WHITESPACE[int.from_bytes(_end) :: 256 ** len(_end)] = True


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    factors = mix64(np.arange(1, width + 1)) | np.uint64(1)
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = mix64(
        sum(hashes[k : k + num_shingles] * factor for k, factor in enumerate(factors))
    )
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            text_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(
                text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            )
        elif stop > start:
            sets.append(
                mix64((hashes[start:stop] * factors[: stop - start]).sum(keepdims=True))
            )
        else:
            sets.append(hashes[:0])
    return sets


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts before each space that follows a non-whitespace character. The split is lossless:
    concatenating the parts reproduces the original texts."""
    parts, counts = [], []
    for start, stop in split_ranges_by_size(byte_lengths(texts), SLICE_BYTES):
        data, offsets = texts_to_byte_buffer(texts[start:stop])
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[2:] &= ~_ENDS_WITH_WHITESPACE[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[1:2] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts.append(from_bytes(data, boundaries, pa.string()))
        counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    encoded = pa.chunked_array(parts).dictionary_encode().combine_chunks()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )
