"""Byte-pair encoding (BPE) backed by an inverted index of symbol pairs, and decoding.

Each task splits a block of texts into words and stores the distinct words as one linked list of
symbols. An index maps the rank of each mergeable pair to all its positions. Merges are applied in
ascending rank order, vectorized over all positions, and only the pairs adjacent to a merge are
reindexed. The cost therefore scales with the number of distinct words and applied merges, not with
the corpus size.

Tokenizers are byte-level BPE models in the JSON format of the ``tokenizers`` library, whose
normalizer and pre-tokenizer are reused to match its Unicode handling exactly.
"""

import heapq
import json
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from curbcast.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    byte_lengths,
    from_bytes,
    lengths_to_offsets,
    texts_to_byte_buffer,
)
from curbcast.llm.words import split_before_spaces

BLOCK_BYTES = 32 << 20

# Pre-tokenize in small slices: words use about 20x more memory as Python objects.
_SPLIT_BYTES = 64 << 10
# Validation sample with letters, digits, punctuation and whitespace on either side of a space.
_PROBE = "Of the 12 34 it 's . . . a  b, \n c\n\n d é ! 5 "


@dataclass(frozen=True)
class BpeTokenizer:
    """Array-backed BPE tokenizer. ``merges`` holds (left, right, result) ids, indexed by rank.
    ``symbol_ids`` maps each character to its non-final and end-of-word token ids."""

    tokens: pa.Array
    merges: np.ndarray
    symbol_ids: np.ndarray
    added_letters: dict[str, str]
    text_rules: str

    @classmethod
    def from_json(cls, content: str | bytes) -> "BpeTokenizer":
        """Load a tokenizer from JSON, ignoring truncation, padding and post-processing settings.
        Raises ``ValueError`` if the model cannot be reproduced exactly."""
        config = json.loads(content)
        _validate_tokenizer_config(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        rank_by_token = np.full(len(tokens), -1)
        ranks = np.arange(len(merges))
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        placeholders = {
            token: chr(code)
            for code, token in enumerate(added_tokens, ord(max(alphabet)) + 1)
        }
        symbol_ids = np.array(
            [[0] * (ord(max(alphabet)) + 1) + [*added_tokens.values()]] * 2, np.int32
        )
        for char in alphabet:
            symbol_ids[:, ord(char)] = vocab[char], vocab[char + suffix]
        pipeline_config = {
            name: config[name] for name in ("normalizer", "pre_tokenizer", "decoder")
        }
        pipeline_config["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = cls(
            tokens, merges, symbol_ids, placeholders, json.dumps(pipeline_config)
        )
        sample = pa.array([_PROBE])
        if tokenizer.encode_each(sample) != next(_encode_batch(sample, tokenizer)):
            raise ValueError("the tokenizer's text rules look across spaces")
        return tokenizer

    def encode_each(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, using one pair index for all distinct words."""
        words = self._words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._merged(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode_each(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        decoder = Tokenizer.from_str(self.text_rules).decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _words(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize texts into byte-level words. Added tokens become placeholder characters."""
        pipeline = Tokenizer.from_str(self.text_rules)
        normalize = pipeline.normalizer.normalize_str if pipeline.normalizer else str
        pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.added_letters, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        def split_words(text: str) -> list[str]:
            words = []
            for part in split_on_added_tokens(text):
                if part in self.added_letters:
                    words.append(self.added_letters[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            return words

        ranges = list(split_ranges_by_size(byte_lengths(texts), _SPLIT_BYTES)) or [
            (0, 0)
        ]
        chunks = (
            texts[start:stop].to_numpy(zero_copy_only=False) for start, stop in ranges
        )
        list_type = pa.list_(pa.string())
        return pa.concat_arrays(
            [pa.array(list(map(split_words, chunk)), list_type) for chunk in chunks]
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return the token ids of each word."""
        code_points = np.frombuffer(
            texts_to_byte_buffer(words)[0].tobytes().decode().encode("utf-16-le"), "<u2"
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        word_ends = word_offsets[1:] - 1
        symbols = self.symbol_ids[0][code_points]
        symbols[word_ends] = self.symbol_ids[1][code_points[word_ends]]
        merged = _PairIndex(symbols, word_offsets, self.merges).merge_all()
        token_positions = np.flatnonzero(merged >= 0)
        offsets = np.searchsorted(token_positions, word_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, merged[token_positions])


class _PairIndex:
    """Inverted index from merge rank to pair positions, over words stored as linked lists.

    Position -1 is a sentinel holding the symbol -1, which also marks symbols removed by a merge.
    Deletion is lazy: stale entries stay in the index and are skipped when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, merges: np.ndarray
    ) -> None:
        self.merges = merges
        keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self.rank_of_key = np.argsort(keys).astype(np.int32)
        self.keys = np.append(keys[self.rank_of_key], sys.maxsize)
        self.symbols = np.append(symbols, np.int32(-1))
        all_positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = all_positions - 1
        self.after = all_positions + 1
        self.before[word_offsets] = self.after[word_offsets - 1] = -1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for chunk in np.array_split(all_positions, 1 + len(all_positions) // 100_000):
            self._index(chunk)

    def merge_all(self) -> np.ndarray:
        """Apply merges in rank order until none remain, and return the resulting symbols."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left, right, merged_id = self.merges[rank]
            pos = np.concatenate(self.positions.pop(rank))
            pos = pos[
                (self.symbols[pos] == left) & (self.symbols[self.after[pos]] == right)
            ]
            if not len(pos):
                continue
            if left == right:
                pos = self._without_overlaps(np.sort(pos))
            right_pos = self.after[pos]
            self.symbols[pos], self.symbols[right_pos] = merged_id, -1
            self.after[pos] = self.after[right_pos]
            self.before[self.after[pos]] = pos
            changed_pos = np.sort(np.concatenate([self.before[pos], pos]))
            self._index(changed_pos[np.diff(changed_pos, prepend=-1) > 0])
        return self.symbols[:-1]

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of equal symbols by keeping every other pair from the left."""
        indices = np.arange(len(pos))
        overlaps = np.append(False, self.after[pos[:-1]] == pos[1:])
        return pos[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _index(self, pos: np.ndarray) -> None:
        keys = self.symbols[pos].astype(np.int64) << 32 | self.symbols[self.after[pos]]
        key_indices = np.searchsorted(self.keys, keys)
        is_mergeable = self.keys[key_indices] == keys
        ranks = self.rank_of_key[key_indices[is_mergeable]]
        order = np.argsort(ranks)
        ranks = ranks[order]
        pos = pos[is_mergeable][order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(pos[start:stop])


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, without adding BOS or EOS tokens.

    Null is treated as empty. Added tokens in the text map to their own ids. Rows are neither
    deduplicated nor truncated, and empty input gives empty output. Other columns are preserved
    unless their name matches an output column. The same applies to ``decode`` and ``round_trip``.
    """

    def encode_texts(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        return ([ids] for ids in _encode_batch(batch["text"], tokenizer))

    return _replace_column(docs, "text", "token_ids array<int>", encode_texts)


def decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Replace ``token_ids`` with ``text``, keeping special tokens. Null is treated as empty."""

    def decode_ids(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        ids = batch["token_ids"]
        for start, stop in split_ranges_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield [tokenizer.decode_each(ids[start:stop])]

    return _replace_column(docs, "token_ids", "text string", decode_ids)


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode and decode in one pass, replacing ``text`` with ``n_tokens``, ``packed_ids``
    (little-endian uint32) and ``decoded`` (the text as a model will see it)."""

    def encode_and_decode(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for ids in _encode_batch(batch["text"], tokenizer):
            values = ids.values.to_numpy().astype("<u4")
            packed = from_bytes(values, 4 * ids.offsets.to_numpy(), pa.binary())
            yield [
                ids.value_lengths().cast(pa.int64()),
                packed,
                tokenizer.decode_each(ids),
            ]

    return _replace_column(
        docs,
        "text",
        "n_tokens bigint, packed_ids binary, decoded string",
        encode_and_decode,
    )


def _encode_batch(texts: pa.Array, tokenizer: BpeTokenizer) -> Iterator[pa.Array]:
    """Yield token ids for consecutive slices of ``texts``."""
    for block_start, block_stop in split_ranges_by_size(
        byte_lengths(texts), BLOCK_BYTES
    ):
        words = split_before_spaces(texts[block_start:block_stop])
        pa.default_memory_pool().release_unused()
        ids_by_word = tokenizer.encode_each(words.distinct)
        for start, stop in split_ranges_by_size(
            byte_lengths(texts[block_start:block_stop]), SLICE_BYTES
        ):
            bounds = words.offsets[start : stop + 1]
            ids = ids_by_word.take(words.codes[bounds[0] : bounds[-1]])
            yield pa.ListArray.from_arrays(
                ids.offsets.take(bounds - bounds[0]), ids.values
            )
        pa.default_memory_pool().release_unused()


def _replace_column(
    docs: DataFrame, source: str, result_ddl: str, transform: Callable
) -> DataFrame:
    """Replace ``source`` with the columns ``transform`` yields for consecutive batch slices."""
    result_schema = StructType.fromDDL(result_ddl)
    names = [name.lower() for name in docs.columns]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in (source, *result_schema.names)
    ]
    schema = StructType(
        [docs.schema[i] for i in passthrough_indices] + result_schema.fields
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_indices)
            for columns in transform(batch):
                num_rows = len(columns[0])
                yield pa.record_batch(
                    passthrough.slice(0, num_rows).columns + columns, names=schema.names
                )
                passthrough = passthrough.slice(num_rows)

    safe_names = [name if name == source else f"_{i}" for i, name in enumerate(names)]
    return docs.toDF(*safe_names).mapInArrow(transform_batches, schema)


def _validate_tokenizer_config(config: dict) -> None:
    """Reject unsupported configs. Texts are split before spaces, so no rule may span a space."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = config["normalizer"] or {"normalizers": []}
    normalizer_types = {
        step["type"] for step in normalizer.get("normalizers", [normalizer])
    }
    unsupported_flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if normalizer_types else []),
    )
    if model["type"] != "BPE" or pre_tokenizer_steps[-1].get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "dropout, subword prefixes and skipped merges are not supported"
        )
    if pre_tokenizer_steps[-1]["add_prefix_space"] or not normalizer_types <= {
        "NFC",
        "NFD",
        "Lowercase",
        "Replace",
    }:
        raise ValueError(
            "rules that depend on a word's place in the text are not supported"
        )
    if any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError("added tokens must be matched literally")
