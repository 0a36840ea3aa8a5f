"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature has one 8-bit symbol per MinHash permutation, and the fraction of symbols in which two
signatures differ is about ``1 - Jaccard``. Signatures are split into chunks. By the pigeonhole
principle, two signatures that differ in fewer than ``chunks * (chunk_errors + 1)`` symbols have a
chunk with at most ``chunk_errors`` mismatches. Each chunk is therefore indexed once for every way
of masking that many symbols, so every pair within the distance is guaranteed to share an index key.

The connected components of these pairs form candidate groups, within which edges are verified
against the full shingle sets. Identical sets are deduplicated first, and no step materializes all
pairs of a group. A large group with few matches, such as pages generated from one template, is
split by prefix filtering on its rarest shingles before the remaining comparisons.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from curbcast.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    byte_lengths,
    from_bytes,
    map_texts,
    lengths_to_offsets,
    texts_to_byte_buffer,
)
from curbcast.llm.components import connected_components
from curbcast.llm.joins import (
    broadcast_if_small,
    join_group_summaries,
    collect_salt_mask,
)
from curbcast.llm.tiles import find_spanning_edges
from curbcast.llm.words import mix64, shingle_sets
from curbcast.session import materialize

_SKETCH = "struct<n_shingles: bigint, fingerprint: binary, signature: binary>"
_SHARD_ROWS = 4096
_ROUNDING = 1e-6


@dataclass(frozen=True)
class MinHashParams:
    """Similarity settings and index layout for near-duplicate detection.

    With the default layout, a pair with a similarity of exactly 0.8 exceeds ``max_distance`` with
    probability below 1e-3; at 0.85 the probability is below 2e-6. The block sizes limit per-task
    memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunks: int = 18
    chunk_symbols: int = 6
    chunk_errors: int = 1
    signatures_per_block: int = 1024
    sets_per_block: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.chunks) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 8:
            raise ValueError(
                "a chunk has at most 8 symbols, and more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which a signature pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1


def near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    kept. A null or wordless text has no shingles and matches nothing. Duplicate rows are each
    reported, and texts with the same id share that id's edges. A row with a null id is assigned to
    the component of its exact duplicates but adds no edges. Texts are never truncated, the
    threshold is inclusive, other columns are ignored, and empty input produces empty output.
    """
    return _classify_duplicates(docs, params).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns. Rows with the same id
    and text are deduplicated."""
    row_counts = (
        _classify_duplicates(docs, params)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicate_keys = broadcast_if_small(
        row_counts.filter("NOT kept OR count > 1").drop("count")
    ).alias("special")
    join_condition = expr(
        "docs.doc_id <=> special.doc_id AND xxhash64(docs.text) = special.text_hash"
    )
    docs = docs.alias("docs")
    deduplicated = docs.join(
        duplicate_keys.filter("kept"), join_condition, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(duplicate_keys, join_condition, "anti").union(deduplicated)


def find_hamming_edges(signatures: DataFrame, params: MinHashParams) -> DataFrame:
    """Return edges ``a, b`` connecting ``id, signature`` rows within ``params.max_distance``."""
    matcher = partial(_make_hamming_matcher, params=params)
    buckets = _find_candidate_buckets(signatures, params)
    return find_spanning_edges(
        buckets, signatures, matcher, params.signatures_per_block
    )


def _classify_duplicates(docs: DataFrame, params: MinHashParams) -> DataFrame:
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketch = map_texts(
        partial(_compute_sketches, params=params), _SKETCH, "text"
    ).alias("sketch")
    sketches = docs.select("doc_id", xxhash64("text").alias("text_hash"), sketch)
    sketches = materialize(sketches.select("doc_id", "text_hash", "sketch.*"))
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("id"),
            F.min("signature").alias("signature"),
            collect_salt_mask("doc_id"),
        )
        .filter("id IS NOT NULL")
    )
    signatures = representatives.select("id", "signature")
    candidates = connected_components(find_hamming_edges(signatures, params))
    components = connected_components(
        _verify_candidate_edges(docs, signatures, candidates, params)
    )

    fingerprint_components = representatives.join(components, "id", "left").select(
        "fingerprint", "salts", coalesce("component_id", "id").alias("component_id")
    )
    assigned = join_group_summaries(
        sketches.drop("signature"),
        fingerprint_components,
        ["fingerprint"],
        "doc_id",
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return assigned.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept, "text_hash"
    )


def _find_candidate_buckets(signatures: DataFrame, params: MinHashParams) -> DataFrame:
    """Return ``group, id, size`` for the members of each index bucket with more than one member.

    The index is shuffled once, and each shard emits only one leader (its smallest id) per key, so
    even a hot key shared by a third of all documents stays small. Near-duplicates share most of
    their keys, so buckets are identified by a hash of their members to deduplicate identical ones.
    """
    shard_id = pmod(xxhash64("id"), lit(1 + signatures.count() // _SHARD_ROWS))
    # Fix the partition count: AQE would size partitions before the rows expand into index keys.
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = (
        signatures.withColumn("shard", shard_id)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )

    def emit_leaders(rows: pa.Table) -> pa.Table:
        keys, ids, starts = _sorted_index(rows, params)
        id_hashes = mix64(ids).view(np.int64)
        id_hashes[starts] = 0
        follower_stats = [
            np.diff(starts, append=len(ids)) - 1,
            np.bitwise_xor.reduceat(id_hashes, starts),
        ]
        return pa.table(
            [keys[starts], ids[starts], *follower_stats],
            ["key", "leader", "others", "mark"],
        )

    def emit_followers(rows: pa.Table) -> pa.Table:
        keys, ids, starts = _sorted_index(rows, params)
        leader_ids = ids[starts].repeat(np.diff(starts, append=len(ids)))
        return pa.table({"key": keys, "leader": leader_ids, "id": ids}).filter(
            ids != leader_ids
        )

    bucket_window = Window.partitionBy("key")
    bucket_size = F.sum(col("others") + 1).over(bucket_window).alias("size")
    members_hash = (
        bit_xor(xxhash64("leader", "mark")).over(bucket_window).alias("members")
    )
    index = shards.applyInArrow(
        emit_leaders, "key bigint, leader bigint, others bigint, mark bigint"
    )
    collisions = index.select("key", "leader", bucket_size, members_hash).filter(
        "size > 1"
    )
    collisions = materialize(
        collisions.selectExpr(
            "key", "leader", "size", "xxhash64(members, size) AS group"
        )
    )
    followers = shards.applyInArrow(
        emit_followers, "key bigint, leader bigint, id bigint"
    )
    followers = followers.join(collisions, ["key", "leader"]).select(
        "group", "id", "size"
    )
    return followers.union(collisions.select("group", "leader", "size")).distinct()


def _verify_candidate_edges(
    docs: DataFrame, signatures: DataFrame, candidates: DataFrame, params: MinHashParams
) -> DataFrame:
    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, params.shingle_words)
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    candidate_ids = broadcast_if_small(candidates.select("id"))
    texts = docs.withColumnRenamed("doc_id", "id").join(candidate_ids, "id", "semi")
    sets = texts.select(
        "id", map_texts(pack_shingle_sets, "binary", "text").alias("shingles")
    )
    features = materialize(sets.repartition("id").distinct().join(signatures, "id"))
    matcher = partial(_make_jaccard_matcher, params=params)
    split_groups = partial(_by_rarest_shingles, threshold=params.threshold)
    return find_spanning_edges(
        _components_to_groups(candidates),
        features,
        matcher,
        params.sets_per_block,
        split_groups,
    )


def _components_to_groups(components: DataFrame) -> DataFrame:
    members = components.select(col("component_id").alias("group"), "id")
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), collect_salt_mask("id")
    )
    return join_group_summaries(members, group_sizes, ["group"], "id")


def _by_rarest_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Group sets by prefix filtering (Xiao et al., 2008), keeping all similar sets together.

    With shingles ordered rarest first, the overlap of two sets is bounded by the number of shingles
    either has from their first common shingle onwards. For the sets to be similar, that bound must
    be at least ``threshold / (1 + threshold)`` times the sum of their sizes.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                byte_lengths(batch["shingles"]), SLICE_BYTES
            ):
                data, offsets = texts_to_byte_buffer(batch["shingles"][start:stop])
                sizes = np.diff(offsets) // 8
                ids = batch["id"][start:stop].to_numpy().repeat(sizes)
                columns = {
                    "id": ids,
                    "size": sizes.repeat(sizes),
                    "shingle": data.view(np.int64),
                }
                yield pa.record_batch(columns)

    schema = "id bigint, size bigint, shingle bigint"
    postings = sets.select("id", "shingles").mapInArrow(explode_shingles, schema)
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), collect_salt_mask("id")
    )
    shared_postings = join_group_summaries(
        postings, doc_frequencies.filter("holders > 1"), ["shingle"], "id"
    )
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("holders"), "shingle")
    )
    # The size of the largest set that this one could still be similar to.
    max_match_size = suffix_length * (1 + 1 / threshold) - col("size") + _ROUNDING
    prefixes = shared_postings.select(
        "id", "shingle", "size", max_match_size.alias("reach")
    )
    prefixes = materialize(prefixes.filter(col("reach") >= threshold * col("size")))
    min_exprs = [
        F.min(when(expr("reach >= size"), col(name))) for name in ("id", "size")
    ]
    leaders = prefixes.groupBy("shingle").agg(
        min_exprs[0].alias("b"),
        min_exprs[1].alias("least_size"),
        collect_salt_mask("id"),
    )
    edges = join_group_summaries(
        prefixes, leaders.filter("b IS NOT NULL"), ["shingle"], "id"
    )
    edges = edges.filter("reach >= least_size")
    return _components_to_groups(connected_components(edges.selectExpr("id AS a", "b")))


def _compute_sketches(texts: pa.Array, params: MinHashParams) -> pa.Array:
    sets = shingle_sets(texts, params.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    hashes = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = mix64(np.arange(1, params.symbols + 1)).astype(np.uint32) | np.uint32(
        1
    )
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, k, out=permuted), starts)
        for k in multipliers
    ]
    symbols = np.zeros((len(sets), params.symbols), np.uint8)
    symbols[sizes > 0] = mix64(np.stack(min_hashes, axis=1)).astype(np.uint8)
    fields = {
        "n_shingles": pa.array(sizes),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        ),
        "signature": from_bytes(
            symbols, np.arange(len(sets) + 1) * params.symbols, pa.binary()
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _sorted_index(rows: pa.Table, params: MinHashParams) -> tuple[np.ndarray, ...]:
    """Return index keys and ids sorted by (key, id), and the start offset of each distinct key."""
    position_sets = combinations(
        range(params.chunk_symbols), params.chunk_symbols - params.chunk_errors
    )
    masks = np.array(
        [sum(0xFF << 8 * pos for pos in positions) for positions in position_sets],
        np.uint64,
    )
    table_seeds = mix64(np.arange(params.chunks * len(masks))).reshape(
        params.chunks, len(masks)
    )
    rows = rows.sort_by("id")
    symbols, _ = texts_to_byte_buffer(rows["signature"].combine_chunks())
    symbols = symbols.reshape(len(rows), params.chunks, params.chunk_symbols)
    chunks = (symbols << 8 * np.arange(params.chunk_symbols, dtype=np.uint64)).sum(
        2, keepdims=True
    )
    keys = ((chunks & masks) ^ table_seeds).view(np.int64).ravel()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    ids = rows["id"].to_numpy()[order // table_seeds.size]
    return keys, ids, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _make_hamming_matcher(
    rows: pa.RecordBatch, _: np.ndarray, params: MinHashParams
) -> Callable:
    symbols = texts_to_byte_buffer(rows["signature"])[0].reshape(
        len(rows), params.symbols
    )
    return (
        lambda a, b: (symbols[a] != symbols[b]).sum(1, dtype=np.uint16)
        <= params.max_distance
    )


def _make_jaccard_matcher(
    rows: pa.RecordBatch, first: np.ndarray, params: MinHashParams
) -> Callable:
    is_candidate = _make_hamming_matcher(rows, first, params)
    data, offsets = texts_to_byte_buffer(rows["shingles"])
    sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    sizes = np.diff(offsets) // 8
    threshold = Fraction(params.threshold).limit_denominator()

    # Near-duplicates have small deltas from the first set in their tile, and the symmetric
    # difference of two sets equals the symmetric difference of their deltas.
    @cache
    def get_delta(row: int) -> frozenset:
        return frozenset(
            np.setxor1d(sets[row], sets[first[row]], assume_unique=True).tolist()
        )

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        match_mask = is_candidate(a, b)
        a, b = a[match_mask], b[match_mask]
        delta_pairs = zip(map(get_delta, a.tolist()), map(get_delta, b.tolist()))
        diff_sizes = np.array(
            [len(x) + len(y) - 2 * len(x & y) for x, y in delta_pairs], np.int64
        )
        intersection_sizes = (sizes[a] + sizes[b] - diff_sizes) // 2
        union_sizes = intersection_sizes + diff_sizes
        match_mask[match_mask] = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        return match_mask

    return is_similar
