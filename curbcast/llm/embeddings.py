"""Near-duplicate embedding detection using range search on a RobustPrune proximity graph.

1. Identical vectors are deduplicated. Each label is partitioned by hierarchical k-means, and every
   vector is assigned to its nearest few leaves. Shard overlap increases with the depth of the tree.
2. A graph is built per shard, and each vector's adjacency lists are merged across its shards.
3. Every vector runs a range-expanding greedy search from the medoids of its shards. Candidates are
   verified in double precision, and a link is counted in the first shard containing both endpoints.
4. Recall is audited against brute force on a sample of vectors. The search is retried with wider
   settings if recall is too low, either overall or for the vectors outside large groups.

A shard that clustering cannot partition is split into blocks, which are searched pairwise.
Dense clusters (the ``crowd`` column) are the exception: more than one block of vectors within half
the threshold angle of a centroid. By the triangle inequality they are all linked, so they take
linear time regardless of size. Tasks return counts and a spanning forest rather than all pairs.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    avg,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from curbcast.errors import DataError
from curbcast.llm import proximity_graph
from curbcast.llm.components import connected_components, merge_labels
from curbcast.llm.joins import join_group_summaries, collect_salt_mask
from curbcast.llm.words import mix64
from curbcast.session import materialize

_ATTEMPTS = 3
_SAMPLE_PER_CENTRE = 48
_ROWS_PER_ASSIGNMENT = 20_000
_AUDIT_BLOCK_VALUES = 1 << 19
_AUDIT_STEP_PAIRS = 1 << 21
_FEW_NEIGHBOURS = 8


@dataclass(frozen=True)
class GraphParams:
    """Search settings. ``threshold`` is the cosine cutoff; the rest trade runtime for recall.

    Each k-means step fits at most ``fanout`` centroids on about 48 sampled vectors per centroid. A
    vector is assigned to ``overlap`` shards in a one-level tree, three times as many in a two-level
    tree, six times as many in a three-level tree, and so on.

    The recall audit compares every vector whose id is divisible by ``audit_every`` with all rows of
    the same label. If that selects fewer than ``audit_queries`` vectors, or fewer than one in
    ``audit_every``, additional vectors are sampled by hash.
    """

    threshold: float = 0.93
    overlap: int = 3
    shard_rows: int = 512
    fanout: int = 256
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_queries: int = 2000
    min_recall: float = 0.9
    audit_every: int = 50

    def __post_init__(self) -> None:
        sizes = self.overlap, self.shard_rows, self.degree, self.beam, self.audit_every
        if min(sizes) < 1 or self.fanout < 2:
            raise ValueError("sizes must be positive, and the fanout at least 2")

    @property
    def block_rows(self) -> int:
        """Row count above which a shard is split into blocks."""
        return 2 * self.shard_rows


def near_duplicates(
    embeddings: DataFrame, params: GraphParams = GraphParams()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each input row.

    Rows (``vec_id, embedding, label``) are linked if they have the same label and dimension and
    their cosine similarity is at least the threshold. A row has no links if its id, label or vector
    is null, or if the vector is empty, zero or has a null or non-finite element. Duplicate rows are
    linked and share their id's component. Other columns are ignored. Empty input gives empty output.

    ``audited_recall`` is null if no audited vector links to a distinct vector. Raises ``DataError``
    if recall, over all audited vectors or over those with at most eight distinct neighbours, is
    still below ``min_recall`` after three progressively wider searches.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0) & col("vec_id").isNotNull()
    space = when(is_valid, concat(size(vector), lit(":"), col("label").cast("string")))
    rows = embeddings.select(
        col("vec_id").cast("bigint"), "embedding", space.alias("space")
    )
    key_hashes = [
        xxhash64(lit(seed), "space", "embedding").alias(seed) for seed in "ab"
    ]
    rows = rows.withColumn("key", struct(*key_hashes))
    points = rows.filter("space IS NOT NULL").groupBy("space", "key")
    points = points.agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        any_value("embedding").alias("embedding"),
        bool_or(col("vec_id") % params.audit_every == 0).alias("is_audited"),
        collect_salt_mask("vec_id"),
    )
    points = materialize(points.withColumn("id", monotonically_increasing_id()))
    exact = materialize(
        _find_exact_neighbours(_top_up_audit_sample(points, params), params.threshold)
    )
    points = points.drop("is_audited")

    for _ in range(_ATTEMPTS):
        shards, cluster_links = _split_dense_clusters(
            _assign_shards(points, params), params
        )
        links = materialize(
            _search(_build_shard_index(shards, points, params), params).union(
                cluster_links
            )
        )
        totals = links.groupBy("id").agg(F.sum("links").alias("links"))
        recall, worst_recall = _audit(exact, totals)
        if worst_recall is None or worst_recall >= params.min_recall:
            break
        params = replace(params, overlap=2 * params.overlap, beam=2 * params.beam)
    else:
        raise DataError(
            f"the search found only {worst_recall:.1%} of the audited links"
        )

    components = connected_components(links).withColumnRenamed("id", "first_id")
    summaries = points.join(totals, "id", "left").join(components, "first_id", "left")
    summaries = summaries.select(
        "key",
        "salts",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return join_group_summaries(
        rows.select("vec_id", "key"), summaries, ["key"], "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _assign_shards(points: DataFrame, params: GraphParams) -> DataFrame:
    """Return one row per vector and assigned ``cell`` in its space. ``crowd`` is the vector's
    nearest cell if the vector is within half the threshold angle of that cell's centroid.
    """
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    levels, overlap = _tree_shape(max_space_size, params)
    params = replace(params, overlap=overlap)
    rows = points.drop("key", "salts").selectExpr(
        "*", "0L AS cell", "bigint(NULL) AS crowd"
    )
    similarity_window = Window.partitionBy("id").orderBy(desc("closeness"), "cell")
    ranking_cols = {
        "rank": row_number().over(similarity_window),
        "crowd": first("crowd").over(similarity_window),
    }
    for level in range(levels):
        rows = _split_cells(rows, params, growth=1 if level else params.overlap)
        if level:
            rows = rows.withColumns(ranking_cols).filter(col("rank") <= params.overlap)
        rows = materialize(rows.drop("rank", "closeness"))
    return rows


def _tree_shape(num_vectors: int, params: GraphParams) -> tuple[int, int]:
    """Return the k-means tree depth and the number of cells per vector. Every level can separate a
    pair of neighbours, and cells get finer, so each level adds more overlap than the last.
    """
    levels, overlap = 0, params.overlap
    while num_vectors * overlap > params.shard_rows * params.fanout**levels:
        levels += 1
        overlap = params.overlap * levels * (levels + 1) // 2
    return levels, overlap


def _split_dense_clusters(
    rows: DataFrame, params: GraphParams
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``crowd`` set only for dense clusters larger than a block, and the links
    within those clusters in the output format of ``_search``."""
    clusters = rows.filter("crowd = cell").groupBy("space", "crowd")
    total_copies = F.sum("copies").alias("total")
    min_id = F.min("first_id").alias("first")
    clusters = clusters.agg(
        F.count("*").alias("size"), total_copies, min_id, collect_salt_mask("id")
    )
    large_clusters = clusters.filter(col("size") > params.block_rows).drop("size")
    rows = join_group_summaries(rows, large_clusters, ["space", "crowd"], "id", "left")
    rows = rows.withColumn("crowd", when(isnotnull("total"), col("crowd")))
    links = rows.filter("crowd = cell").selectExpr(
        "id", "total - copies", "first_id", "first"
    )
    return rows.drop("total", "first"), links


def _build_shard_index(
    shards: DataFrame, points: DataFrame, params: GraphParams
) -> DataFrame:
    """Return one row per vector and shard, with the vector's ``cells`` and merged neighbours."""
    placement_cols = ["cell", "crowd", "block", "others"]

    def build_adjacency_lists(block: pa.Table) -> pa.Table:
        block = block.sort_by([("first_id", "ascending"), ("id", "ascending")])
        vectors = _normalize_vectors(block).astype(np.float32)
        graph = proximity_graph.build_graph(
            vectors, params.degree, params.beam, params.alpha
        )
        ids = block["id"].to_numpy()
        neighbours = pa.array(
            [ids[row[row >= 0]] for row in graph], pa.list_(pa.int64())
        )
        return block.select(["id", *placement_cols]).append_column(
            "neighbours", neighbours
        )

    schema = (
        "".join(f"{name} bigint, " for name in ("id", *placement_cols))
        + "neighbours array<bigint>"
    )
    blocks = _assign_blocks(shards, params.block_rows).groupBy("space", "cell", "block")
    adjacency_lists = blocks.applyInArrow(build_adjacency_lists, schema).groupBy("id")
    merged = adjacency_lists.agg(
        collect_list(struct(*placement_cols)).alias("places"),
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
    )
    rows = (
        points.drop("key", "salts")
        .join(merged, "id")
        .withColumn("cells", col("places.cell"))
    )
    return rows.select("*", inline("places")).drop("places")


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add each row's ``block`` in its shard and ``others``, the number of leading blocks to compare
    it with. The largest dense cluster fills the trailing blocks, which need no mutual comparison.
    """
    shard_keys = ["space", "cell"]
    cluster_size = when(isnotnull("crowd"), col("size"))
    sizes = rows.groupBy(*shard_keys, "crowd").agg(
        F.count("*").alias("size"), collect_salt_mask("id")
    )
    sizes = sizes.groupBy(shard_keys).agg(
        F.sum("size").alias("size"),
        max_by("crowd", cluster_size).alias("main_crowd"),
        coalesce(F.max(cluster_size), lit(0)).alias("crowd_size"),
        bit_or("salts").alias("salts"),
    )
    sparse_blocks, dense_blocks = (
        ceil(expr(n) / block_rows) for n in ("size - crowd_size", "crowd_size")
    )
    in_main_cluster = col("crowd") == col("main_crowd")
    block_cols = {
        "block": when(
            in_main_cluster, sparse_blocks + _hash_bucket(dense_blocks)
        ).otherwise(_hash_bucket(sparse_blocks)),
        "others": when(in_main_cluster, sparse_blocks).otherwise(
            sparse_blocks + dense_blocks
        ),
    }
    return (
        join_group_summaries(rows, sizes, shard_keys, "id")
        .withColumns(block_cols)
        .filter("size > 1 AND others > 0")
    )


def _hash_bucket(count: Column) -> Column:
    return pmod(xxhash64("embedding", "cell"), count)


def _split_cells(rows: DataFrame, params: GraphParams, growth: int) -> DataFrame:
    """Split every cell with k-means and assign each vector to its nearest child cells."""
    passthrough_schema = rows.drop("cell", "crowd").schema
    schema = rows.withColumn("closeness", lit(0.0)).schema.simpleString()
    dense_threshold = math.sqrt((1 + params.threshold) / 2) + 1e-9
    num_centroids = least(
        ceil(col("size") * growth / params.shard_rows), lit(params.fanout)
    )
    num_centroids = when(col("size") > params.shard_rows, num_centroids).otherwise(1)
    sizes = rows.groupBy("space", "cell").agg(
        F.count("*").alias("size"), collect_salt_mask("id")
    )
    num_blocks = ceil(col("size") / _ROWS_PER_ASSIGNMENT)
    rows = join_group_summaries(rows, sizes, ["space", "cell"], "id")
    rows = rows.withColumns(
        {
            "centres": num_centroids,
            "blocks": num_blocks,
            "block": _hash_bucket(num_blocks),
        }
    )

    def fit_kmeans(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("first_id", "ascending"), ("id", "ascending")])
        k = sample["centres"][0].as_py()
        centroids = proximity_graph.fit_centroids(_normalize_vectors(sample), k)
        cell = sample.select(["space", "cell", "blocks"]).slice(0, 1)
        return cell.append_column("fitted", pa.array([centroids.ravel()]))

    def assign_cells(block: pa.Table, model: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(block)
        centroids = pc.list_flatten(model["fitted"]).to_numpy()
        # Leave the cell unsplit if its sample is empty.
        centroids = centroids if len(centroids) else np.zeros(vectors.shape[1])
        similarity = vectors @ centroids.reshape(-1, vectors.shape[1]).T
        nearest = np.argsort(-similarity, axis=1, kind="stable")[:, : params.overlap]
        row_idx = np.arange(len(block)).repeat(nearest.shape[1])
        cell = (
            mix64(block["cell"].to_numpy() + 1).view(np.int64)[row_idx]
            + nearest.ravel()
        )
        nearest_cell = cell[:: nearest.shape[1]][row_idx]
        cluster_ids = pa.array(
            nearest_cell, mask=similarity.max(axis=1)[row_idx] < dense_threshold
        )
        assigned = (
            block.select(passthrough_schema.names)
            .take(row_idx)
            .append_column("cell", pa.array(cell))
        )
        assigned = assigned.append_column("crowd", cluster_ids)
        return assigned.append_column(
            "closeness", pa.array(similarity[row_idx, nearest.ravel()])
        )

    sample = rows.filter(
        _hash_bucket(col("size")) < col("centres") * _SAMPLE_PER_CENTRE
    )
    models = sample.groupBy("space", "cell").applyInArrow(
        fit_kmeans, "space string, cell bigint, blocks bigint, fitted array<double>"
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    models = materialize(models).withColumn("block", block_ids)
    keys = ("space", "cell", "block")
    return (
        rows.groupBy(*keys)
        .cogroup(models.groupBy(*keys))
        .applyInArrow(assign_cells, schema)
    )


def _search(rows: DataFrame, params: GraphParams) -> DataFrame:
    """Return the ``links`` count and a forest edge ``a, b`` per vector and tile (block pair)."""
    # Also expand nodes just out of range, since they often lead to nodes within range.
    expansion_threshold = params.threshold - max((1 - params.threshold) / 2, 1e-4)

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("first_id", "ascending"), ("id", "ascending")])
        query_idx, target_idx = (
            np.flatnonzero(pc.equal(tile["block"], block)) for block in key[2:]
        )
        normalized = _normalize_vectors(tile)
        is_linked = np.zeros((len(tile), len(tile)), bool)
        if len(query_idx) and len(target_idx):
            vectors = normalized.astype(np.float32)
            edges = _block_adjacency_matrix(tile.take(target_idx))
            queries = None if key[2] == key[3] else vectors[query_idx]
            candidates = proximity_graph.range_search(
                vectors[target_idx], edges, queries, expansion_threshold, params.beam
            )
            for query, hits in zip(query_idx, candidates):
                is_linked[query, target_idx[hits]] = (
                    normalized[target_idx[hits]] @ normalized[query] >= params.threshold
                )
        is_linked = (is_linked | is_linked.T) & ~_duplicate_pair_mask(tile)
        np.fill_diagonal(is_linked, False)
        src, dst = np.nonzero(is_linked)
        link_counts = np.bincount(
            src, tile["copies"].to_numpy()[dst], len(tile)
        ).astype(np.int64)
        roots = tile["first_id"].take(merge_labels(np.arange(len(tile)), src, dst))
        result = pa.table(
            {"id": tile["id"], "links": link_counts, "a": tile["first_id"], "b": roots}
        )
        return result.filter(link_counts > 0)

    rows = rows.withColumn("other", explode(sequence(lit(0), col("others") - 1)))
    tile_keys = {"asking": least("block", "other"), "asked": greatest("block", "other")}
    tiles = rows.withColumns(tile_keys).groupBy("space", "cell", "asking", "asked")
    return tiles.applyInArrow(
        search_tile, "id bigint, links bigint, a bigint, b bigint"
    )


def _block_adjacency_matrix(block: pa.Table) -> np.ndarray:
    """Return the boolean adjacency matrix of the merged graph, restricted to one block."""
    adjacency_lists = block["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency_lists.flatten(), block["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.zeros((len(block), len(block) + 1), bool)
    edges[adjacency_lists.value_parent_indices().to_numpy(), targets] = True
    return edges[:, :-1]


def _duplicate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs that are counted elsewhere: in their dense cluster, or in a
    shard with a lower cell id."""
    cell_lists = tile["cells"].combine_chunks()
    cells, cell_idx = np.unique(cell_lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(tile), len(cells)), np.float32)
    membership[cell_lists.value_parent_indices().to_numpy(), cell_idx] = 1
    prior_membership = membership[:, cells < tile["cell"][0].as_py()]
    cluster_ids = (
        tile["crowd"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return (prior_membership @ prior_membership.T > 0) | (
        cluster_ids[:, None] == cluster_ids
    ) & (cluster_ids >= 0)


def _audit(exact: DataFrame, totals: DataFrame) -> tuple[float | None, float | None]:
    """Return the mean recall of the audited vectors, and the minimum of that and the mean recall
    outside large groups. Large groups are easy to find and would mask missed pairs."""
    recall = coalesce("links", lit(0)) / col("true_links")
    sparse_recall = avg(when(col("neighbours") <= _FEW_NEIGHBOURS, recall))
    return (
        exact.join(totals, "id", "left")
        .agg(avg(recall), least(avg(recall), sparse_recall))
        .first()
    )


def _top_up_audit_sample(points: DataFrame, params: GraphParams) -> DataFrame:
    """Set ``is_audited`` on additional vectors if the id-based sample is too small."""
    num_points, num_audited = points.agg(F.count("*"), count_if("is_audited")).first()
    shortfall = (
        max(params.audit_queries, math.ceil(num_points / params.audit_every))
        - num_audited
    )
    is_sampled = pmod("key.a", lit(max(num_points - num_audited, 1))) < shortfall
    return points.withColumn("is_audited", col("is_audited") | is_sampled)


def _find_exact_neighbours(points: DataFrame, threshold: float) -> DataFrame:
    """Compute ``id, true_links, neighbours`` by brute force for audited vectors that have a link.
    Each query block is compared with each block in its space, which keeps task size bounded.
    """

    def count_links(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids = queries["id"].to_numpy()
        link_counts, neighbour_counts = np.zeros((2, len(ids)), np.int64)
        if len(queries) and len(rows):
            vectors = _normalize_vectors(queries)
            batch_size = max(_AUDIT_STEP_PAIRS // len(queries), 1)
            for start in range(0, len(rows), batch_size):
                batch = rows.slice(start, batch_size)
                is_linked = vectors @ _normalize_vectors(batch).T >= threshold
                is_linked &= ids[:, None] != batch["id"].to_numpy()
                link_counts += is_linked @ batch["copies"].to_numpy()
                neighbour_counts += is_linked.sum(axis=1)
        result = pa.table(
            {"id": ids, "true_links": link_counts, "neighbours": neighbour_counts}
        )
        return result.filter(link_counts > 0)

    def count_blocks(count: Column) -> Column:
        return ceil(count * F.max(size("embedding")) / _AUDIT_BLOCK_VALUES)

    def group_by_tile(
        rows: DataFrame, bucket_col: str, replica_col: str
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references, since both sides share a lineage.
        return rows.select(
            *[col(name).alias(name) for name in ("space", "id", "embedding", "copies")],
            pmod("key.b", bucket_col).alias(bucket_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        ).groupBy("space", "asking", "asked")

    block_counts = points.groupBy("space").agg(
        count_blocks(count_if("is_audited")).alias("asking"),
        count_blocks(F.count("*")).alias("asked"),
        collect_salt_mask("id"),
    )
    rows = join_group_summaries(
        points.drop("salts"), block_counts.filter("asking > 0"), ["space"], "id"
    )
    queries = group_by_tile(rows.filter("is_audited"), "asking", "asked")
    schema = "id bigint, true_links bigint, neighbours bigint"
    counts = queries.cogroup(group_by_tile(rows, "asked", "asking")).applyInArrow(
        count_links, schema
    )
    return counts.groupBy("id").agg(
        *[F.sum(name).alias(name) for name in ("true_links", "neighbours")]
    )


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, avoiding overflow."""
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().astype(float)
    vectors = vectors.reshape(len(rows), -1 if len(rows) else 1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
