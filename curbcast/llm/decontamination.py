"""Detect benchmark contamination in documents, using only Spark's built-in functions.

A document is contaminated if it contains at least a given fraction of an item's word shingles.
Jaccard similarity is low between a short item and a long document even when the item is included,
so the search uses containment instead:

1. Items are partitioned by size. An item's MinHash sketch is its smallest shingle hashes, which are
   a random sample of its shingles. Each partition's sketch size is chosen so that a contaminated
   document contains a sampled shingle with high probability. Boilerplate shared by many items, such
   as test instructions, is excluded from the sketch unless it can reach the threshold on its own.
2. A document's sketch is its hashes up to the largest one indexed by any partition whose items it
   could contain. It therefore includes all of the document's indexed hashes, whatever its length.
3. Candidate pairs whose sketches overlap are verified against their full shingles, as strings.

An item with fewer words than a shingle becomes a single narrower shingle. Each such width has its
own partition, and documents are also shingled at every width that occurs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbcast.llm.joins import (
    broadcast_if_small,
    full_salt_mask,
    join_group_summaries,
    bloom_prefilter,
    collect_salt_mask,
)
from curbcast.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIZE_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentParams:
    """Containment search settings. ``miss_rate`` bounds the false negative rate for items exactly
    at the threshold; fully contained items are always found. Shingles shared by more than
    ``template_items`` items are treated as boilerplate; that setting only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    miss_rate: float = 1e-6
    template_items: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and miss rate are shares"
            )

    def sketch_size(self, partition: int) -> int:
        """Return the sketch size for items whose shingle count rounds up to ``2 ** partition``."""
        size, num_hashes, miss_prob = 2**partition, 0, 1.0
        while miss_prob > self.miss_rate and num_hashes < size:
            miss_prob *= ((1 - self.threshold) * size - num_hashes) / (
                size - num_hashes
            )
            num_hashes += 1
        return num_hashes

    def least_shared(self, partition: int) -> int:
        """Return the minimum shingle count a document needs to match an item in the partition."""
        return math.floor(self.threshold * (2**partition // 2 + 1))


def find_contamination(
    docs: DataFrame, items: DataFrame, params: ContainmentParams = ContainmentParams()
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each item (``item_id, text``) in a document.

    Case and punctuation are ignored. An item with fewer words than a shingle matches every document
    that contains all its words consecutively. Null texts and texts without words match nothing.
    Results are deduplicated, a null id is treated like any other id, and other columns are ignored.
    Texts are never truncated, and the result is empty if either input is empty.
    """
    matches = _find_contaminated_pairs(docs, items, params).groupBy(
        col("suspect.doc_id").alias("doc_id"), "item_id"
    )
    return matches.agg(F.max("containment").alias("containment"))


def contamination_report(
    docs: DataFrame, items: DataFrame, params: ContainmentParams = ContainmentParams()
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, max_containment`` for each row of ``docs``."""
    matches = _find_contaminated_pairs(docs, items, params).groupBy("suspect")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("max_containment"),
    )
    report = docs.select(_document_key().alias("suspect")).join(
        matches, "suspect", "left"
    )
    return report.select(
        "suspect.doc_id",
        col("max_containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("max_containment", lit(0.0)).alias("max_containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, params: ContainmentParams = ContainmentParams()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_contaminated_pairs(docs, items, params).select("suspect").distinct()
    )
    return docs.join(
        contaminated_keys, _document_key() == contaminated_keys["suspect"], "anti"
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("variant"))


def _shingle_items(items: DataFrame, params: ContainmentParams) -> DataFrame:
    """Return ``item, width, shingles, hashes`` for each distinct item with at least one word."""

    def distinct_shingles(combine: Callable) -> Column:
        return array_distinct(_text_shingles([params.shingle_words], combine))

    items = items.select("item_id", "text").distinct()
    items = items.select(
        struct("item_id", xxhash64("text").alias("variant")).alias("item"),
        least(F.size(_words()), lit(params.shingle_words)).alias("width"),
        distinct_shingles(_join_words).alias("shingles"),
        sort_array(distinct_shingles(xxhash64)).alias("hashes"),
    )
    return materialize(items).filter(F.size("shingles") > 0)


def _widths(items: DataFrame, params: ContainmentParams) -> list[int]:
    """Return the distinct shingle widths of the items, in words."""
    return sorted(items.agg(collect_set("width")).first()[0]) or [params.shingle_words]


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, params: ContainmentParams
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    items = _shingle_items(items, params)
    candidates = materialize(_find_candidate_pairs(docs, items, params))

    item_shingles = items.select("item", "shingles", full_salt_mask())
    items_by_doc = join_group_summaries(
        candidates, item_shingles, ["item"], "suspect"
    ).groupBy("suspect")
    items_by_doc = items_by_doc.agg(
        collect_list(struct("item.item_id", "shingles")).alias("items")
    )
    candidate_keys = broadcast_if_small(candidates.select("suspect").distinct())
    candidate_docs = docs.select(_document_key().alias("suspect"), "text").join(
        candidate_keys, "suspect", "semi"
    )
    docs_with_items = candidate_docs.join(items_by_doc, "suspect")

    def score_item(item: Column, doc_shingles: Column) -> Column:
        containment = F.size(array_intersect(doc_shingles, item.shingles)) / F.size(
            item.shingles
        )
        return struct(item.item_id.alias("item_id"), containment.alias("containment"))

    shingles = _text_shingles(_widths(items, params), _join_words)
    scores = _evaluate_once(
        shingles,
        lambda doc_shingles: transform(
            "items", lambda item: score_item(item, doc_shingles)
        ),
    )
    scored_pairs = docs_with_items.select("suspect", inline(scores))
    return scored_pairs.filter(col("containment") >= params.threshold)


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, params: ContainmentParams
) -> DataFrame:
    """Return distinct document (``suspect``) and ``item`` key pairs whose sketches share a hash."""
    index = materialize(_build_item_sketches(items, params))
    max_hashes = sorted(
        index.groupBy("width", "partition").agg(F.max("hash")).collect()
    )
    widths = _widths(index, params)

    def build_doc_sketch(words: Column, width: int) -> Column:
        num_shingles = F.size(words) - width + 1
        partition_cutoffs = [
            when(num_shingles >= params.least_shared(p), max_hash)
            for w, p, max_hash in max_hashes
            if w == width
        ]
        cutoff = array_max(array(lit(None).cast("bigint"), *partition_cutoffs))
        hashes = _shingles(words, width, xxhash64)
        return _evaluate_once(
            cutoff, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
        )

    sketch = _evaluate_once(
        _words(), lambda words: concat(*[build_doc_sketch(words, w) for w in widths])
    )
    # Wrap in a generator so the text is hashed once per document rather than once per shingle.
    sketches = inline(
        array(struct(_document_key().alias("suspect"), sketch.alias("sketch")))
    )
    doc_hashes = docs.select(sketches).select(
        "suspect", explode("sketch").alias("hash")
    )
    index = index.select("hash", "item", full_salt_mask())
    candidates = join_group_summaries(
        bloom_prefilter(doc_hashes, index, "hash"), index, ["hash"], "suspect"
    )
    return candidates.select("suspect", "item").distinct()


def _build_item_sketches(items: DataFrame, params: ContainmentParams) -> DataFrame:
    """Return ``item, width, partition, hash`` for each hash in an item's sketch.

    A document that quotes a template should not become a candidate for every item that uses it.
    When the template alone cannot reach the threshold, a match needs item-specific shingles, so the
    sketch is sampled from those only, at the cost of a larger sketch.
    """
    item_hashes = items.select("item", explode("hashes").alias("hash"))
    hash_counts = item_hashes.groupBy("hash").agg(
        count("*").alias("items"), collect_salt_mask("item")
    )
    frequent_hashes = hash_counts.filter(col("items") > params.template_items)
    templates = join_group_summaries(
        item_hashes, frequent_hashes, ["hash"], "item"
    ).groupBy("item")
    items = items.join(
        templates.agg(collect_list("hash").alias("template")), "item", "left"
    )

    specific_hashes = array_except("hashes", "template")
    min_matches = ceil(params.threshold * F.size("hashes") - 1e-9) - array_size(
        "template"
    )
    full_recall_size = F.size(specific_hashes) - min_matches + 1
    probabilistic_size = ceil(
        math.log(params.miss_rate) / log1p(-min_matches / F.size(specific_hashes))
    )
    partition = ceil(log2(F.size("shingles"))).cast("int")
    sketch_sizes = lit([params.sketch_size(p) for p in range(_SIZE_PARTITIONS)])
    sketch = when(
        min_matches > 0,
        F.slice(
            specific_hashes, 1, least(full_recall_size, probabilistic_size).cast("int")
        ),
    )
    sketch = sketch.otherwise(F.slice("hashes", 1, sketch_sizes[partition]))
    hashes = explode(sketch).alias("hash")
    return items.select("item", "width", partition.alias("partition"), hashes)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _text_shingles(widths: list[int], combine: Callable) -> Column:
    """Return the shingles of ``text`` for all ``widths`` as a single array."""
    return _evaluate_once(
        _words(), lambda words: concat(*[_shingles(words, w, combine) for w in widths])
    )


def _shingles(words: Column, width: int, combine: Callable) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words. Out-of-range words are null,
    which both ``xxhash64`` and ``concat_ws`` skip."""

    def build_shingle(start: Column) -> Column:
        return combine(*[get(words, start + k) for k in range(width)])

    starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
    return when(F.size(words) > 0, transform(starts, build_shingle))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]
