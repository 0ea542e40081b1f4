"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, as its upper bitmaps would be saturated.
Spark therefore first assigns documents to blocks such that every similar pair shares a block, and
builds a tree for each:

1. A fixed number of hashed counters gives a global shingle ordering, rarest first.
2. Similar sets must share shingles within their first fifth in that order (the prefix filter of
   Chaudhuri et al., 2006). Each shared shingle yields a blocking key: the minimum id of the
   documents that have it. Identical sets are deduplicated, and near-duplicates repeatedly map to
   the same few blocks.
3. Blocks are partitioned into tiles of bounded size. Each tile's tree emits a spanning forest of
   its links rather than all pairs, and connected components merges the forests.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    to_list_array,
)
from pricelake.llm.components import connected_components
from pricelake.llm.joins import join_ids, join_aggregate, semi_join_ids, anti_join_ids
from pricelake.llm.shingles import shingle_sets
from pricelake.llm.signature_tree import SignatureTree
from pricelake.llm.texts import (
    select_id_and_text,
    map_texts,
    slice_batches,
    get_text_array,
)
from pricelake.storage.scratch import materialize

_COUNTER_BITS = 20
_COUNTER_SHIFT = np.uint64(64 - _COUNTER_BITS)
_COUNTER_STRIPES = 1024
# The prefix length and the required overlap both grow by one per this many shingles. This filters
# out pairs of documents that share only a stock phrase.
_SHINGLES_PER_SURPLUS = 32
# Fixed overhead added to each set's shingle count, which bounds the number of sets per tile.
_SET_WEIGHT = 100


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Takes (`doc_id`, `text`) and returns (`doc_id`, `n_shingles`, `component_id`) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes the set of its
    distinct shingles of `width` words, or a single shingle if it has fewer words; shingles are
    compared by 64-bit hashes. Two documents are linked when their intersection is at least
    `percent` percent of their union, and `component_id` is the component's minimum id. A task holds
    about twice `tile_shingles` shingles at a time, or two documents if they are longer.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are not
    linked either, and get a null component. Each id must identify a single text; duplicate rows are
    all returned.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    documents = select_id_and_text(documents)
    profile_texts = partial(
        _profile_shingle_sets, _Rarity.of(documents, width), width, percent
    )
    profile_schema = "n_shingles long, sum_a long, sum_b long, prefix array<long>"
    profiles = materialize(map_texts(documents, profile_texts, profile_schema))

    is_valid = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    dedup_keys = ["n_shingles", "sum_a", "sum_b"]
    valid_profiles = profiles.filter(is_valid)
    distinct_sets = materialize(
        valid_profiles.groupBy(dedup_keys).agg(F.min("doc_id").alias("node"))
    )
    members = _assign_blocks(valid_profiles, distinct_sets, percent)
    roots = _link_blocks(members, documents, width, percent, tile_shingles)

    set_roots = distinct_sets.join(roots, "node", "left").select(
        *dedup_keys, _root_or_self().alias("root")
    )
    component = F.when(is_valid, F.col("root")).otherwise(F.col("doc_id"))
    labelled = profiles.join(set_roots, dedup_keys, "left")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Repeated rows are deduplicated. Rows without words are kept, and rows with a null id are dropped.
    """
    components = jaccard_components(documents, width, percent)
    row_counts = components.groupBy("doc_id", "component_id").count()
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = materialize(row_counts.filter(~is_canonical | (F.col("count") > 1)))
    repeated_docs = semi_join_ids(
        documents, duplicates.filter(is_canonical).select("doc_id")
    )
    unique_docs = anti_join_ids(documents, duplicates.select("doc_id"))
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


@dataclass(frozen=True)
class _Rarity:
    """A global ordering of shingles by approximate frequency, estimated with hashed counters.

    The join is exact under any consistent ordering. This one keeps boilerplate out of the prefixes.
    """

    ranks: np.ndarray
    n_shingles: int

    @classmethod
    def of(cls, documents: DataFrame, width: int) -> "_Rarity":
        def count_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros(1 << _COUNTER_BITS, np.int64)
            for batch in slice_batches(batches):
                hashes, _ = shingle_sets(get_text_array(batch), width)
                np.add.at(counters, (hashes >> _COUNTER_SHIFT).view(np.int64), 1)
            yield _counters_to_stripes(counters.reshape(_COUNTER_STRIPES, -1))

        schema = "stripe long, counters array<long>"
        partial_sums = (
            documents.select("text")
            .mapInArrow(count_shingles, schema)
            .repartition("stripe")
        )
        sums = partial_sums.mapInArrow(
            lambda batches: [_counters_to_stripes(_sum_counters(batches))], schema
        )
        counters = _sum_counters(sums.toArrow().to_batches()).ravel()
        ranks = np.argsort(np.argsort(counters, kind="stable"))
        return cls(ranks.astype(np.uint32), int(counters.sum()))

    def renumber(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash's leading bits, which index its counter, with that counter's rank."""
        counter_idx = hashes >> _COUNTER_SHIFT
        return hashes ^ (
            (counter_idx ^ self.ranks[counter_idx.view(np.int64)]) << _COUNTER_SHIFT
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes while keeping collisions, which only add candidates, rare in this corpus."""
        return hashes.view(np.int64) & (
            (1 << min(63, self.n_shingles.bit_length() + 12)) - 1
        )


def _counters_to_stripes(counters: np.ndarray) -> pa.RecordBatch:
    stripe_ids = np.flatnonzero(counters.any(1))
    counts = to_list_array(
        counters[stripe_ids].ravel(), np.arange(len(stripe_ids) + 1) * counters.shape[1]
    )
    return pa.record_batch({"stripe": stripe_ids, "counters": counts})


def _sum_counters(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counters = np.zeros(1 << _COUNTER_BITS, np.int64).reshape(_COUNTER_STRIPES, -1)
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counters"]):
            counters[stripe] += counts.values.to_numpy()
    return counters


def _profile_shingle_sets(
    rarity: _Rarity, width: int, percent: int, texts: pa.StringArray
) -> list:
    """Return each shingle set's size, two checksums that identify it, and its prefix."""
    hashes, offsets = shingle_sets(texts, width, rarity.renumber)
    sizes = np.diff(offsets)
    checksums = [
        reduce_rows(np.add, values, offsets).view(np.int64)
        for values in (hashes, mix64(hashes))
    ]
    max_unmatched = sizes * (100 - percent) // 100
    prefix_lengths = np.minimum(
        sizes, max_unmatched + 1 + sizes // _SHINGLES_PER_SURPLUS
    )
    prefixes = rarity.shorten(hashes[concat_ranges(offsets[:-1], prefix_lengths)])
    return [
        sizes,
        *checksums,
        to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
    ]


def _assign_blocks(
    profiles: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return (`block`, `node`, `weight`, `block_weight`) so that every similar pair shares a block.

    The prefix overlap of two similar sets exceeds the prefix extension of either set's smallest
    possible match. Each set can therefore skip that many of its most frequent prefix shingles and
    still retain the rarest shared one.
    """
    postings = profiles.select(
        F.col("doc_id").alias("node"), F.explode("prefix").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("uses"), F.min("node").alias("block")
    )
    shared_tokens = (
        join_aggregate(postings, token_stats.filter(F.col("uses") > 1), "token")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "token", "block"))).alias(
                "shared"
            )
        )
    )
    n_skipped = F.floor(F.col("n_shingles") * percent / (100 * _SHINGLES_PER_SURPLUS))
    n_required = F.greatest(F.size("shared") - n_skipped, F.lit(0)).cast("int")
    members = shared_tokens.join(distinct_sets, "node").select(
        F.explode(F.array_distinct(F.slice("shared.block", 1, n_required))).alias(
            "block"
        ),
        "node",
        (F.col("n_shingles") + _SET_WEIGHT).alias("weight"),
    )
    return _drop_contained_blocks(materialize(members))


def _drop_contained_blocks(members: DataFrame) -> DataFrame:
    """Add `block_weight`; drop singleton blocks and those whose sets share another heaviest block."""
    block_weights = members.groupBy("block").agg(F.sum("weight").alias("block_weight"))
    heaviest_block = F.max(F.struct("block_weight", "block")).over(
        Window.partitionBy("node")
    )["block"]
    members = join_aggregate(members, block_weights, "block").filter(
        "block_weight > weight"
    )
    members = materialize(members.withColumn("heaviest", heaviest_block))
    min_id = F.min("heaviest")
    max_id = F.max("heaviest")
    blocks = members.groupBy("block").agg(
        ((min_id < max_id) | (min_id == F.col("block"))).alias("needed")
    )
    retained_members = join_aggregate(
        members, blocks.filter("needed"), "block", "left_semi"
    )
    return materialize(retained_members.drop("heaviest"))


def _link_blocks(
    members: DataFrame,
    documents: DataFrame,
    width: int,
    percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Link similar sets within each block and return the connected components as (`node`, `root`).

    A block too large for one tile is first hash-partitioned twice with different seeds, and each
    bucket is self-joined. This takes linear time and connects large clusters of near-duplicates.
    A second pass then covers all remaining pairs exactly.
    """
    candidate_docs = semi_join_ids(documents, members.select("node"))
    shingles = map_texts(
        candidate_docs,
        lambda texts: [_build_shingle_lists(texts, width)],
        "shingles array<long>",
    )
    shingles = materialize(shingles.withColumnRenamed("doc_id", "node"))

    def build_forests(tiles: DataFrame) -> DataFrame:
        joined = join_ids(
            shingles, tiles.select("block", "tile", "node", "root"), "node"
        )
        grouped = joined.groupBy("block", "tile")
        return grouped.applyInArrow(
            lambda tile: _build_spanning_forest(tile, percent), "node long, root long"
        )

    n_buckets = F.ceil(F.col("block_weight") / tile_shingles)
    buckets = F.array_distinct(
        F.array(_hash_bucket(n_buckets, seed=0), _hash_bucket(n_buckets, seed=1))
    )
    initial_tiles = members.withColumns(
        {"tile": F.explode(buckets), "root": F.col("node")}
    )
    roots = connected_components(build_forests(initial_tiles))

    oversized_blocks = members.filter(n_buckets > 1)
    if oversized_blocks.isEmpty():
        return roots
    labelled = oversized_blocks.join(roots, "node", "left").withColumn(
        "root", _root_or_self()
    )
    tiles = _build_remaining_tiles(materialize(labelled), tile_shingles)
    return connected_components(roots.union(build_forests(tiles)))


def _build_remaining_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that cover every pair of sets in a block, except pairs within its core.

    The core is the block's largest component so far, by weight. Non-core buckets are numbered first.
    """
    weights = members.groupBy("block", "root").agg(F.sum("weight").alias("weight"))
    cores = weights.groupBy("block").agg(
        F.max(F.struct("weight", "root")).alias("core")
    )
    n_non_core = F.ceil((F.col("block_weight") - F.col("core.weight")) / tile_shingles)
    n_core = F.ceil(F.col("core.weight") / tile_shingles)
    in_core = F.col("root") == F.col("core.root")
    bucket = F.when(in_core, n_non_core + _hash_bucket(n_core, seed=2)).otherwise(
        _hash_bucket(n_non_core, seed=2)
    )
    n_paired_buckets = F.when(in_core, n_non_core).otherwise(n_non_core + n_core)
    return (
        join_aggregate(members, cores, "block")
        .filter(n_non_core > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_buckets - 1)))
        .withColumn(
            "tile",
            F.least(bucket, "other") * (n_non_core + n_core)
            + F.greatest(bucket, "other"),
        )
    )


def _root_or_self() -> Column:
    return F.coalesce("root", "node")


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_buckets)


def _build_shingle_lists(texts: pa.StringArray, width: int) -> pa.ListArray:
    hashes, offsets = shingle_sets(texts, width)
    return to_list_array(hashes.view(np.int64), offsets)


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return one edge per existing component that the tile merges into one with a smaller id."""
    old_roots = tile["root"].to_numpy()
    new_roots = SignatureTree(*from_list_array(tile["shingles"])).components(
        old_roots, percent
    )
    changed_idx = np.flatnonzero(new_roots != old_roots)
    nodes, first_idx = np.unique(old_roots[changed_idx], return_index=True)
    return pa.table({"node": nodes, "root": new_roots[changed_idx[first_idx]]})
