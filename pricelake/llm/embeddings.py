"""Near-duplicate detection for embeddings, using an IVF-PQ index and exact cosine verification."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    from_list_array,
    from_string_array,
    to_list_array,
    to_string_array,
)
from pricelake.llm.components import connected_components, union_components
from pricelake.llm.joins import join_aggregate
from pricelake.llm.quantiser import Quantiser
from pricelake.storage.scratch import materialize

_CHUNK_ROWS = 512
_MIN_SAMPLE_PER_LIST = 8


def embedding_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    sample_rows: int = 32_768,
    tile_rows: int = 4096,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes (`vec_id`, `embedding`, `label`) and returns (`vec_id`, `n_links`, `component_id`, `kept`)
    for each input row. Vectors with the same label and dimension are linked if their cosine
    similarity, in double precision, is at least `min_cosine`. `n_links` counts the other directly
    linked vectors, `component_id` is the component's minimum id, and `kept` flags that vector.

    The index is trained on at most `sample_rows` vectors and contains every distinct vector. Each
    vector probes enough inverted lists to reach the target `recall` on its least similar matches.
    There are no false negatives within a list, because the search radius is widened by each code's
    quantisation error. Lists are partitioned into tiles of about `tile_rows` codes and as many
    queries. Tiles emit link counts and spanning forests rather than individual pairs.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    a null or non-finite element. Each id must identify a single vector; duplicate rows are counted
    once but are all returned.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    keyed = _add_scope_and_dedup_key(embeddings)
    vectors = materialize(
        keyed.filter(F.col("vector_key").isNotNull())
        .groupBy("vector_key", "scope", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
    )
    matches = _find_similar_vectors(vectors, min_cosine, recall, sample_rows, tile_rows)
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    groups = vectors.join(link_counts, "node", "left").join(
        connected_components(matches), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    groups = groups.select("vector_key", "node", "root", n_links.alias("n_links"))

    # Use the id as the join key for invalid rows, to avoid skew on the null key.
    join_key = F.coalesce("vector_key", F.col("vec_id").cast("string"))
    component = F.coalesce("root", "node", "vec_id")
    return (
        keyed.select("vec_id", join_key.alias("vector_key"))
        .join(groups, "vector_key", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def _add_scope_and_dedup_key(embeddings: DataFrame) -> DataFrame:
    """Add the comparison `scope` (dimension and label) and, for valid rows, a deduplication key."""
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    scope = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    dedup_key = F.concat_ws(
        ":", scope, F.xxhash64(F.lit(0), vector), F.xxhash64(F.lit(1), vector)
    )
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        scope.alias("scope"),
        F.when(is_valid, dedup_key).alias("vector_key"),
    )


def _find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return one row per tile and linked `node`, with its tile-local `links` count and `root`."""
    schema = "node long, links long, root long"
    scope_counts = vectors.groupBy("scope", F.size("embedding").alias("width")).count()
    largest_scope = scope_counts.orderBy(F.desc("count"), "scope").first()
    if largest_scope is None:
        return vectors.sparkSession.createDataFrame([], schema)

    sample = vectors.filter(F.size("embedding") == largest_scope.width).orderBy(
        F.xxhash64("node")
    )
    sample = _l2_normalise(
        _to_scaled_matrix(sample.select("embedding").limit(sample_rows).toArrow())
    )
    n_lists = min(
        math.isqrt(largest_scope["count"]),
        math.ceil(len(sample) / _MIN_SAMPLE_PER_LIST),
    )
    quantiser = Quantiser.fit(sample, n_lists)
    probes = quantiser.sufficient_probes(sample, min_cosine, recall)

    vectors = vectors.drop("vector_key")
    index_schema = (
        f"{vectors.schema.toDDL()}, lists array<long>, code binary, error float"
    )
    index = materialize(
        vectors.mapInArrow(partial(_index_vectors, quantiser, probes), index_schema)
    )
    tile_keys = ("scope", "list", "code_part", "query_part")
    tiles = _assign_tiles(index, tile_rows).repartition(*tile_keys).groupBy(*tile_keys)
    return materialize(
        tiles.applyInArrow(lambda tile: _link_tile(tile, quantiser, min_cosine), schema)
    )


def _index_vectors(
    quantiser: Quantiser, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each vector's lists to probe, plus its PQ code and error for the nearest list."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            for indices in _iter_chunks(np.flatnonzero(dimensions == dimension)):
                chunk = batch.take(indices)
                offsets = np.arange(len(indices) + 1)
                vectors = _l2_normalise(_to_scaled_matrix(chunk))
                list_ids = quantiser.nearest_lists(vectors, probes)
                codes, errors = quantiser.encode(vectors, list_ids[:, 0])
                codes = to_string_array(codes.ravel(), offsets * codes.shape[1]).view(
                    pa.binary()
                )
                chunk = chunk.append_column(
                    "lists", to_list_array(list_ids.ravel(), offsets * probes)
                )
                yield chunk.append_column("code", codes).append_column(
                    "error", pa.array(errors)
                )


def _assign_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each inverted list into a grid, with each code-query pair in exactly one tile."""
    common_cols = ["scope", "node", "copies", "embedding"]
    codes = index.select(*common_cols, F.col("lists")[0].alias("list"), "code", "error")
    queries = index.select(*common_cols, F.explode("lists").alias("list"))
    entries = codes.unionByName(queries, allowMissingColumns=True)
    is_code = F.col("error").isNotNull()
    grid_sizes = entries.groupBy("scope", "list").agg(
        F.ceil(F.count_if(is_code) / tile_rows).alias("code_parts"),
        F.ceil(F.count_if(~is_code) / tile_rows).alias("query_parts"),
    )

    def explode_buckets(count_col: str, use_hash: Column) -> Column:
        bucket = F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))
        return F.explode(
            F.when(use_hash, bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        join_aggregate(
            entries, grid_sizes.filter(F.col("code_parts") > 0), ["scope", "list"]
        )
        .withColumn("code_part", explode_buckets("code_parts", is_code))
        .withColumn("query_part", explode_buckets("query_parts", ~is_code))
        .drop("code_parts", "query_parts")
    )


def _link_tile(tile: pa.Table, quantiser: Quantiser, min_cosine: float) -> pa.Table:
    """Match queries against codes with a greater id, so each pair is counted in only one tile."""
    vectors = _to_scaled_matrix(tile)
    copies = tile["copies"].to_numpy()
    norms = np.sqrt((vectors**2).sum(1))
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    is_code = tile["error"].is_valid().to_numpy()
    code_rows = np.flatnonzero(is_code)
    codes, _ = from_string_array(
        tile["code"].drop_null().combine_chunks().cast(pa.binary())
    )
    codes = codes.reshape(len(code_rows), len(quantiser.codebooks))
    radii = math.sqrt(2 - 2 * min_cosine) + tile["error"].drop_null().to_numpy()
    for query_rows in _iter_chunks(np.flatnonzero(~is_code)):
        is_candidate = quantiser.within(
            _l2_normalise(vectors[query_rows]), tile["list"][0].as_py(), codes, radii
        )
        is_candidate &= node_idx[code_rows, None] > node_idx[query_rows]
        rows = np.flatnonzero(is_candidate.any(1))
        columns = np.flatnonzero(is_candidate.any(0))
        code_idx = code_rows[rows]
        query_idx = query_rows[columns]
        cosines = (
            vectors[code_idx]
            @ vectors[query_idx].T
            / np.outer(norms[code_idx], norms[query_idx])
        )
        is_match = is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
        link_counts[node_idx[code_idx]] += is_match @ copies[query_idx]
        link_counts[node_idx[query_idx]] += copies[code_idx] @ is_match
        rows, columns = np.nonzero(is_match)
        union_components(roots, node_idx[code_idx][rows], node_idx[query_idx][columns])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as float64, each scaled by a power of two to keep squares finite."""
    vectors = (
        from_list_array(batch["embedding"])[0]
        .reshape(len(batch), -1)
        .astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
