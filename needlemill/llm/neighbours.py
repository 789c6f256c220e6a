"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard.

The space is partitioned into *regions* around sampled pivots, and each region is sharded according
to its vector count. A query searches its own region first. The k-th distance found there determines
which other regions must be probed, and serves as the initial pruning bound for their trees.

Vectors are rows of ``(vec_id, embedding)``. A row is dropped if its id is null, or if its vector
is null, empty, all zero, or has a null or non-finite component. The remaining rows are deduplicated
by id, keeping the vector that sorts first. Vectors of different dimensions are never compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from needlemill.functions.ragged import list_array
from needlemill.llm.frames import deduplicate_by_id
from needlemill.llm.regions import CELLS_PER_STEP, Regions
from needlemill.llm.vantage_tree import TreeSearch, VantageTree, build_tree
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.storage import checkpointed

TREE_SCHEMA = "n_dims int, region long, shard long, ids binary, points binary, vantages binary, radii binary"
REGION = ["n_dims", "region"]
CELL = [*REGION, "shard", "block"]
SHARDS_PER_REGION = 2


def build_index(
    vectors: DataFrame, *, shard_vectors: int = 8_192, pivot_values: int = 1 << 20
) -> DataFrame:
    """Partition the vectors into shards, and return one row per shard with its tree and pivot.

    Each region is hash-partitioned by id, so the mean shard size stays within ``shard_vectors``
    even if the vectors are identical. The index is an ordinary DataFrame, which can be written and
    read back for later searches. Empty input gives an empty index, and searching it returns no rows.

    Args:
        pivot_values: the maximum total number of vector components in the broadcast pivot sample.
            Fewer pivots mean more shards per region; vectors of a dimension that has no pivot
            form a single region.
    """
    vectors = _filter_valid_vectors(vectors)
    pivots = checkpointed(
        _sample_pivots(vectors, SHARDS_PER_REGION * shard_vectors, pivot_values)
    )
    assigned = checkpointed(
        vectors.withColumn("region", _nearest_region(_broadcast_regions(pivots)))
    )
    with_counts = assigned.join(
        prepare_lookup_table(_part_counts(assigned, shard_vectors, "n_shards")), REGION
    )
    shards = with_counts.withColumn("shard", _hash_part("n_shards")).groupBy(
        *REGION, "shard"
    )
    trees = shards.applyInArrow(_index_shard, TREE_SCHEMA)
    return checkpointed(trees.join(broadcast(pivots), REGION, "left"))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    factor: float = 1.0,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    The queries routed to a region are run against its shards in blocks, and the per-shard top-k
    results are merged. The vector with the query's own id is excluded. ``score`` is the distance in
    double precision, and ties are broken by the smaller ``vec_id``.

    Args:
        factor: the approximation factor. 1 gives an exact search. Larger values prune more, and
            each distance is then at most ``factor`` times the true distance at that rank. Use
            :func:`recall` to measure the loss in accuracy.
    """
    if k < 1 or factor < 1:
        raise ValueError("Need k >= 1 and factor >= 1")

    def search_cell(trees: pa.Table, block: pa.Table) -> pa.Table:
        if len(trees) == 0 or len(block) == 0:
            return _neighbours_table(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            )
        tree = _read_tree(trees)
        points = _to_matrix(block["embedding"])
        query_ids = block["vec_id"].to_numpy()
        limits = block["limit"].to_numpy()
        result = TreeSearch(tree, query_ids, points, k, factor, limits)
        rows, ranks = np.nonzero(np.isfinite(result.distances))
        return _neighbours_table(
            query_ids[rows], result.ids[rows, ranks], result.distances[rows, ranks]
        )

    def search(probes: DataFrame) -> DataFrame:
        trees, blocks = _replicate_to_cells(index, probes, block_queries)
        cells = trees.groupBy(*CELL).cogroup(blocks.groupBy(*CELL))
        return cells.applyInArrow(
            search_cell, "query_id long, vec_id long, score double"
        )

    regions = _broadcast_regions(index.select(*REGION, "pivot").dropna().distinct())
    queries = checkpointed(
        _filter_valid_vectors(queries).withColumn("region", _nearest_region(regions))
    )
    initial_top_k = checkpointed(
        _best(search(queries.withColumn("limit", lit(np.inf))), k)
    )
    limits = (
        initial_top_k.where(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "limit")
    )
    with_limits = queries.join(limits.hint("merge"), "vec_id", "left").fillna(
        np.inf, "limit"
    )
    other_candidates = search(_expand_to_other_regions(with_limits, regions, factor))
    return _best(initial_top_k.drop("rank").unionByName(other_candidates), k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact ``(query_id, vec_id)`` pairs retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    pairs = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return pairs.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = deduplicate_by_id(df.where(is_valid), "vec_id", "embedding")
    return valid_vectors.withColumn("n_dims", size("embedding"))


def _sample_pivots(
    vectors: DataFrame, vectors_per_region: int, pivot_values: int
) -> DataFrame:
    """Sample pivots as ``(n_dims, region, pivot)``, using each pivot's id as its region id."""
    n_vectors, max_dims = vectors.agg(count("*"), F.max("n_dims")).first()
    n_pivots = min(-(-n_vectors // vectors_per_region), pivot_values // (max_dims or 1))
    sample_hash = xxhash64("vec_id", lit("pivot"))
    sampled = vectors.where(sample_hash % (n_vectors // (4 * n_pivots + 1) + 1) == 0)
    pivots = sampled.orderBy(sample_hash, "vec_id").limit(n_pivots)
    return pivots.select("n_dims", "vec_id", "embedding").toDF(*REGION, "pivot")


def _broadcast_regions(pivots: DataFrame) -> Broadcast:
    """Broadcast the regions, keyed by vector dimension."""
    table = pivots.toArrow().sort_by("region")
    ids = table["region"].to_numpy()
    groups = _group_by_dimension(table["pivot"].combine_chunks())
    regions = {n_dims: Regions(ids[rows], points) for n_dims, rows, points in groups}
    return pivots.sparkSession.sparkContext.broadcast(regions)


def _nearest_region(regions: Broadcast) -> Column:
    @arrow_udf("long")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        region_ids = np.zeros(len(embeddings), np.int64)
        for n_dims, rows, points in _group_by_dimension(embeddings):
            if n_dims in regions.value:
                region_ids[rows] = regions.value[n_dims].homes(points)
        return pa.array(region_ids)

    return assign_region("embedding")


def _expand_to_other_regions(
    queries: DataFrame, regions: Broadcast, factor: float
) -> DataFrame:
    """Replicate each query to the other regions that its ``limit`` does not prune."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = (
            CELLS_PER_STEP
            // sum((len(group.ids) for group in regions.value.values()), 1)
            + 1
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _with_regions(
                    batch[start : start + chunk_size], regions.value, factor
                )

    schema = queries.withColumn("regions", lit(None).cast("array<long>")).schema
    routed = checkpointed(queries.mapInArrow(route_queries, schema))
    other_regions = array_remove("regions", col("region"))
    return routed.withColumn("region", explode(other_regions)).drop("regions")


def _with_regions(
    queries: pa.RecordBatch, regions: dict[int, Regions], factor: float
) -> pa.RecordBatch:
    search_radii = queries["limit"].to_numpy() / factor
    probes = [np.empty((2, 0), np.int64)]
    for n_dims, rows, points in _group_by_dimension(queries["embedding"]):
        if n_dims in regions:
            point_indices, region_ids = regions[n_dims].within(
                points, search_radii[rows]
            )
            probes.append(np.stack([rows[point_indices], region_ids]))
    query_indices, region_ids = np.hstack(probes)
    order = np.argsort(query_indices, kind="stable")
    region_lists = list_array(
        pa.array(region_ids[order]), query_indices[order], len(queries)
    )
    return queries.append_column("regions", region_lists)


def _replicate_to_cells(
    index: DataFrame, probes: DataFrame, block_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Within each region, replicate each tree to every query block and each query to every shard."""
    n_shards = index.groupBy(*REGION).agg((F.max("shard") + 1).alias("n_shards"))
    counts = prepare_lookup_table(
        _part_counts(probes, block_queries, "n_blocks").join(n_shards, REGION)
    )
    trees = index.join(counts, REGION).withColumn("block", _explode_parts("n_blocks"))
    blocks = probes.join(counts, REGION).withColumn("shard", _explode_parts("n_shards"))
    blocks = blocks.withColumn("block", _hash_part("n_blocks"))
    return trees.drop("n_blocks", "n_shards", "pivot"), blocks.drop(
        "n_blocks", "n_shards"
    )


def _part_counts(df: DataFrame, rows_per_part: int, count_col: str) -> DataFrame:
    return df.groupBy(*REGION).agg(ceil(count("*") / rows_per_part).alias(count_col))


def _hash_part(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_parts(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with its row indices and their vectors as a matrix."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for n_dims in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n_dims)
        yield n_dims, rows, _to_matrix(embeddings.take(rows))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def _index_shard(shard: pa.Table) -> pa.Table:
    tree = build_tree(shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"]))
    arrays = {name: [values.tobytes()] for name, values in tree._asdict().items()}
    return pa.table({name: shard[name][:1] for name in (*REGION, "shard")} | arrays)


def _read_tree(trees: pa.Table) -> VantageTree:
    (row,) = trees.to_pylist()
    points, vantages = (
        np.frombuffer(row[name]).reshape(-1, row["n_dims"])
        for name in ("points", "vantages")
    )
    ids = np.frombuffer(row["ids"], np.int64)
    radii = np.frombuffer(row["radii"])
    return VantageTree(ids, points, vantages, radii)


def _neighbours_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
