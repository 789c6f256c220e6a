"""Partition the pairwise comparisons within MinHash buckets across tasks.

Each bucket is split into *blocks* of bounded weight, and each pair of blocks is a *tile* processed
by one task. The layouts here replicate a bucket's members across their tiles: each row gets its own
``block``, and the tile's two blocks as ``low`` and ``high``.

Small blocks increase parallelism, while large ones replicate fewer rows. Blocks therefore start at
a quarter of the maximum weight, and grow only once a bucket has ``AMPLE_BLOCKS`` of them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from needlemill.llm.minhash import ANY_BAND, SimilarityConfig

TILE = ["band", "bucket", "low", "high"]
SHINGLES_PER_PLACE = 1_024
ENVOYS_PER_BLOCK = 16
AMPLE_BLOCKS = 16
LEADER_ROUNDS = 2


def bucket_members(
    sketches: DataFrame, config: SimilarityConfig, block_docs: int, store: Callable
) -> DataFrame:
    """Return ``(bucket, doc_id, band, n_blocks)`` for buckets with more than one document."""
    band = explode(sequence(lit(0), lit(config.n_bands - 1)))
    band_width = config.band_values
    values = substring("signature", col("band") * band_width + 1, band_width)
    banded = sketches.withColumn("band", band).withColumn(
        "bucket", xxhash64("band", values)
    )
    n_blocks = _n_blocks(F.sum(_places()), count("*"), block_docs)
    sizes = banded.groupBy("bucket").agg(
        count("*").alias("n"), n_blocks.alias("n_blocks")
    )
    shared_buckets = store(sizes.where("n > 1").drop("n"))
    return banded.select("doc_id", "band", "bucket").join(
        shared_buckets.hint("merge"), "bucket"
    )


def family_buckets(crowded: DataFrame, block_docs: int, store: Callable) -> DataFrame:
    """Assign documents that collide in many bands to a single dedicated bucket.

    A few rounds of label propagation over the ``crowded`` buckets give each document the minimum
    reachable id as its leader. Documents with the same leader form a *family* if they have fewer
    pairs than collisions in these buckets. This does not imply that they are similar; any grouping
    produces the same edges.

    Returns:
        The columns of :func:`bucket_members`, with each family's minimum id as its ``bucket``.
    """
    min_leader = F.min("leader").alias("leader")
    memberships = crowded.select("bucket", "doc_id")
    labeled = memberships.withColumn("leader", col("doc_id"))
    for _ in range(LEADER_ROUNDS):
        candidates = crowded.join(
            store(labeled.groupBy("bucket").agg(min_leader)).hint("merge"), "bucket"
        )
        doc_leaders = store(candidates.groupBy("doc_id", "n_shingles").agg(min_leader))
        labeled = memberships.join(doc_leaders.hint("merge"), "doc_id")

    counts = labeled.groupBy("leader", "bucket").count()
    collisions = counts.groupBy("leader").agg(
        F.sum(F.pow("count", 2)).alias("n_meetings")
    )
    groups = doc_leaders.groupBy("leader").agg(
        F.min("doc_id").alias("bucket"),
        F.pow(count("*"), 2).alias("n_pairs"),
        _n_blocks(F.sum(_places()), count("*"), block_docs).alias("n_blocks"),
    )
    families = store(
        groups.join(collisions.hint("merge"), "leader").where("n_pairs < n_meetings")
    )
    members = doc_leaders.join(families.hint("merge"), "leader")
    return members.select("bucket", "doc_id", lit(ANY_BAND).alias("band"), "n_blocks")


def single_block_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign each block to its own diagonal tile, which fully covers a single-block bucket.

    In larger buckets, a few members of each block are also replicated to a random second block.
    This connects a family of similar texts at a cost that is linear in its size.
    """
    primary = _hash_salt(col("n_blocks"))
    second = _hash_salt(col("n_blocks"), "second")
    is_replicated = _hash_salt(lit(block_docs), "envoy") < ENVOYS_PER_BLOCK * _places()
    blocks = when(
        is_replicated & (primary != second), array(primary, second)
    ).otherwise(array(primary))
    assigned = members.withColumn("block", explode(blocks)).drop(
        "n_blocks", "n_shingles"
    )
    return assigned.withColumns({"low": col("block"), "high": col("block")})


def multi_class_buckets(members: DataFrame, block_docs: int) -> DataFrame:
    """Summarize the buckets that contain more than one ``class_id``.

    Returns:
        ``bucket``, its largest class by weight as ``main_class``, and the number of blocks needed
        for that class (``n_main``) and for all other classes (``n_rest``).
    """
    size_aggs = F.sum(_places()).alias("n_places"), count("*").alias("n")
    class_sizes = members.groupBy("bucket", "class_id").agg(*size_aggs)
    largest = F.max(struct("n_places", "n", "class_id"))
    n_rest = _n_blocks(
        F.sum("n_places") - largest.n_places, F.sum("n") - largest.n, block_docs
    )
    buckets = class_sizes.groupBy("bucket").agg(
        largest.class_id.alias("main_class"),
        _n_blocks(largest.n_places, largest.n, block_docs).alias("n_main"),
        n_rest.alias("n_rest"),
    )
    return buckets.where("n_rest > 0")


def without_main_class(members: DataFrame) -> DataFrame:
    """Convert ``n_blocks`` to the :func:`multi_class_buckets` schema, so all blocks are paired."""
    defaults = {"main_class": lit(None).cast("long"), "n_main": lit(0)}
    return members.withColumnRenamed("n_blocks", "n_rest").withColumns(defaults)


def tiles_across_classes(members: DataFrame) -> DataFrame:
    """Assign :func:`multi_class_buckets` members to tiles, skipping pairs within the main class."""
    n_main, n_rest = col("n_main"), col("n_rest")
    is_main = col("class_id") == col("main_class")
    block = when(is_main, n_rest + _hash_salt(n_main)).otherwise(_hash_salt(n_rest))
    n_tiles = when(is_main, n_rest).otherwise(n_rest + n_main)
    assigned = members.withColumn("block", block)
    assigned = assigned.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    return assigned.withColumns(tile_cols).drop(
        "other", "main_class", "n_main", "n_rest"
    )


def repartition_round_robin(tiles: DataFrame) -> DataFrame:
    """Assign a bucket's tiles to consecutive partitions to avoid skew from hash collisions."""
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low = col("low")
    high = col("high").cast("long")
    tile_index = when(low == high, -1 - low).otherwise(
        shiftright(high * (high - 1), 1) + low
    )
    partition_id = pmod(F.hash("band", "bucket") + tile_index, lit(n_partitions))
    return tiles.repartitionById(n_partitions, partition_id.cast("int"))


def _places() -> Column:
    return ceil(col("n_shingles") / SHINGLES_PER_PLACE)


def _n_blocks(total_weight: Column, n_docs: Column, block_docs: int) -> Column:
    n_full_blocks = total_weight / block_docs
    n_target_blocks = greatest(
        n_full_blocks, least(4 * n_full_blocks, lit(AMPLE_BLOCKS))
    )
    return least(ceil(n_target_blocks), n_docs).cast("int")


def _hash_salt(n_salts: Column, *seeds: str) -> Column:
    """Return a deterministic salt in ``[0, n_salts)``, hashed from the document, band and seeds."""
    return pmod(F.hash("doc_id", "band", *map(lit, seeds)), n_salts)
