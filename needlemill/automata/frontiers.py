"""Breadth-first search over ``(automaton_id, state, symbol, to_state)`` tables of any size.

No single row holds an entire graph. States are partitioned into blocks of ``bucket_rows``
consecutive IDs. In each iteration, every frontier block relaxes its internal edges from its
candidate distances, then propagates the improved distances to neighbouring blocks. Builders number
a pattern's states consecutively, so one iteration covers many levels. Distances only decrease,
which guarantees termination on cyclic graphs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from needlemill.automata.calls import STATE_KEY
from needlemill.automata.walks import relaxed_depths
from needlemill.plans.joins import hint_join_by_size, hint_sort_merge
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed, written

BLOCK_KEY = ["automaton_id", "block"]


def compute_state_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(automaton_id, state, depth)`` with each state's shortest distance from a root."""
    block_size = get_limits(edges.sparkSession).bucket_rows
    blocks = checkpointed(_build_edge_blocks(edges, block_size))
    candidates = _group_candidates_by_block(
        roots.withColumn("depth", lit(0)), block_size
    )
    visited = checkpointed(
        candidates.withColumn("depths", lit(None).cast("array<int>"))
    )
    while not (frontier := visited.where(col("offers").isNotNull())).isEmpty():
        relaxed = checkpointed(_relaxed(frontier, blocks))
        candidates = _group_candidates_by_block(
            relaxed.select("automaton_id", inline("offered")), block_size
        )
        inactive = visited.where(col("offers").isNull()).drop("offers")
        merged = inactive.unionByName(relaxed.drop("offered")).join(
            candidates, BLOCK_KEY, "full"
        )
        pending_candidates = when(exists("offers", _improves_depth), col("offers"))
        visited = written(merged.withColumn("offers", pending_candidates))
    depths = visited.select(
        *BLOCK_KEY, posexplode("depths").alias("place", "depth")
    ).dropna()
    state = (col("block") * block_size + col("place")).alias("state")
    return depths.select("automaton_id", state, "depth")


def number_edges_by_level(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Number edges like :func:`needlemill.automata.graphs.edges_by_level`, starting at ``roots``.

    Only states are sorted across the cluster. Edges are then numbered within each state.
    """
    edges = checkpointed(edges.select(*STATE_KEY, "symbol", "to_state"))
    edge_counts = edges.groupBy(STATE_KEY).agg(
        count("*").alias("n_edges"),
        count_if(expr("to_state != state")).alias("n_leaving"),
    )
    reachable = edge_counts.join(
        hint_sort_merge(compute_state_depths(edges, roots)), STATE_KEY
    )
    n_included = when(col("depth") > 0, col("n_edges")).otherwise(col("n_leaving"))
    offsets = with_preceding_aggregates(
        reachable, ["automaton_id"], ["depth", "state"], sums={"n_before": n_included}
    )
    included = edges.join(hint_sort_merge(offsets), STATE_KEY).where(
        "depth > 0 or to_state != state"
    )
    edge_rank = row_number().over(
        Window.partitionBy(STATE_KEY).orderBy("symbol", "to_state")
    )
    numbered = included.withColumn("edge_no", col("n_before") + edge_rank)
    depth = (col("depth") + 1).alias("depth")
    source = col("state").alias("from_state")
    return numbered.select(
        "automaton_id", "edge_no", depth, source, "symbol", "to_state"
    )


def find_shortest_words(
    edges: DataFrame, depths: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``(automaton_id, state, word)`` with the word along a shortest path to each target.

    Ties are broken at each state by the lowest predecessor state, then the smallest symbol.
    Unreachable states are omitted.

    Uses pointer jumping: every state stores a pointer to an ancestor and the symbols in between.
    Each iteration doubles the jump distance and prunes states that can no longer be referenced, so
    the cost of a long chain stays proportional to its size.
    """
    depth = col("depth")
    ancestor_depth = col("depth") - length("word")
    best_edge = F.min(struct("depth", "state", "symbol")).alias("entry")
    with_depth = edges.join(hint_sort_merge(depths), STATE_KEY)
    parents = with_depth.groupBy("automaton_id", col("to_state").alias("state")).agg(
        best_edge
    )
    target_flags = targets.select(*STATE_KEY, lit(True).alias("is_wanted"))
    initial_word = when(depth > 0, col("entry.symbol")).otherwise("")
    path_columns = {"up": col("entry.state"), "word": initial_word}
    with_parent = depths.join(hint_sort_merge(parents), STATE_KEY, "left")
    flagged = with_parent.join(hint_sort_merge(target_flags), STATE_KEY, "left")
    paths = checkpointed(flagged.withColumns(path_columns).drop("entry"))

    stride = 1
    max_depth = paths.where("is_wanted").agg(F.max(depth)).first()[0] or 0
    while stride < max_depth:
        stride *= 2
        ancestors = paths.where(depth % stride == stride // 2).select(
            *STATE_KEY, "up", "word"
        )
        ancestors = hint_sort_merge(
            ancestors.toDF("automaton_id", "up", "higher", "start")
        )
        active = paths.where(col("is_wanted") | (depth % stride == 0))
        jumped = active.where(ancestor_depth % stride != 0).join(
            ancestors, ["automaton_id", "up"]
        )
        jumped = jumped.withColumns(
            {"up": col("higher"), "word": concat("start", "word")}
        )
        paths = written(
            active.where(ancestor_depth % stride == 0).union(
                jumped.select(active.columns)
            )
        )
    return paths.where("is_wanted").select(*STATE_KEY, "word")


def _build_edge_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Group edges by source block into ``inner`` (intra-block) and ``outer`` (cross-block) arrays.

    Endpoints are block offsets, except for ``outer`` targets, which are state IDs.
    """
    block = range_bucket_id(col("state"), block_size)
    source = _block_offset("state", block_size).alias("source")
    is_inner = block == range_bucket_id(col("to_state"), block_size)
    inner = when(
        is_inner, struct(source, _block_offset("to_state", block_size).alias("target"))
    )
    outer = when(~is_inner, struct(source, col("to_state").cast("long").alias("state")))
    return edges.groupBy("automaton_id", block.alias("block")).agg(
        collect_set(inner).alias("inner"), collect_set(outer).alias("outer")
    )


def _group_candidates_by_block(candidates: DataFrame, block_size: int) -> DataFrame:
    """Collect candidate depths into one array per block.

    Pre-aggregate to the minimum depth per state, since most edges lead to a few shallow states.
    """
    min_depths = candidates.groupBy(STATE_KEY).agg(F.min("depth").alias("depth"))
    candidate_list = collect_list(
        struct(_block_offset("state", block_size).alias("place"), "depth")
    )
    block = range_bucket_id(col("state"), block_size).alias("block")
    return min_depths.groupBy("automaton_id", block).agg(candidate_list.alias("offers"))


def _improves_depth(offer: Column) -> Column:
    return coalesce(offer["depth"] < get("depths", offer["place"]), lit(True))


def _relaxed(frontier: DataFrame, blocks: DataFrame) -> DataFrame:
    """Relax the edges of each frontier block and return its updated ``depths``.

    ``offered`` holds the candidate depths that improved states propagate to other blocks.
    """
    active_blocks = blocks.join(
        hint_join_by_size(frontier.select(BLOCK_KEY)), BLOCK_KEY, "left_semi"
    )
    relax_udf = arrow_udf(relaxed_depths, "array<int>")
    new_depths = relax_udf(
        "depths", "offers.place", "offers.depth", "inner.source", "inner.target"
    )

    def has_improved(edge: Column) -> Column:
        return ~get("relaxed", edge["source"]).eqNullSafe(get("depths", edge["source"]))

    def build_candidate(edge: Column) -> Column:
        depth = get("relaxed", edge["source"]) + 1
        return struct(edge["state"].alias("state"), depth.alias("depth"))

    updated = frontier.join(
        hint_sort_merge(active_blocks), BLOCK_KEY, "left"
    ).withColumn("relaxed", new_depths)
    updated = updated.withColumn(
        "offered", transform(F.filter("outer", has_improved), build_candidate)
    )
    return updated.select(*BLOCK_KEY, col("relaxed").alias("depths"), "offered")


def _block_offset(state: str, block_size: int) -> Column:
    return pmod(state, lit(block_size)).cast("int")
