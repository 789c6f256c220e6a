"""Mix sources to target weights by repeating and sampling whole documents."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from needlemill.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from needlemill.llm.frames import deduplicate_by_id, scratch_tables
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.ordered import with_row_number
from needlemill.plans.storage import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = docs.select(lit(0).alias("list"), col("source").cast("string")).distinct()
    numbered = with_row_number(sources, ["list"], [asc_nulls_last("source")], "number")
    weight = lit([float(value) for value in cycle])[(col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    most_repeats: float = 1.0,
    seed: int = 0,
    block_docs: int = 4_096,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Empty input returns no rows.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each source's
    target is capped at ``most_repeats`` times its size, and the excess is redistributed. A document
    gets ``target / source_size`` copies on average: the integer part is guaranteed, and the
    fractional part is sampled with the cube method, so that both the source's total size and its
    document count are on target.

    Each source is sampled in blocks, and the few undecided documents are merged into fewer blocks
    on each pass. The plan depends only on the rows and ``seed``, not on their partitioning.

    Args:
        docs: rows with ``doc_id`` and ``source``. Null is treated as its own source. Rows with a
            null id are dropped, and duplicate ids keep the row with the smallest size.
        size: a document's token or word count. Null and negative sizes are treated as 0, and such
            documents are never sampled.
        weights: ``(source, weight)``. Weights of duplicate sources are summed; a source without a
            positive weight has a target of 0.
        block_docs: the mean number of documents that one task samples together.

    Returns:
        ``doc_id, source, size, source_size, target``, then ``copies``, and ``taken``, which is
        ``copies`` times ``size``.
    """
    if min(budget, most_repeats) < 0 or block_docs < 2 * MAX_LANDING_UNITS:
        raise ValueError(
            f"Need budget, most_repeats >= 0 and block_docs >= {2 * MAX_LANDING_UNITS}"
        )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct(col("source").cast("string").alias("source")).alias("stratum")
    size = greatest(size.cast("long"), lit(0)).alias("size")
    weights = weights.groupBy(stratum).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )

    with scratch_tables(docs.sparkSession, "mix") as materialize:
        units = materialize(docs.select(col("doc_id").cast("long"), stratum, size))
        units = deduplicate_by_id(units, content="size")
        totals = F.sum("size").alias("source_size"), count("*").alias("n_docs")
        sources = units.groupBy("stratum").agg(*totals).join(weights, "stratum", "left")
        sources = materialize(
            sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        sources = sources.select(
            "stratum",
            "source_size",
            _target_size(sources, budget, float(most_repeats)).alias("target"),
            ceil(col("n_docs") / block_docs).alias("n_blocks"),
        )
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        units = units.join(hint_join_by_size(sources), "stratum").withColumns(
            {
                "sure": floor(rate),
                "probability": rate - floor(rate),
                "lot": shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1),
            }
        )
        max_blocks = sources.agg(F.max("n_blocks")).first()[0] or 1
        sampled = _round_probabilities(
            units, max_blocks, block_docs // MAX_LANDING_UNITS, materialize
        )
        copies = col("sure") + col("probability").cast("long")
        result_cols = copies.alias("copies"), (copies * col("size")).alias("taken")
        plan = sampled.select(
            "doc_id", "stratum.source", "size", "source_size", "target", *result_cols
        )
        return checkpointed(plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in the plan. Document ids must be unique."""
    selected = plan.where("copies > 0").select("doc_id", "copies")
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        selected.hint("merge"), "doc_id"
    )
    return joined.select(inline(array_repeat("row", col("copies").cast("int"))))


def _target_size(sources: DataFrame, budget: float, most_repeats: float) -> Column:
    """Compute target sizes, raising the size per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * most_repeats
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_size - most_repeats * capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return least(cap, weight * scale)
        scale = next_scale


def _round_probabilities(
    units: DataFrame, max_blocks: int, fan_in: int, materialize: Callable
) -> DataFrame:
    """Round every inclusion probability to 0 or 1, merging ``fan_in`` blocks after each pass."""
    is_decided = col("probability").isin(0.0, 1.0)
    decided_parts = []
    while True:
        blocks = units.withColumn("block", col("lot") % col("n_blocks"))
        sampled = blocks.groupBy("stratum", "block").applyInArrow(
            _sample_block, blocks.schema
        )
        if max_blocks == 1:
            return reduce(DataFrame.union, decided_parts, sampled)
        sampled = materialize(sampled)
        decided_parts.append(sampled.where(is_decided))
        units = sampled.where(~is_decided).withColumn(
            "n_blocks", ceil(col("n_blocks") / fan_in)
        )
        max_blocks = -(-max_blocks // fan_in)


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase, largest documents first, plus the landing phase on a source's final block."""
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("doc_id", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(float)
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng([block["lot"][0].as_py(), n_blocks])
    probabilities = run_flight_phase(block["probability"].to_numpy(), sizes, rng)
    if n_blocks == 1:
        probabilities = run_landing_phase(probabilities, sizes, rng)
    column_index = block.schema.get_field_index("probability")
    return block.set_column(column_index, "probability", [probabilities])
