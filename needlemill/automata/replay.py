"""Run texts through saved automata exactly as stored, without correcting any errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from needlemill.automata.walks import traces
from needlemill.plans.joins import prepare_lookup_table, compute_salt_counts, with_salt
from needlemill.plans.partitioning import repartition_if_small

_TRACES_TYPE = "array<struct<stopped_at:int,final_state:int,accept_ends:array<int>>>"


def replay_texts(texts: DataFrame, key: str, automata: DataFrame) -> DataFrame:
    """Follow stored transitions from state 0 for each ``(key, automaton_id, text)``.

    Each automaton's texts are salted into batches of about ``salt_rows``. Its transition table is
    transferred and deserialized once per batch, while a hot automaton's batches are still
    distributed across the cluster.

    Returns:
        ``(key, stopped_at, final_state, accept_ends)``: the position of the first symbol without a
        transition (null if there is none), the last state reached, and the positions of the
        symbols that led into an accepting state.
    """
    texts = texts.where(col("text").isNotNull())
    salt_counts = prepare_lookup_table(compute_salt_counts(texts, ["automaton_id"]))
    batches = (
        with_salt(texts, salt_counts, ["automaton_id"], key)
        .groupBy("automaton_id", "salt")
        .agg(sort_array(collect_list(struct(key, "text"))).alias("bundle"))
    )
    graphs = automata.select(
        "automaton_id", "edges.state", "edges.symbol", "edges.to_state", "accepting"
    )
    trace_udf = arrow_udf(traces, _TRACES_TYPE)
    return (
        repartition_if_small(batches)
        .join(prepare_lookup_table(graphs), "automaton_id")
        .withColumn(
            "trace",
            trace_udf("bundle.text", "state", "symbol", "to_state", "accepting"),
        )
        .select(inline(arrays_zip(col("bundle")[key].alias(key), "trace")))
        .select(key, "trace.*")
    )
