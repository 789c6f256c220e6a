"""Remove byte ranges from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    size,
    struct,
    when,
)

from needlemill.functions.ragged import flat_lists, list_array, offsets_from_lengths
from needlemill.llm.buffers import binary_array, merge_spans, text_bytes
from needlemill.llm.frames import text_slices

SPAN_SCHEMA = "doc_id long, start int, end int"
RUNS_TYPE = "array<struct<start: int, end: int>>"


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Add the columns ``removed`` (the merged spans) and ``kept`` (the remaining bytes).

    Args:
        docs: rows with a unique ``doc_id`` and a ``text``. Only texts with spans are sent to Python.
        spans: ``(doc_id, start, end)`` as UTF-8 byte offsets, end exclusive. Spans may overlap.
    """
    result_df = _with_removal_result(docs.drop("kept"), spans, False)
    original_bytes = _text_as_binary()
    kept_bytes = when(size("removed.runs") > 0, col("removed.kept")).otherwise(
        original_bytes
    )
    return result_df.withColumns({"removed": col("removed.runs"), "kept": kept_bytes})


def remove_text_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Like :func:`remove_spans`, but remove whole characters from ``text``, preserving nulls."""
    kept_text = col("removed.kept").cast("string")
    text = when(size("removed.runs") > 0, kept_text).otherwise(col("text"))
    output_columns = {"removed": col("removed.runs"), "text": text}
    return _with_removal_result(docs, spans, True).withColumns(output_columns)


def _with_removal_result(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Add a ``removed`` struct column holding the ``kept`` bytes and the removed ``runs``."""

    @arrow_udf(f"kept binary, runs {RUNS_TYPE}")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = [
            _remove_spans_batch(texts[rows], span_lists[rows], whole_characters)
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("removed")
    )
    joined = docs.drop("removed").join(spans_by_doc.hint("merge"), "doc_id", "left")
    result = remove_spans_udf(
        when(col("removed").isNotNull(), _text_as_binary()), "removed"
    )
    # The explode prevents a downstream filter from evaluating the UDF a second time.
    return joined.withColumn("removed", explode_outer(array(result)))


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _remove_spans_batch(
    texts: pa.Array, span_lists: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = text_bytes(texts)
    spans, row_indices = flat_lists(span_lists)
    starts, ends = (
        field.to_numpy() + offsets[row_indices] for field in spans.flatten()
    )
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation[starts],
                ends + is_continuation[ends],
            )
    starts, ends, row_indices = merge_spans(starts, ends, row_indices)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_removed_before = offsets_from_lengths(ends - starts)[
        np.searchsorted(row_indices, np.arange(len(offsets)))
    ]
    merged_spans = pa.StructArray.from_arrays(
        [(bounds - offsets[row_indices]).astype(np.int32) for bounds in (starts, ends)],
        ["start", "end"],
    )
    kept_bytes = binary_array(data[keep_mask], offsets - n_removed_before)
    columns = [kept_bytes, list_array(merged_spans, row_indices, len(texts))]
    return pa.StructArray.from_arrays(columns, ["kept", "runs"])
