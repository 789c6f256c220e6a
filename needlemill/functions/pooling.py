"""Pre-aggregate match counts for one large list within each task, emitting one row per pattern.

With many short patterns, several matches start at nearly every position, so one row per text and
pattern would be far larger than the input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from needlemill.functions.ragged import run_offsets
from needlemill.functions.scanning import MATCHES_PER_BATCH, get_sorted_single_list

COUNTS_SCHEMA = "pattern string, n_matches bigint, _n_blocks bigint"


def compute_partial_counts(
    blocks: DataFrame, own_chars: int, broadcast_index: Broadcast, text_key: Column
) -> DataFrame:
    """Return partial counts of matches and matching blocks, as ``COUNTS_SCHEMA`` plus ``_text``.

    Args:
        broadcast_index: a broadcast :func:`~needlemill.functions.scanning.index_lists` of one list.
        text_key: null for blocks to aggregate together. Every other block gets its own rows, with
            this value as ``_text``.
    """

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = get_sorted_single_list(broadcast_index.value)
        n_matches, n_blocks = np.zeros((2, len(matcher.patterns)), np.int64)
        for texts, leads, text_keys in (batch.columns for batch in batches):
            has_key = np.asarray(text_keys.is_valid())
            for chunk, rows, starts, ids in matcher.occurrences(texts):
                rows += chunk.start
                rel_ends = starts + matcher.lengths[ids] - leads.to_numpy()[rows]
                pairs = np.sort(
                    (rows << 32 | ids)[(rel_ends > 0) & (rel_ends <= own_chars)]
                )
                runs = run_offsets(pairs)
                pairs, counts = pairs[runs[:-1]], np.diff(runs)
                rows, ids = pairs >> 32, pairs & 0xFFFFFFFF
                if (keyed := has_key[rows]).any():
                    arrays = (
                        matcher.patterns.take(ids[keyed]),
                        counts[keyed],
                        np.ones_like(ids[keyed]),
                    )
                    yield pa.record_batch(
                        [*arrays, text_keys.take(rows[keyed])], columns
                    )
                np.add.at(n_matches, ids[~keyed], counts[~keyed])
                np.add.at(n_blocks, ids[~keyed], 1)
        matched_ids = np.flatnonzero(n_matches)
        for offset in range(0, len(matched_ids), MATCHES_PER_BATCH):
            ids = matched_ids[offset : offset + MATCHES_PER_BATCH]
            arrays = matcher.patterns.take(ids), n_matches[ids], n_blocks[ids]
            null_keys = text_keys.take(pa.nulls(len(ids), pa.int32()))
            yield pa.record_batch([*arrays, null_keys], columns)

    input_df = blocks.select("text", "block_lead", text_key.alias("_text"))
    schema = StructType.fromDDL(COUNTS_SCHEMA).add(
        "_text", input_df.schema["_text"].dataType
    )
    columns = schema.names
    return input_df.mapInArrow(count_matches, schema)
