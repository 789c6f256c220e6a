"""Pattern search as a row-level UDF, for contexts where the query plan cannot be rewritten.

Examples are SQL statements and stateful streams. A UDF can neither split its text into rows nor
join, so a list exceeding ``broadcast_chars`` is stored sorted and binary searched instead of
compiled. A list exceeding ``index_bytes`` is sharded, and each worker scans its texts against one
shard at a time. This bounds memory use, but runtime grows with the number of shards;
:class:`~needlemill.operators.search.PatternSearch` has no such cost.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, arrow_udtf
from pyspark.sql.udtf import UserDefinedTableFunction

from needlemill.functions import scanning
from needlemill.operators.list_parts import ListParts
from needlemill.operators.patterns import distinct_patterns
from needlemill.plans.limits import get_limits

MAX_BUFFERED_BYTES = 64 * 1024 * 1024


class RowSearch:
    """A reusable search for one pattern list. Null, empty and duplicate patterns are dropped.

    Attributes:
        matches: an Arrow UDF that maps a text to an array of its ``(position, pattern)`` matches.
            Null text yields an empty array.
        overlap: same as ``PatternSearch.overlap``.
    """

    def __init__(self, patterns: DataFrame):
        patterns = distinct_patterns(patterns)
        length = F.length("pattern")
        n_chars, max_length = patterns.agg(F.sum(length), F.max(length)).first()
        load_shards, n_shards = _make_parts_loader(patterns, n_chars or 0)
        self._parts = load_shards
        self._gathered_bytes = MAX_BUFFERED_BYTES if n_shards > 1 else 0

        @arrow_udf(scanning.MATCHES.array_type)
        def find_in_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from scanning.scan_in_shards(texts, load_shards, n_shards)

        self.matches = find_in_row
        self.overlap = (max_length or 1) - 1

    def table_function(self, id_type: str = "bigint") -> UserDefinedTableFunction:
        """Return an Arrow UDTF that maps ``(id, text)`` rows to ``(id, position, pattern)`` rows.

        Matches are emitted as they are found. If the list has multiple shards, input rows are
        buffered first to amortize the cost of loading the shards. Ids may be null or duplicated.
        """
        load_shards = self._parts
        flush_threshold = self._gathered_bytes

        class FindInTable:
            def __init__(self):
                self._waiting, self._n_bytes = [], 0

            def eval(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
                if rows.num_columns != 2:
                    raise ValueError(
                        f"Expected an id and a text, not {rows.schema.names}"
                    )
                self._waiting.append(
                    (rows.column(0), rows.column(1).cast(pa.large_string()))
                )
                self._n_bytes += rows.nbytes
                if self._n_bytes >= flush_threshold:
                    yield from self.terminate()

            def terminate(self) -> Iterator[pa.RecordBatch]:
                if not self._waiting:
                    return
                ids, texts = map(pa.concat_arrays, zip(*self._waiting))
                self._waiting, self._n_bytes = [], 0
                for batch in scanning.iter_match_batches(texts, load_shards()):
                    yield batch.drop_columns("owner").add_column(
                        0, "id", ids.take(batch["owner"])
                    )

        schema = f"id {id_type}, position int, pattern string"
        return arrow_udtf(FindInTable, returnType=schema).asDeterministic()


def _make_parts_loader(
    patterns: DataFrame, n_chars: int
) -> tuple[Callable[[], Iterable[scanning.PatternShard]], int]:
    """Return a function that loads a list's shards on a worker, and the number of shards."""
    spark = patterns.sparkSession
    if n_chars <= get_limits(spark).broadcast_chars:
        broadcast_shard = spark.sparkContext.broadcast(
            scanning.make_pattern_shard(patterns.toArrow()["pattern"])
        )
        return lambda: [broadcast_shard.value], 1
    stored_shards = ListParts(patterns)
    return (
        lambda: filter(None, (shard.get() for shard in stored_shards)),
        stored_shards.n_parts,
    )
