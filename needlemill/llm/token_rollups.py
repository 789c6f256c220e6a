"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from needlemill.llm.frames import text_slices, sanitize_text
from needlemill.llm.tokenizing import ENCODED_BYTES, broadcast_encoder
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable

KEY = ["doc_id", "tokenizer"]
GROUP = ["source", "lang", "tokenizer"]
COUNT_SCHEMA = (
    "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
)
TOTAL_SCHEMA = "cell struct<source: string, lang: string, tokenizer: string>, n_docs bigint, n_tokens bigint"


def token_count(
    spark: SparkSession, tokenizer_file: str, column: str = "text"
) -> Column:
    """Count the tokens in a text column, excluding special tokens. Null text counts as 0."""
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        offsets = (
            get_encoder().encode(texts[rows])[1]
            for rows in text_slices(texts, ENCODED_BYTES)
        )
        return pa.array(np.concatenate([np.diff(chunk) for chunk in offsets]))

    return count_tokens(sanitize_text(column))


def build_upserts(docs: DataFrame, tokenizer: str, n_tokens: Column) -> DataFrame:
    """Build change records that upsert documents for a tokenizer version."""
    value_cols = lit(tokenizer).alias("tokenizer"), n_tokens.cast("long").alias(
        "n_tokens"
    )
    return docs.select(
        "doc_id", "source", "lang", *value_cols, lit(False).alias("is_deleted")
    )


def build_deletes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Build delete records for a tokenizer version. Only the ``doc_id`` column is required."""
    null_cols = (lit(None).cast("string").alias(name) for name in ("source", "lang"))
    changes = build_upserts(docs.select("doc_id", *null_cols), tokenizer, lit(None))
    return changes.withColumn("is_deleted", lit(True))


@dataclass(frozen=True)
class TokenRollup:
    """Per-document token counts and their totals, as two single-writer tables in one directory.

    A batch is committed once its counts are written. The totals are then updated by signed deltas:
    each changed document's previous count is subtracted and its new count added. The cost is thus
    proportional to the batch size, no text is counted twice, and a document can change source or
    language. If a commit fails between the two steps, the next commit brings the totals up to date.
    """

    spark: SparkSession
    folder: str

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        Args:
            batch_id: a monotonically increasing id, such as the one from ``foreachBatch``.
            changes: records from :func:`build_upserts` and :func:`build_deletes`. Rows with a null
                ``doc_id`` or ``tokenizer`` are ignored, and a null count is treated as 0. Among
                changes to the same document and tokenizer, a delete takes precedence, then the
                highest count. Deletes of missing keys and empty batches are no-ops.

        Raises:
            ValueError: if a higher id was committed but this one was not, so the batch is out of
                order rather than a replay. Commit its changes under a new id.
        """
        is_new = not self._counts.has_merge(batch_id)
        if is_new and batch_id < (next_id := self._counts.next_number()):
            raise ValueError(
                f"Batch {batch_id} was never committed, and ids now start at {next_id}"
            )
        self._catch_up()
        if is_new:
            self._counts.write(_deduplicate_changes(changes), batch_id)
            self._catch_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_docs, n_tokens)`` for each non-empty group.

        A null source or language forms its own group. All totals are additive across groups.
        """
        return self._totals.read().select("cell.*", "n_docs", "n_tokens")

    def document_counts(self) -> DataFrame:
        """Return the current ``(doc_id, tokenizer, source, lang, n_tokens)`` rows."""
        return self._counts.read()

    def deltas(self, batch_id: int) -> DataFrame:
        """Return the net change that a committed batch made to each group's totals."""
        changes = self._counts.changes(batch_id)
        previous = self._counts.read(before=batch_id, among=changes.select(*KEY))
        upserts = (
            changes.where(~col("is_deleted"))
            .drop("is_deleted")
            .withColumn("sign", lit(1))
        )
        signed = upserts.unionByName(previous.withColumn("sign", lit(-1)))
        n_tokens = F.sum(col("sign") * col("n_tokens")).alias("n_tokens")
        return signed.groupBy(*GROUP).agg(F.sum("sign").alias("n_docs"), n_tokens)

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/counts", COUNT_SCHEMA, KEY)

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/totals", TOTAL_SCHEMA, ["cell"])

    def _catch_up(self) -> None:
        """Apply the deltas of the last committed batch to the totals, if not already applied."""
        batch_id = self._counts.next_number() - 1
        if batch_id < self._totals.next_number():
            return
        group_key = struct(*GROUP).alias("cell")
        deltas = checkpointed(
            self.deltas(batch_id).select(group_key, "n_docs", "n_tokens")
        )
        combined = deltas.unionByName(self._totals.read(among=deltas.select("cell")))
        sums = combined.groupBy("cell").agg(
            *(F.sum(c).alias(c) for c in ("n_docs", "n_tokens"))
        )
        self._totals.write(sums.withColumn("is_deleted", col("n_docs") == 0), batch_id)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    change = struct(
        coalesce("is_deleted", lit(False)).alias("is_deleted"),
        coalesce("n_tokens", lit(0)).alias("n_tokens"),
        "source",
        "lang",
    )
    deduplicated = (
        changes.dropna(subset=KEY).groupBy(*KEY).agg(F.max(change).alias("change"))
    )
    return deduplicated.select(*KEY, "change.*")
