"""Incrementally refresh stored pattern and match tables.

Each job compares its input with the stored state, so reruns are idempotent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from needlemill.functions.strings import is_filled
from needlemill.operators.patterns import (
    active_entries,
    distinct_patterns,
    latest_edits,
)
from needlemill.operators.search import PatternSearch, find_matches
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sources.tables import SCHEMAS
from needlemill.sources.text_files import filter_decodable, decode_files, undecodable

ENTRY_KEY = ["set_id", "pattern"]


class PatternRegistry:
    """A pattern table maintained from a change feed that may contain late or duplicate edits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.patterns = KeyedTable(
            spark,
            f"{folder}/patterns",
            "set_id bigint, pattern string, active boolean, last_edit_id bigint, "
            "last_edited_at timestamp_ntz, is_new boolean",
            ENTRY_KEY,
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["pattern_edits"], ["edit_id"]
        )

    def start(self, patterns: DataFrame) -> None:
        """Seed the table with the distinct valid patterns as active; a no-op if already seeded."""
        self.patterns.merge(
            active_entries(patterns).withColumn("is_new", lit(False)), number=0
        )

    def merge_edits(self, edits: DataFrame) -> None:
        """Upsert edits newer than the stored rows and quarantine edits that have no pattern."""
        invalid_edits = edits.where(~is_filled(col("pattern"))).distinct()
        existing = self.patterns.read(among=edits.select(*ENTRY_KEY).distinct())
        upserts = (
            latest_edits(edits)
            .join(existing.drop("active"), ENTRY_KEY, "left")
            .where(
                _is_later(("edited_at", "edit_id"), ("last_edited_at", "last_edit_id"))
            )
            .withColumns(
                {"last_edit_id": col("edit_id"), "last_edited_at": col("edited_at")}
            )
            .fillna(True, "is_new")
        )
        run_concurrently(
            edits.sparkSession,
            partial(self.quarantine.merge, invalid_edits),
            partial(self.patterns.merge, upserts),
        )


class ListMatches:
    """A match table for a fixed corpus, updated as each text's pattern list changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.matches = KeyedTable(
            spark,
            f"{folder}/matches",
            "set_id bigint, pattern string, doc_id bigint, position int",
            [*ENTRY_KEY, "doc_id", "position"],
        )
        self.searched = KeyedTable(
            spark,
            f"{folder}/searched_patterns",
            "set_id bigint, pattern string",
            ENTRY_KEY,
        )

    def refresh(self, texts: DataFrame, patterns: DataFrame) -> DataFrame:
        """Update the table to equal a full search of ``(doc_id, set_id, text)`` for ``patterns``.

        Searches only for new patterns, and only in texts with the same ``set_id``. Returns the
        delta as ``(doc_id, position, pattern, change)``; ``change`` is ``added`` or ``removed``.
        """
        batch_id = self.searched.next_number()
        requested = distinct_patterns(patterns, "set_id")
        searched = self.searched.read()
        self.searched.merge(
            upserts=requested.join(searched, ENTRY_KEY, "left_anti"),
            deletes=searched.join(requested, ENTRY_KEY, "left_anti"),
        )
        for pending_batch_id in range(self.matches.next_number(), batch_id + 1):
            self._follow(texts, pending_batch_id)
        change_type = when(col("is_deleted"), "removed").otherwise("added")
        return self.matches.changes(batch_id).select(
            "doc_id", "position", "pattern", change_type.alias("change")
        )

    def _follow(self, texts: DataFrame, number: int) -> None:
        """Apply one committed batch of pattern changes to the match table."""
        changes = self.searched.changes(number)
        is_removed = col("is_deleted")
        added = changes.where(~is_removed)
        removed = changes.where(is_removed).select(*ENTRY_KEY)
        set_ids = prepare_lookup_table(added.select("set_id").distinct())
        self.matches.merge(
            upserts=find_matches(
                texts.join(set_ids, "set_id", "left_semi"), added, by="set_id"
            ),
            deletes=self.matches.read(among=removed),
        )


class FileMatches:
    """A match table for the latest version of each ingested file."""

    def __init__(self, spark: SparkSession, folder: str, search: PatternSearch):
        self._search = search
        self.files = KeyedTable(
            spark,
            f"{folder}/files",
            "file_path string, file_id bigint, modified_at timestamp_ntz",
            ["file_path"],
        )
        self.matches = KeyedTable(
            spark,
            f"{folder}/matches",
            "file_path string, file_id bigint, position int, pattern string",
            ["file_path", "position", "pattern"],
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["text_files"], ["file_id"]
        )

    def deliver(self, incoming_files: DataFrame) -> None:
        """Ingest ``(file_id, file_path, content, modified_at)`` rows; null content is a deletion.

        A file is searched only if it is the new latest version of its path, and its matches replace
        the existing ones. Late-arriving older versions have no effect. Versions are committed last,
        so an interrupted batch is safe to retry.
        """
        latest_versions = incoming_files.groupBy("file_path").agg(
            F.max(struct("modified_at", "file_id")).alias("version")
        )
        existing = self.files.read(among=latest_versions.select("file_path"))
        upserts = checkpointed(
            latest_versions.select("file_path", "version.*")
            .join(
                existing.toDF("file_path", "stored_id", "stored_at"),
                "file_path",
                "left",
            )
            .where(_is_later(("modified_at", "file_id"), ("stored_at", "stored_id")))
        )
        changed = hint_join_by_size(upserts)
        decoded = decode_files(incoming_files)
        texts = filter_decodable(
            decoded.join(changed, "file_id", "left_semi"), "file_path", "file_id"
        )
        stale_matches = self.matches.read(among=upserts.select("file_path"))
        new_matches = self._search.matches(texts)
        run_concurrently(
            incoming_files.sparkSession,
            partial(self.quarantine.merge, undecodable(decoded)),
            partial(self.matches.merge, new_matches, stale_matches),
        )
        self.files.merge(upserts)


def _is_later(new_cols: tuple[str, str], stored_cols: tuple[str, str]) -> Column:
    """Check whether a (timestamp, ID) pair is newer than the stored pair, or none is stored."""
    return col(stored_cols[1]).isNull() | (struct(*new_cols) > struct(*stored_cols))
