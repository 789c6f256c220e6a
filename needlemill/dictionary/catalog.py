"""Bucketed, sorted catalog tables for lookups in dictionaries too large to broadcast.

A join on a table's bucket key shuffles only the other side. The files are stored in
``<folder>/buckets/v<n>``, and each table version is registered as a uniquely named external table.
The views ``<name>_states``, ``<name>_transitions``, ``<name>_fail_links`` and ``<name>_outputs``
point to the latest version, so republishing never drops tables or deletes files. For a numbered
dictionary, the last view is ``<name>_output_links``.

All tables are bucketed by state. This co-locates a state's transitions, so the repeated state
value compresses well in the shuffle and on disk.
"""

import hashlib
import math
import re
from dataclasses import dataclass
from functools import partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from needlemill.dictionary.numbered import stored_kind
from needlemill.dictionary.tables import Dictionary, DictionaryTables, DictionaryLayout
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import prepare_lookup_table, hint_sort_merge
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import absolute_uri
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    latest_version_path,
    next_version_path,
)

# Marker written after the bucket count. Versions without it also bucket transitions by symbol.
BY_STATE = "by-state"
GROUPS_PER_BUCKET = 4
EXTERNAL_TABLE = """
CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet
CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets} BUCKETS LOCATION :location
"""


@dataclass(frozen=True)
class CatalogDictionary:
    """The catalog views of a published dictionary."""

    spark: SparkSession
    name: str
    n_buckets: int
    layout: DictionaryLayout = Dictionary.layout
    by_state: bool = True

    def __post_init__(self):
        if not re.fullmatch(r"(\w+\.)?\w+", self.name, re.ASCII):
            raise ValueError(
                f"{self.name!r} cannot name tables; use letters, digits and underscores"
            )

    @classmethod
    def publish(
        cls,
        dictionary: DictionaryTables,
        name: str,
        folder: str,
        n_buckets: int | None = None,
    ) -> Self:
        """Write a new version of the bucketed tables and point the views at it.

        Each bucket is processed by one task. The default count lets each be sorted in memory.
        """
        n_buckets = _choose_bucket_count(dictionary) if n_buckets is None else n_buckets
        spark = cls(dictionary.lists.sparkSession, name, n_buckets).spark
        path = next_version_path(spark, f"{folder}/buckets")

        def write_table(table: str, keys: list[str]) -> None:
            writer = getattr(dictionary, table).repartition(n_buckets, *keys).write
            writer.bucketBy(n_buckets, keys).sortBy(keys).saveAsTable(
                _table_name(spark, name, table, path),
                "parquet",
                path=_resolve_table_location(spark, table, path),
            )

        bucket_specs = _bucket_keys(dictionary.layout).items()
        run_concurrently(spark, *(partial(write_table, *spec) for spec in bucket_specs))
        bucket_metadata = lit(f"{n_buckets} {BY_STATE}")
        spark.range(0, 1, 1, 1).select(bucket_metadata).write.text(f"{path}/n_buckets")
        return cls.attach(spark, name, folder)

    @classmethod
    def attach(cls, spark: SparkSession, name: str, folder: str) -> Self:
        """Point the views at the latest version in ``folder``, even from another catalog.

        Raises:
            FileNotFoundError: if no version has been published.
        """
        path = latest_version_path(
            spark, f"{folder}/buckets", f"n_buckets/{SUCCESS_MARKER}"
        )
        count, *markers = spark.read.text(f"{path}/n_buckets").first()[0].split()
        n_buckets = int(count)
        layout = stored_kind(spark, path).layout
        attached = cls(spark, name, n_buckets, layout, BY_STATE in markers)
        for table, keys in _bucket_keys(layout, attached.by_state).items():
            table_name = _table_name(spark, name, table, path)
            ddl_args = {
                "name": table_name,
                "schema": layout.schemas[table],
                "keys": ", ".join(keys),
            }
            sql_params = {"location": _resolve_table_location(spark, table, path)}
            spark.sql(
                EXTERNAL_TABLE.format(n_buckets=n_buckets, **ddl_args), sql_params
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {name}_{table} AS SELECT * FROM {table_name}"
            )
        return attached

    def table(self, table: str) -> DataFrame:
        """Return the view for ``table`` as a DataFrame."""
        return self.spark.table(f"{self.name}_{table}")

    def answers(self, lookups: DataFrame) -> DataFrame:
        """Look up each distinct ``(set_id, state, symbol)`` once, without shuffling stored rows."""
        state_key = self.layout.state_key
        edge_key = self.layout.edge_key
        key = state_key if self.by_state else edge_key
        deduped = (
            lookups.select(self._question())
            .repartition(self.n_buckets, *key)
            .distinct()
        )

        def build_condition(name: str) -> Column:
            # Equality on a non-bucket column would add a join key and shuffle the stored table.
            requested = col(f"asked.{name}")
            stored = col(f"stored.{name}")
            return (
                requested == stored
                if name in key
                else requested.between(stored, stored)
            )

        transitions = hint_sort_merge(self.table("transitions")).alias("stored")
        joined = deduped.alias("asked").join(
            transitions, list(map(build_condition, edge_key)), "left"
        )
        joined = joined.select("asked.*", self.layout.target, "kind")
        states = self.table("states").select(*state_key, "accepting")
        return joined.join(hint_sort_merge(states), state_key, "left")

    def next_states(self, lookups: DataFrame) -> DataFrame:
        """Look up transitions like :func:`needlemill.dictionary.inspection.next_states`.

        A bucket cannot be split across tasks, so lookups are deduplicated to avoid hot-key skew.
        """
        key = {"_question": struct(self._question())}
        results = prepare_lookup_table(
            self.answers(lookups).withColumns(key).drop(*self.layout.edge_key)
        )
        joined = lookups.withColumns(key).join(results, "_question", "left")
        return joined.select(*lookups.columns, "accepting", self.layout.target, "kind")

    def _question(self) -> list[Column]:
        """Cast the lookup key to the stored types; a mismatch would shuffle the bucketed table."""
        stored = self.table("transitions").select(self.layout.edge_key)
        return [col(name).cast(dtype).alias(name) for name, dtype in stored.dtypes]


def _choose_bucket_count(dictionary: DictionaryTables) -> int:
    spark = dictionary.lists.sparkSession
    max_rows_per_bucket = GROUPS_PER_BUCKET * get_limits(spark).group_rows
    min_buckets = math.ceil(dictionary.transitions.count() / max_rows_per_bucket)
    return max(min_buckets, spark.sparkContext.defaultParallelism)


def _bucket_keys(
    layout: DictionaryLayout, by_state: bool = True
) -> dict[str, list[str]]:
    outputs_table = "outputs" if "outputs" in layout.schemas else "output_links"
    keys = dict.fromkeys(["states", "fail_links", outputs_table], layout.state_key)
    return keys | {"transitions": layout.state_key if by_state else layout.edge_key}


def _resolve_table_location(spark: SparkSession, table: str, path: str) -> str:
    """Return an absolute path; the catalog resolves relative paths against its warehouse."""
    return unquote(absolute_uri(spark, f"{path}/{table}"))


def _table_name(spark: SparkSession, name: str, table: str, path: str) -> str:
    digest = hashlib.sha256(
        _resolve_table_location(spark, table, path).encode()
    ).hexdigest()
    return f"{name}_{table}_{digest[:16]}"
