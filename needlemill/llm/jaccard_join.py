"""Join documents on the Jaccard similarity of their word shingles.

1. Texts with identical words are deduplicated to one representative.
2. Representatives are bucketed by MinHash band, and the buckets are split into tiles of bounded
   weight (:mod:`tiles`). A large family of near-duplicates that produces oversized buckets in
   many bands is tiled only once.
3. Each tile's candidate pairs are pruned using only signatures (:func:`minhash.prune_pairs`).
4. Only the texts in the remaining pairs are shuffled to their tiles for exact verification.

Pairs are materialized only within a tile. Each tile outputs one row per document.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from needlemill.functions.ragged import bounded_slices, offsets_from_lengths, ranges
from needlemill.llm.buffers import binary_array, text_bytes
from needlemill.llm.components import connected_components, local_roots
from needlemill.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    scratch_tables,
    split_batches,
    sanitize_text,
    rebatch_by_key,
)
from needlemill.llm.minhash import (
    SimilarityConfig,
    pack_bands,
    exact_jaccard,
    prune_pairs,
    shingle_hashes,
    compute_signatures,
)
from needlemill.llm.tiles import (
    TILE,
    bucket_members,
    repartition_round_robin,
    multi_class_buckets,
    family_buckets,
    single_block_tiles,
    tiles_across_classes,
    without_main_class,
)
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed

SKETCH_SCHEMA = "doc_id long, content binary, n_shingles long, signature binary"
CANDIDATE_SCHEMA = (
    "band int, bucket long, low int, high int, "
    "doc_id long, n_copies long, slot int, partners binary"
)
DEGREE_SCHEMA = "node long, root long, n_links long"
PAIR_SCHEMA = "doc_id long, other_id long, jaccard double"
PAIRS_PER_STEP = 1 << 18


class _Links(NamedTuple):
    """A tile's documents, sorted by id, and their verified pairs as row indices."""

    doc_ids: np.ndarray
    n_copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_docs: int = 512
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for every document.

    Two documents are linked if they are similar. ``n_links`` is a document's degree, including
    links to its exact duplicates, and ``class_id`` is the minimum id in its connected component.
    Null and blank texts have no links. Rows with a null id are dropped, and the rest are
    deduplicated by id. Only ``doc_id`` and ``text`` are read. Empty input gives an empty result.

    Args:
        block_docs: the mean number of short documents in a full block; long documents count as
            several. Bounds task memory without affecting the result.
    """
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        join = _SimilarityJoin(docs, similarity, block_docs, store)
        tile_results = store(join.all_links(_links_to_degrees_and_roots, DEGREE_SCHEMA))
        degrees = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        members = join.documents(
            connected_components(_select_edges(tile_results), store), degrees
        )
        n_links = coalesce("n_links", lit(0)) + coalesce("n_copies", lit(1)) - 1
        return checkpointed(
            members.select("doc_id", "class_id", n_links.alias("n_links"))
        )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_docs: int = 512
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` with ``doc_id < other_id`` for every similar pair.

    Texts with identical words are deduplicated to the one with the minimum id. Otherwise this
    behaves like :func:`near_duplicate_classes`, whose output is not quadratic in class size.
    """
    with scratch_tables(docs.sparkSession, "similar-pairs") as store:
        join = _SimilarityJoin(docs, similarity, block_docs, store)
        return checkpointed(join.all_links(_links_to_pairs, PAIR_SCHEMA))


def class_ids(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_docs: int = 512
) -> DataFrame:
    """Return ``(doc_id, class_id)`` as in :func:`near_duplicate_classes`, without link counts.

    This allows skipping comparisons between texts already known to share a class, so the cost of
    a family of near-duplicates scales with its size rather than its number of links.
    """
    with scratch_tables(docs.sparkSession, "class-ids") as store:
        join = _SimilarityJoin(docs, similarity, block_docs, store)
        return checkpointed(join.documents(join.roots()).select("doc_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each class from :func:`class_ids`."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        class_ids(docs, similarity).where("doc_id != class_id").select("doc_id")
    )
    return docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")


class _SimilarityJoin:
    """Similarity self-join over a corpus's sketches and buckets, materialized with ``store``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_docs: int,
        store: Callable,
    ):
        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_sketches(batch, similarity) for batch in split_batches(batches))

        self._similarity = similarity
        self._block_docs = block_docs
        self._store = store
        self._texts = select_id_and_text(
            deduplicate_by_id(docs.select("doc_id", "text"))
        )
        valid_texts = repartition_if_small(self._texts).select(
            "doc_id", sanitize_text()
        )
        self._sketches = store(valid_texts.mapInArrow(compute_sketches, SKETCH_SCHEMA))
        non_empty = self._sketches.where("n_shingles > 0")
        aggs = F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
        self._folded = store(
            non_empty.groupBy("content", "n_shingles", "signature").agg(*aggs)
        )
        self._members = bucket_members(self._folded, similarity, block_docs, store)

    def all_links(self, output_fn: Callable, schema: str) -> DataFrame:
        """Find each link between representatives once and apply ``output_fn`` to each tile's links.

        Members of a family are compared in the family's own bucket. In band buckets they are
        treated as one class and compared only with documents outside the family.
        """
        store = self._store
        members = self._store(self._members)
        crowded = store(self._crowded(members))
        families = store(family_buckets(crowded, self._block_docs, store))
        classes = families.select("doc_id", "bucket")
        single_block = _with_class_id(members.where("n_blocks = 1"), classes)
        combined = single_block.unionByName(
            families.withColumn("class_id", col("doc_id"))
        )
        buckets = without_main_class(combined).unionByName(
            self._divided(crowded, classes)
        )
        tiles = tiles_across_classes(self._with(buckets, "n_copies", "signature"))
        return self._compare(tiles, output_fn, schema, differing="class_id")

    def roots(self) -> DataFrame:
        """Return ``(node, root)`` for each representative connected to one with a smaller id.

        Links within blocks give provisional classes. Only multi-block buckets can contain more
        links, and only links between different provisional classes can change the result.
        """
        store = self._store
        members = self._store(self._members)
        with_signatures = self._with(members, "n_copies", "signature", "n_shingles")
        tile_results = self._compare(
            single_block_tiles(with_signatures, self._block_docs),
            _links_to_degrees_and_roots,
        )
        roots = connected_components(_select_edges(tile_results), store)

        unresolved = store(self._divided(self._crowded(members), roots))
        if unresolved.isEmpty():
            return roots
        tiles = tiles_across_classes(self._with(unresolved, "n_copies", "signature"))
        tile_results = self._compare(
            tiles, _links_to_degrees_and_roots, differing="class_id"
        )
        return connected_components(roots.union(_select_edges(tile_results)), store)

    def documents(self, roots: DataFrame, *node_tables: DataFrame) -> DataFrame:
        """Add ``class_id`` to every document, joining ``node_tables`` on its representative."""
        nodes = self._folded.select("content", col("doc_id").alias("node"), "n_copies")
        for table in (roots, *node_tables):
            nodes = nodes.join(table, "node", "left")
        members = self._sketches.join(nodes, "content", "left")
        return members.withColumn("class_id", coalesce("root", "node", "doc_id"))

    def _with(self, members: DataFrame, *columns: str) -> DataFrame:
        return members.join(
            self._folded.select("doc_id", *columns).hint("merge"), "doc_id"
        )

    def _crowded(self, members: DataFrame) -> DataFrame:
        return self._with(members.where("n_blocks > 1").drop("n_blocks"), "n_shingles")

    def _divided(self, crowded: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the members of oversized buckets that contain more than one class."""
        members = self._store(_with_class_id(crowded, classes))
        multi_class = self._store(multi_class_buckets(members, self._block_docs))
        return members.drop("n_shingles").join(multi_class.hint("merge"), "bucket")

    def _compare(
        self,
        tiles: DataFrame,
        output_fn: Callable,
        schema: str = DEGREE_SCHEMA,
        differing: str = "doc_id",
    ) -> DataFrame:
        """Prune, then verify, each tile's pairs that differ in the ``differing`` column."""
        similarity = self._similarity

        def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_key(batches, TILE):
                yield _prune_candidates(batch, offsets, similarity, differing)

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _verify_candidates(batches, similarity, output_fn)

        tiles = repartition_round_robin(tiles).sortWithinPartitions(
            *TILE, "block", "doc_id"
        )
        candidates = tiles.mapInArrow(prune_tiles, CANDIDATE_SCHEMA)
        with_texts = candidates.join(self._texts.hint("merge"), "doc_id")
        with_texts = repartition_round_robin(
            with_texts.withColumn("text", sanitize_text())
        )
        return with_texts.sortWithinPartitions(*TILE, "doc_id").mapInArrow(
            verify_tiles, schema
        )


def _with_class_id(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` from an id-to-class mapping, defaulting to the document's own id."""
    joined = members.join(
        classes.toDF("doc_id", "class_id").hint("merge"), "doc_id", "left"
    )
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _select_edges(tile_results: DataFrame) -> DataFrame:
    return tile_results.where("root < node").select("node", "root")


def _sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    hashes, offsets = shingle_hashes(batch["text"], similarity.n_words)
    signatures = compute_signatures(hashes, offsets, similarity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "content": pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
            ),
            "n_shingles": np.diff(offsets),
            "signature": binary_array(
                signatures, np.arange(len(offsets)) * signatures.shape[1]
            ),
        }
    )


def _prune_candidates(
    tiles: pa.RecordBatch,
    offsets: np.ndarray,
    similarity: SimilarityConfig,
    differing: str,
) -> pa.RecordBatch:
    """Return the rows in pairs that pass pruning, each with the slots of its later partners."""
    rows = np.arange(len(tiles))
    sizes = np.diff(offsets)
    tile_starts = np.repeat(offsets[:-1], sizes)
    tile_ends = np.repeat(offsets[1:], sizes)
    blocks, lows, highs = (tiles[name].to_numpy() for name in ("block", "low", "high"))
    n_low = np.repeat(
        np.add.reduceat(blocks == lows, offsets[:-1], dtype=np.int64), sizes
    )
    first_partners = np.where(lows == highs, rows + 1, tile_starts + n_low)
    n_partners = np.where(blocks == lows, tile_ends - first_partners, 0)

    packed_bands = pack_bands(text_bytes(tiles["signature"])[0], similarity)
    bands = tiles["band"].to_numpy()
    labels = tiles[differing].to_numpy()
    n_candidates = np.zeros_like(rows)
    is_partner = np.zeros(len(rows), bool)
    partners = []
    for chunk in bounded_slices(n_partners, PAIRS_PER_STEP):
        left = np.repeat(rows[chunk], n_partners[chunk])
        right = ranges(first_partners[chunk], n_partners[chunk])
        differs = labels[left] != labels[right]
        left, right = prune_pairs(
            left[differs], right[differs], packed_bands, bands, similarity
        )
        n_candidates += np.bincount(left, minlength=len(rows))
        is_partner[right] = True
        partners.append((right - tile_starts[right]).astype(np.int32))
    partner_slots = binary_array(
        np.concatenate(partners), 4 * offsets_from_lengths(n_candidates)
    )
    result = tiles.select([*TILE, "doc_id", "n_copies"])
    result = result.append_column("slot", pa.array(rows - tile_starts, pa.int32()))
    return result.append_column("partners", partner_slots).filter(
        is_partner | (n_candidates > 0)
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    output_fn: Callable[[_Links], dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for tiles, offsets in rebatch_by_key(batches, TILE):
        results = [
            output_fn(_compute_links(tiles[a:b], similarity))
            for a, b in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {name: np.concatenate([r[name] for r in results]) for name in results[0]}
        )


def _compute_links(tile: pa.RecordBatch, similarity: SimilarityConfig) -> _Links:
    partners, offsets = text_bytes(tile["partners"])
    slots = tile["slot"].to_numpy()
    slot_to_row = np.zeros(slots.max() + 1, np.int64)
    slot_to_row[slots] = np.arange(len(tile))
    left = np.repeat(np.arange(len(tile)), np.diff(offsets) // 4)
    right = slot_to_row[partners.view(np.int32)]
    jaccard = exact_jaccard(tile["text"], left, right, similarity.n_words)
    is_similar = jaccard >= similarity.threshold
    doc_ids = tile["doc_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    return _Links(
        doc_ids, n_copies, left[is_similar], right[is_similar], jaccard[is_similar]
    )


def _links_to_degrees_and_roots(links: _Links) -> dict[str, np.ndarray]:
    n_links = np.zeros(len(links.doc_ids), np.int64)
    np.add.at(n_links, links.left, links.n_copies[links.right])
    np.add.at(n_links, links.right, links.n_copies[links.left])
    roots = links.doc_ids[local_roots(len(n_links), links.left, links.right)]
    linked = n_links > 0
    return {
        "node": links.doc_ids[linked],
        "root": roots[linked],
        "n_links": n_links[linked],
    }


def _links_to_pairs(links: _Links) -> dict[str, np.ndarray]:
    min_ids, max_ids = np.sort(
        links.doc_ids[np.stack([links.left, links.right])], axis=0
    )
    return {"doc_id": min_ids, "other_id": max_ids, "jaccard": links.jaccard}
