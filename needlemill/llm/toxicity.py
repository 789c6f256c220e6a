"""Score texts for toxicity by matching their clauses against a weighted grammar.

Each clause is run through the :mod:`abuse_grammar` transducer. Its *strength* is the sum over its
matches. The odds that a text is toxic are ``background + (sum of strengths) ** steepness``, so the
labels determine whether one match is enough or abuse has to recur. Learned terms that also occur in
non-toxic texts are down-weighted by text length, so that long texts are not flagged by chance.

A clause ends at sentence punctuation or a line break, or in run-on text after a long run of
out-of-vocabulary words. A quotation can span several clauses if it closes on the same line. Only a
third party's words count as reported speech: "I told you" and unattributed quotes get no discount.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode_outer,
    octet_length,
    pmod,
    xxhash64,
)

from needlemill.functions.ragged import (
    list_array,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
)
from needlemill.llm.abuse_grammar import (
    PRIOR_WEIGHTS,
    Tag,
    clause_machine,
    word_classes,
)
from needlemill.llm.frames import (
    scratch_tables,
    split_batches,
    text_slices,
    sanitize_text,
)
from needlemill.llm.lexicon import (
    N_FOLDS,
    Cue,
    Tokens,
    lookup_cues,
    is_obfuscated,
    learn_cues,
    lookup_terms,
    tokenize,
)
from needlemill.llm.minhash import (
    SimilarityConfig,
    pack_bands,
    shingle_hashes,
    compute_signatures,
)
from needlemill.llm.transducers import CompiledTransducer
from needlemill.plans.partitioning import repartition_if_small

INSULT, VIOLENCE, QUOTE, END = map(int, (Tag.INSULT, Tag.VIOLENCE, Tag.QUOTE, Tag.END))
REPORT, SELF, OTHERS = map(int, (Tag.REPORT, Tag.SELF, Tag.OTHERS))
CONTEXT_TOKENS = 12
SPEAKER_TOKENS = 4
SOURCE_TOKENS = 6
GRAMMAR_PRIOR_VARIANCE = 0.25
ODDS_PRIOR_VARIANCE = 1.0
FITTING_STEPS = 200
NEAR_DUPLICATE_CONFIG = SimilarityConfig(miss_rate=0.01)


@dataclass(frozen=True)
class ToxicityModel:
    """JSON-serializable model parameters. The defaults work without any training labels.

    Attributes:
        classes: the tag of each word and punctuation mark in the grammar.
        cues: additional terms treated as insults, with their match weights.
        weights: the log weights of the grammar's arcs.
    """

    classes: dict[str, int] = field(default_factory=word_classes)
    cues: dict[str, Cue] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    background: float = 0.01
    steepness: float = 2.0


class _Matches(NamedTuple):
    """Parallel arrays of each match's arc label, term scaling factor, and clause token range."""

    labels: np.ndarray
    factors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``clauses`` (the tokens and strength of each matched clause).

    The score depends only on ``text``, so every row is scored regardless of its id. Texts without
    a match, including null and empty ones, get the background score. Existing ``score`` and
    ``clauses`` columns are overwritten, and empty input produces empty output.
    """
    transducer = clause_machine()
    strengths = np.exp(
        _design_matrix(transducer) @ [model.weights[name] for name in PRIOR_WEIGHTS]
    )

    @arrow_udf("score double, clauses array<struct<tokens: string, strength: double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = (tokenize(texts[rows]) for rows in text_slices(texts))
        return pa.concat_arrays(
            [_score_tokens(tokens, model, transducer, strengths) for tokens in chunks]
        )

    # Wrap the UDF in a generator so that a downstream filter does not evaluate it a second time.
    scored = repartition_if_small(docs).withColumn(
        "score", explode_outer(array(score_texts(sanitize_text())))
    )
    return scored.withColumns(
        {name: col("score")[name] for name in ("score", "clauses")}
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_examples: int = 20_000
) -> ToxicityModel:
    """Learn additional insult terms and fit all weights on the labeled documents.

    The weights are fitted on each fold with out-of-fold cues, which reflect how cues behave on
    unseen text. Exact and near duplicates are removed first; otherwise every ordinary word in a
    heavily duplicated toxic text would be learned as a cue.

    Args:
        docs: rows with ``doc_id`` and ``text``.
        labels: ``(doc_id, toxic)``. Rows with a null are ignored, and a text is toxic if any of its
            labels is positive. If either class has no examples, the default model is returned.
        most_examples: the maximum number of labels to sample, selected by a hash of the id. This
            bounds the broadcast size and the table of match counts used to fit the weights.
    """
    label = F.max(col("toxic").cast("boolean")).alias("label")
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(label)
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(most_examples)
    labeled = docs.select("doc_id", sanitize_text()).join(broadcast(sample), "doc_id")
    distinct = labeled.groupBy("text").agg(F.max("label").alias("label"))
    fold = pmod(F.hash("text"), N_FOLDS)
    metadata_cols = {
        "key": xxhash64("text"),
        "fold": fold,
        "size": octet_length("text"),
    }

    with scratch_tables(docs.sparkSession, "toxicity") as store:
        texts = store(distinct.withColumns(metadata_cols))
        if texts.select("label").distinct().count() < 2:
            return ToxicityModel()
        deduplicated = texts.join(
            broadcast(store(_near_duplicate_keys(texts))), "key", "left_anti"
        )
        examples = repartition_if_small(deduplicated)
        mean_size = deduplicated.agg(avg("size")).first()[0]
        cues, cues_by_fold = learn_cues(examples, mean_size, store)
        return ToxicityModel(
            cues=cues, **_fit_weights(*_match_counts(examples, cues_by_fold))
        )


def _near_duplicate_keys(examples: DataFrame) -> DataFrame:
    """Return each example ``key`` that shares its label and a MinHash band with a smaller key."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures = compute_signatures(
                *shingle_hashes(batch["text"], NEAR_DUPLICATE_CONFIG.n_words),
                NEAR_DUPLICATE_CONFIG,
            )
            for band, band_keys in enumerate(
                pack_bands(signatures, NEAR_DUPLICATE_CONFIG)
            ):
                buckets = pa.array(
                    band_keys * NEAR_DUPLICATE_CONFIG.n_bands + band, pa.int64()
                )
                yield batch.select(["key", "label"]).append_column("bucket", buckets)

    banded = repartition_if_small(examples).mapInArrow(
        assign_buckets, "key long, label boolean, bucket long"
    )
    min_key = F.min("key").over(Window.partitionBy("label", "bucket"))
    return (
        banded.withColumn("least", min_key)
        .where("key > least")
        .select("key")
        .distinct()
    )


def _find_matches(
    tokens: Tokens,
    classes: dict[str, int],
    cues: dict[str, Cue],
    transducer: CompiledTransducer,
) -> _Matches:
    """Tag the tokens and run the transducer over clauses that contain an insult or violence tag."""
    tags = lookup_terms(tokens.distinct, classes).astype(np.int8)
    insults = [word for word, tag in classes.items() if tag == INSULT]
    tags[is_obfuscated(tokens.distinct, insults)] = INSULT
    weights, length_penalties = np.where(
        tags, [[1.0], [0.0]], lookup_cues(tokens, cues)
    )
    tags = np.where(tags | (weights == 0), tags, INSULT)[tokens.numbers]

    tags[_first_person_reporting_verbs(tags, tokens.offsets)] = SELF
    quotes = _attributed_quotes(tags, tokens)
    tags[tags == QUOTE] = 0
    tags[quotes] = QUOTE

    boundaries = _clause_boundaries(tags, tokens.offsets)
    clauses = np.unique(
        find_segment_indices(
            np.flatnonzero((tags == INSULT) | (tags == VIOLENCE)), boundaries
        )
    )
    starts = boundaries[clauses]
    ends = boundaries[clauses + 1]
    states = np.where(
        np.searchsorted(quotes, starts) % 2, transducer.targets[0, QUOTE], 0
    )
    labels = transducer.run(tags, starts, ends, states)
    positions = np.flatnonzero(labels)
    term_ids = tokens.numbers[positions]
    sizes = tokens.sizes[find_segment_indices(positions, tokens.offsets)]
    clauses = find_segment_indices(positions, boundaries)
    factors = weights[term_ids] / (1 + length_penalties[term_ids] * sizes)
    return _Matches(
        labels[positions], factors, boundaries[clauses], boundaries[clauses + 1]
    )


def _clause_boundaries(tags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split between texts, after ``END`` tags, and around the middle of each long untagged run."""
    tagged = np.flatnonzero(tags)
    anchors = np.sort(np.concatenate([offsets, tagged]), kind="stable")
    gaps = np.flatnonzero(np.diff(anchors) > 2 * CONTEXT_TOKENS)
    split_points = anchors[gaps] + CONTEXT_TOKENS, anchors[gaps + 1] - CONTEXT_TOKENS
    return np.sort(
        np.concatenate([offsets, tagged[tags[tagged] == END] + 1, *split_points])
    )


def _first_person_reporting_verbs(tags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Locate reporting verbs whose speaker (the nearest person in the lookback) is the author."""
    verbs = np.flatnonzero(tags == REPORT)
    preceding_tags = _context_tags(
        verbs, -np.arange(1, SPEAKER_TOKENS + 1), tags, offsets
    )
    nearest = np.isin(preceding_tags, [SELF, OTHERS, QUOTE, END]).argmax(axis=1)
    return verbs[preceding_tags[np.arange(len(verbs)), nearest] == SELF]


def _attributed_quotes(tags: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Locate both quote marks of each single-line quotation that has a reporting verb nearby."""
    is_newline = np.asarray(pc.equal(tokens.distinct, "\n"))[tokens.numbers]
    line_offsets = np.union1d(tokens.offsets, np.flatnonzero(is_newline) + 1)
    quotes = np.flatnonzero(tags == QUOTE)
    closing = np.flatnonzero(
        ranges(0, np.bincount(find_segment_indices(quotes, line_offsets))) % 2
    )
    pairs = np.stack([quotes[closing - 1], quotes[closing]])
    is_attributed = False
    for positions, direction in zip(pairs, (-1, 1)):
        context = _context_tags(
            positions, direction * np.arange(1, SOURCE_TOKENS + 1), tags, line_offsets
        )
        nearest = np.isin(context, [REPORT, QUOTE, END]).argmax(axis=1)
        is_attributed |= context[np.arange(len(positions)), nearest] == REPORT
    return pairs.T[is_attributed].ravel()


def _context_tags(
    positions: np.ndarray, shifts: np.ndarray, tags: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a row of tags at ``shifts`` from each position, with ``END`` outside its segment."""
    segments = find_segment_indices(positions, boundaries)[:, None]
    indices = positions[:, None] + shifts
    in_bounds = (boundaries[segments] <= indices) & (indices < boundaries[segments + 1])
    return np.where(in_bounds, tags.take(indices, mode="clip"), END)


def _score_tokens(
    tokens: Tokens,
    model: ToxicityModel,
    transducer: CompiledTransducer,
    strengths: np.ndarray,
) -> pa.StructArray:
    matches = _find_matches(tokens, model.classes, model.cues, transducer)
    starts, first_matches, clause_indices = np.unique(
        matches.starts, return_index=True, return_inverse=True
    )
    clause_strengths = np.bincount(
        clause_indices, strengths[matches.labels] * matches.factors
    ).astype(float)
    text_indices = find_segment_indices(starts, tokens.offsets)
    n_texts = len(tokens.offsets) - 1
    odds = (
        model.background
        + np.bincount(text_indices, clause_strengths, n_texts) ** model.steepness
    )

    lengths = matches.ends[first_matches] - starts
    words = tokens.distinct.take(tokens.numbers[ranges(starts, lengths)])
    clause_texts = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets_from_lengths(lengths), words), " "
    )
    clauses = pa.StructArray.from_arrays(
        [clause_texts, clause_strengths], ["tokens", "strength"]
    )
    columns = [odds / (1 + odds), list_array(clauses, text_indices, n_texts)]
    return pa.StructArray.from_arrays(columns, ["score", "clauses"])


def _design_matrix(transducer: CompiledTransducer) -> np.ndarray:
    """Return an indicator matrix of the weights that are summed for each arc label."""
    return np.array(
        [[name in names for name in PRIOR_WEIGHTS] for names in transducer.weights],
        float,
    )


def _match_counts(
    examples: DataFrame, cues_by_fold: list[dict[str, Cue]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return labels, factor sums per arc label, and the example count of each combination."""
    transducer = clause_machine()
    classes = word_classes()

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, cues in enumerate(cues_by_fold):
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    tokens = tokenize(chunk["text"])
                    matches = _find_matches(tokens, classes, cues, transducer)
                    sums = np.zeros((len(chunk), len(transducer.weights)))
                    indices = (
                        find_segment_indices(matches.starts, tokens.offsets),
                        matches.labels,
                    )
                    np.add.at(sums, indices, matches.factors)
                    yield pa.record_batch(
                        {"label": chunk["label"], "sums": pa.array(list(sums))}
                    )

    features = examples.mapInArrow(count_matches, "label boolean, sums array<double>")
    grouped_rows = sorted(features.groupBy("label", "sums").count().collect())
    return tuple(map(np.array, zip(*grouped_rows)))


def _fit_weights(labels: np.ndarray, sums: np.ndarray, n_texts: np.ndarray) -> dict:
    """Compute the MAP estimate by damped Fisher scoring, with normal priors on log parameters."""
    design = _design_matrix(clause_machine())
    default = ToxicityModel()
    prior = np.array(
        [*default.weights.values(), *np.log([default.background, default.steepness])]
    )
    variances = np.repeat(
        [GRAMMAR_PRIOR_VARIANCE, ODDS_PRIOR_VARIANCE], [len(PRIOR_WEIGHTS), 2]
    )
    params = prior.copy()
    for _ in range(FITTING_STEPS):
        arc_strengths, (background, steepness) = sums * np.exp(
            design @ params[:-2]
        ), np.exp(params[-2:])
        strengths = np.maximum(arc_strengths.sum(axis=1, keepdims=True), 1e-12)
        evidence = strengths**steepness
        odds = background + evidence
        grad_weights = steepness * evidence * (arc_strengths @ design) / strengths
        grad_steepness = steepness * evidence * np.log(strengths)
        jacobian = (
            np.hstack([grad_weights, np.full_like(odds, background), grad_steepness])
            / odds
        )
        scores = (odds / (1 + odds)).ravel()
        gradient = (n_texts * (labels - scores)) @ jacobian - (
            params - prior
        ) / variances
        information = (
            jacobian.T * n_texts * scores * (1 - scores)
        ) @ jacobian + np.diag(1 / variances)
        step = np.linalg.solve(information, gradient)
        params += step / max(4, 4 * np.abs(step).max())
    background, steepness = np.exp(params[-2:]).tolist()
    weights = dict(zip(PRIOR_WEIGHTS, params[:-2].tolist()))
    return {"weights": weights, "background": background, "steepness": steepness}
