"""Tokenize texts, look up their terms, and learn which terms predict a positive label.

A token's *terms* are the token itself and its stems, which are written like ``idio*``.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, log, when

from needlemill.functions.ragged import offsets_from_lengths, find_segment_indices
from needlemill.llm.buffers import binary_array, find_marked_runs, text_bytes
from needlemill.llm.frames import split_batches

STEM_LENGTHS = (4, 5, 6, 7)
# UTF-8 lead bytes of the punctuation, symbol and emoji blocks, mapped to their sequence lengths.
MARK_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}
ASCII_MARKS = b'.!?;,:"\n'
IS_ASCII_MARK = np.isin(np.arange(256), list(ASCII_MARKS))
IS_IN_TOKEN = IS_ASCII_MARK | [
    byte >= 0x80 or chr(byte).isalnum() for byte in range(256)
]
# Maps digits to the letters they replace in obfuscated words.
LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457", b"oieast"), np.uint8)

N_FOLDS = 5
CUE_PRECISION = 0.9
MIN_PRECISION = 0.7
MIN_WEIGHT = 0.02


class Cue(NamedTuple):
    """A term's score per occurrence: ``weight / (1 + doubt * size)`` in a text of ``size`` bytes.

    Attributes:
        weight: how strongly the term predicts a positive label.
        doubt: the per-byte odds of a false positive, since chance matches are likelier in longer
            texts. It is 0 for a term seen in no negative text, so its score ignores text length.
    """

    weight: float
    doubt: float


class Tokens(NamedTuple):
    """The lowercased word, punctuation and symbol tokens of a batch of texts.

    Attributes:
        distinct: the unique tokens.
        numbers: each token's index into ``distinct``, in text order.
        offsets: the ``n + 1`` offsets of the texts in ``numbers``.
        sizes: the size of each text in bytes.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def terms(self) -> list[pa.Array]:
        """Return ``distinct``, then its stems of each length (null where a token is too short)."""
        lengths = pc.utf8_length(self.distinct)
        terms = [self.distinct]
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.distinct, length, 2**31, "*")
            terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
        return terms


def lookup_terms(terms: pa.Array, table: dict[str, float]) -> np.ndarray:
    """Look up each term in ``table``, defaulting to 0."""
    indices = pc.index_in(terms, pa.array(table, pa.string())).fill_null(len(table))
    return np.array([*table.values(), 0])[indices.to_numpy()]


def lookup_cues(tokens: Tokens, cues: dict[str, Cue]) -> np.ndarray:
    """Return the ``weight`` and ``doubt`` of each distinct token's most specific cue, or 0."""
    cue_ids = {term: cue_id for cue_id, term in enumerate(cues, 1)}
    full_tokens, *stems = tokens.terms()
    matched_ids = lookup_terms(full_tokens, cue_ids)
    for terms in reversed(stems):
        matched_ids = np.where(matched_ids, matched_ids, lookup_terms(terms, cue_ids))
    return np.array([Cue(0.0, 0.0), *cues.values()])[matched_ids].T


def is_obfuscated(terms: pa.Array, words: list[str]) -> np.ndarray:
    """Flag terms that spell one of ``words`` in leetspeak or with a letter three times in a row."""
    normalized_terms, is_altered = _normalize_terms(terms)
    normalized_words = _normalize_terms(pa.array(words, pa.string()))[0]
    return is_altered & np.asarray(pc.is_in(normalized_terms, normalized_words))


def tokenize(texts: pa.Array) -> Tokens:
    """Split into alphanumeric runs and single punctuation or symbols; the rest are delimiters."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    mark_starts = np.flatnonzero(IS_ASCII_MARK.take(data))
    boundaries = [offsets, mark_starts, mark_starts + 1]
    for lead_byte, length in MARK_LENGTHS.items():
        mark_starts = np.flatnonzero(data == lead_byte)
        boundaries += [mark_starts, mark_starts + length]
    is_in_token = IS_IN_TOKEN.take(data)
    starts, ends = find_marked_runs(is_in_token, np.concatenate(boundaries))
    encoded = binary_array(
        data[is_in_token], offsets_from_lengths(ends - starts)
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    token_ids = encoded.indices.to_numpy()
    return Tokens(
        distinct, token_ids, np.searchsorted(starts, offsets), np.diff(offsets)
    )


def learn_cues(
    examples: DataFrame, mean_size: float, store: Callable[[DataFrame], DataFrame]
) -> tuple[dict[str, Cue], list[dict[str, Cue]]]:
    """Learn the terms that predict a positive label from ``(text, label, fold)`` examples.

    A term has one *use* per distinct matching token in a text. The model assumes that a cue has
    ``CUE_PRECISION`` of its uses in positive texts, and that other terms follow the base rate. The
    prior expects one cue among all terms with the same use count. In a text of ``mean_size``
    bytes, a term's score is its posterior probability of being a cue times its precision.

    Selection is greedy: the uses of the term with the most evidence are subtracted from the others.
    So ``lose*`` is not a cue if only ``loser`` supports it, nor is a word whose stem already is one.

    Returns:
        The cues learned from all examples, and the out-of-fold cues for each fold.
    """
    n_uses = col("n_uses")
    n_positive = col("n_marked")
    counts = store(_term_counts(examples))
    base_rate = (
        counts.agg((F.sum(n_positive) + 1) / (F.sum(n_uses) + 2)).first()[0] or 0.5
    )
    pos_llr, neg_llr = np.log(
        [CUE_PRECISION / base_rate, (1 - CUE_PRECISION) / (1 - base_rate)]
    ).tolist()
    histogram = counts.groupBy(n_uses).agg(count("*").alias("n_rivals"))
    eligible = counts.where((n_positive > 1) & (2 * n_positive > n_uses)).join(
        histogram, "n_uses"
    )
    # Upper bound on the log-odds of any subset of a term's uses, so the terms filtered out cannot
    # become cues.
    max_log_odds = (
        max(pos_llr, 0) * n_positive
        + max(neg_llr, 0) * (n_uses - n_positive)
        - log("n_rivals")
    )
    candidates = eligible.where(max_log_odds >= math.log(MIN_WEIGHT)).collect()

    def log_odds(uses: int, positives: int, n_same_frequency: int) -> float:
        return (
            pos_llr * positives
            + neg_llr * (uses - positives)
            - math.log(n_same_frequency)
        )

    def fit_cues(folds: set[int]) -> dict[str, Cue]:
        term_stats = {row.term: _sum_fold_counts(row, folds) for row in candidates}
        return _choose_cues(term_stats, log_odds, mean_size)

    all_folds = set(range(N_FOLDS))
    return fit_cues(all_folds), [
        fit_cues(all_folds - {fold}) for fold in range(N_FOLDS)
    ]


def _sum_fold_counts(candidate: Row, folds: set[int]) -> tuple[int, int, int]:
    uses, positives = (
        sum(candidate[name][fold] for fold in folds) for name in ("uses", "marked")
    )
    return uses, positives, candidate.n_rivals


def _choose_cues(
    term_stats: dict[str, tuple[int, int, int]], log_odds: Callable, mean_size: float
) -> dict[str, Cue]:
    """Select cues greedily by log-odds, scoring uncovered uses; ties go to the longest stem."""
    cues = {}
    covered_uses = Counter()
    covered_positives = Counter()

    def sort_key(term: str) -> tuple:
        return log_odds(*term_stats[term]), term.endswith("*"), len(term)

    for term in sorted(term_stats, key=sort_key, reverse=True):
        word, (uses, positives, n_same_frequency) = term.rstrip("*"), term_stats[term]
        prefixes = {
            f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)
        } - {term}
        uses = uses - covered_uses[term]
        positives = positives - covered_positives[term]
        if positives < max(2, MIN_PRECISION * uses) or any(
            stem in cues for stem in prefixes
        ):
            continue
        posterior = (1 + math.tanh(log_odds(uses, positives, n_same_frequency) / 2)) / 2
        if (weight := posterior * (positives + 1) / (positives + 2)) >= MIN_WEIGHT:
            cues[term] = Cue(weight, (uses - positives) / (positives + 2) / mean_size)
            covered_uses.update(dict.fromkeys(prefixes, uses))
            covered_positives.update(dict.fromkeys(prefixes, positives))
    return cues


def _normalize_terms(terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Decode leetspeak, collapse repeated letters, and flag the terms that look obfuscated."""
    data, offsets = text_bytes(terms)
    letters = LEETSPEAK_TABLE.take(data)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = letters[1:] == letters[:-1]
    is_repeat[offsets] = False
    altered = np.flatnonzero((letters != data) | (is_repeat[:-1] & is_repeat[1:]))
    keep_mask = ~is_repeat[:-1]
    normalized = binary_array(
        letters[keep_mask], offsets_from_lengths(keep_mask)[offsets]
    )
    return (
        normalized,
        np.bincount(find_segment_indices(altered, offsets), minlength=len(terms)) > 0,
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count each term's ``uses`` and positive (``marked``) uses, per fold and in total."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_term_uses, split_batches(batches, 4 << 20))

    def sum_by_fold(n_uses: Column) -> Column:
        parts = (
            when(col("fold") == fold, n_uses).otherwise(0) for fold in range(N_FOLDS)
        )
        return array(*map(F.sum, parts))

    counts = examples.mapInArrow(
        count_terms, "term string, fold long, label boolean, n long"
    )
    uses = col("n")
    positives = when(col("label"), col("n")).otherwise(0)
    return counts.groupBy("term").agg(
        sum_by_fold(uses).alias("uses"),
        sum_by_fold(positives).alias("marked"),
        F.sum(uses).alias("n_uses"),
        F.sum(positives).alias("n_marked"),
    )


def _count_term_uses(examples: pa.RecordBatch) -> pa.RecordBatch:
    tokens = tokenize(examples["text"])
    token_rows = np.repeat(np.arange(len(examples)), np.diff(tokens.offsets))
    rows, token_ids = np.divmod(
        _value_counts(token_rows << 32 | tokens.numbers)[0], 1 << 32
    )
    encoded = pa.concat_arrays(tokens.terms()).dictionary_encode()
    terms = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, token_ids]
    )

    shape = max(len(encoded.dictionary), 1), N_FOLDS, 2
    rows = np.broadcast_to(rows, terms.shape)[terms >= 0]
    folds, labels = (np.asarray(examples[name])[rows] for name in ("fold", "label"))
    keys, counts = _value_counts(
        np.ravel_multi_index((terms[terms >= 0], folds, labels), shape)
    )
    terms, folds, labels = np.unravel_index(keys, shape)
    columns = [encoded.dictionary.take(terms), folds, labels > 0, counts]
    return pa.record_batch(columns, ["term", "fold", "label", "n"])


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)
