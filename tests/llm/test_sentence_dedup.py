import random

import pytest

from needlemill.llm.sentence_dedup import SpanConfig, remove_repeated_sentences
from tests.llm.brute_force import deduplicate_sentences
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import assert_rows_equal

PASSAGE = (
    'The old mill stood right by the weir. Its wheel was said to be "broken." '
    "In all those years, nobody ever came to mend it!"
)


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    docs = [
        (3, f"It was late.\n{PASSAGE.replace(' ', '  ')} So we left."),
        (2, f"{PASSAGE} We passed by. {PASSAGE}"),
        (
            4,
            "The old mill stood right by the weir. Its wheel was new. Yes. No. Yes. No. Yes. No.",
        ),
    ]
    cleaned_df = remove_repeated_sentences(table(spark, docs)).select("doc_id", "text")
    expected = [
        (3, "It was late.\nSo we left."),
        (2, f"{PASSAGE} We passed by. "),
        docs[2],
    ]
    assert_rows_equal(cleaned_df, expected)


def test_detects_duplicate_passage_in_run_on_sentence(spark):
    docs = [
        (
            n,
            f"{random_prose(30 + n, n)} {random_prose(60, 'passage')} {random_prose(30, n + 5)}",
        )
        for n in (1, 2)
    ]
    first, second = (
        remove_repeated_sentences(table(spark, docs)).sort("doc_id").collect()
    )
    assert (
        first.text == docs[0][1]
        and len(second.text.split()) < len(docs[1][1].split()) - 30
    )
    assert second.text.startswith(random_prose(32, 2)) and second.text.endswith(
        random_prose(30, 7)
    )


@pytest.mark.parametrize(
    "rule", [SpanConfig(), SpanConfig(2, 1, 99), SpanConfig(3, 5, 6)]
)
def test_matches_brute_force(cramped, rule):
    rng = random.Random(0)
    sentences = [random_prose(n_words, n_words) for n_words in (1, 2, 4, 7, 45)]
    parts = [
        sentence + end for sentence in sentences for end in (". ", "?) ", "\r\n", " ")
    ]
    docs = [
        (n - 9, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(150)
    ]
    expected = list(deduplicate_sentences(docs, rule))
    assert 10 < sum(bool(runs) for *_, runs in expected) < 150
    assert_rows_equal(
        remove_repeated_sentences(table(cramped, docs[::-1]), rule), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = ". ".join(random_prose(9, n % 15_000) for n in range(25_000))
    docs = [(1, None), (2, ""), (3, " \n"), (4, PASSAGE), (5, PASSAGE), (6, long_text)]
    docs_df = with_conflicting_columns(
        table(spark, [*docs, (4, PASSAGE), (None, PASSAGE)]), "span start removed"
    )
    cleaned_df = remove_repeated_sentences(docs_df)
    assert cleaned_df.columns == ["doc_id", "text", "span", "start", "removed"]
    assert_rows_equal(
        cleaned_df.drop("span", "start"), deduplicate_sentences(docs, SpanConfig())
    )


def test_handles_empty_input(spark):
    assert remove_repeated_sentences(table(spark, [])).collect() == []


def test_rejects_invalid_span_config():
    with pytest.raises(ValueError):
        SpanConfig(n_sentences=0)
