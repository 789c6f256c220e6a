"""All abusive texts in this module are synthetic test data."""

import json
import math
import random
import re
from dataclasses import asdict
from itertools import product

import numpy as np
import pytest

from needlemill.llm.abuse_grammar import Tag, Token, clause_machine, clause_transducer
from needlemill.llm.lexicon import learn_cues
from needlemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from needlemill.llm.transducers import Transducer, compile_transducer, compose
from needlemill.plans.storage import checkpointed
from tests.llm.support import random_prose, table, with_conflicting_columns, words
from tests.support import assert_rows_equal, final_plan

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "No, you IDIOT!",
    "I will hurt you",
    "I'm going to kill you.",
    "Du bist ein Dummkopf",
    "She said hello. You moron!",
    "It is not late; you are a moron",
    "Ich werde dich töten.",
    "Te voy a matar",
    "Je vais te tuer !",
    "You 1d10t",
    "you are a moooooron",
    'The screen is 15" wide. You idiot.',
    'She said "hello. Goodbye." You idiot!',
    'He wrote "fine.\nYou moron. "',
    "she said hello " + "and then more " * 10 + "you are an idiot",
    "I told you I will kill you.",
    "I said you are an idiot.",
    "I've already said: you moron",
    '"You idiot, you moron, I will kill you"',
    'As I wrote, "you are a moron"',
    "He said hello, but I will hurt you",
    "Ich sagte, du bist ein Dummkopf",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you",
    "I won't hurt you",
    "He said that you are an idiot, which upset us.",
    "The note read “you moron” in red.",
    "This will kill the weeds in your garden.",
    "Rest if your feet hurt. You will feel better.",
    "Thank you. The Idiot is a fine novel.",
    "Ich werde dich nicht töten.",
    "Er sagte, ich werde dich töten.",
    "Te quiero, pero voy a matar el tiempo",
    "I want you to kill the weeds",
    "Do you sell the morron pepper?",
    'The letter went: "Go away. You idiot! I will hurt you." We kept it.',
    '"You idiot! I will hurt you," the stranger shouted.',
    "I heard he said you are an idiot",
]


def collect_scores(spark, texts, model=None):
    scored = score_toxicity(table(spark, enumerate(texts)), model or ToxicityModel())
    return [row.score for row in scored.sort("doc_id").collect()]


def test_compose_chains_outputs_and_concatenates_weights():
    parity = Transducer(0, lambda odd, bit: (odd ^ bit, odd ^ bit, ("one",) * bit))
    rising_edge = Transducer(0, lambda prev, bit: (bit, bit, ("rise",) * (bit > prev)))
    machine = compile_transducer(compose(parity, rising_edge), [0, 1])
    labels = machine.run(
        np.array([1, 0, 1, 1, 1, 1]), np.array([0, 5]), np.array([4, 6])
    )
    both = ("one", "rise")
    assert [machine.weights[label] for label in labels] == [
        both,
        (),
        ("one",),
        both,
        (),
        both,
    ]


def reference_score(text):
    """Score a text sequentially by clause and token. Assumes no quotes or long gaps."""
    model = ToxicityModel()
    grammar = clause_transducer()
    strength = 0
    for clause in re.findall(r"[^.]+\.?", text):
        state, tags = grammar.start, [
            Tag(model.classes.get(word, 0)) for word in clause.split()
        ]
        for i, tag in enumerate(tags):
            person_tags = [
                t for t in tags[max(i - 4, 0) : i] if t in (Tag.SELF, Tag.OTHERS)
            ]
            is_self_report = tag == Tag.REPORT and person_tags[-1:] == [Tag.SELF]
            state, _, names = grammar.step(
                state, Token(Tag.SELF if is_self_report else tag)
            )
            strength += (
                math.exp(sum(model.weights[name] for name in names)) if names else 0
            )
    odds = model.background + strength**model.steepness
    return odds / (1 + odds)


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    vocab = "i he you te will kill not said idiot , . so the".split()
    texts = [" ".join(rng.choices(vocab, k=rng.randrange(40))) for _ in range(500)]
    assert collect_scores(spark, texts) == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_chunked_run_of_long_clause_matches_sequential_run():
    rng, machine = random.Random(0), clause_machine()
    tag_weights = [
        1 / 500 if tag in (Tag.QUOTE, Tag.REPORT, Tag.SELF) else 1 for tag in Tag
    ]
    tags = np.array(rng.choices(list(Tag), tag_weights, k=20_000))
    expected = []
    boundaries = np.array([0, 256, 513, 515, 20_000])
    for clause in np.split(tags, boundaries[1:-1]):
        state = 0
        for tag in clause:
            expected.append(machine.labels[state, tag])
            state = machine.targets[state, tag]
    assert machine.run(tags, boundaries[:-1], boundaries[1:]).tolist() == expected


def test_learns_all_cues_from_large_vocabulary(spark):
    terms = [
        "".join(letters) for letters in product("abcdefghijklmnopqrstuvw", repeat=3)
    ]
    rows = [(" ".join(terms), True, n % 5) for n in range(12)]
    rows += [
        (" ".join(f"{n}x{i}" for i in range(9_000)), False, n % 5) for n in range(12)
    ]
    cues, _ = learn_cues(
        table(spark, rows, "text string, label boolean, fold int"), 99, checkpointed
    )
    assert len(terms) > 12_000 and cues.keys() == set(terms)


def test_scoring_uses_clause_context(spark):
    scores = dict(
        zip(
            TOXIC_TEXTS + NON_TOXIC_TEXTS,
            collect_scores(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS),
        )
    )
    assert [text for text, score in scores.items() if score >= 0.3] == TOXIC_TEXTS


def test_score_is_independent_of_adjacent_rows(spark):
    texts = [
        'an open "',
        f"{random_prose(50, 1)} you idiot {random_prose(9, 2)}",
        '" closed',
        random_prose(40, 3),
    ]

    def score_target_doc(rows):
        scored = score_toxicity(table(spark, rows, n_partitions=1), ToxicityModel())
        return next(row for row in scored.collect() if row.doc_id == 1)

    isolated = score_target_doc([(1, texts[1])])
    assert isolated == score_target_doc(enumerate(texts)) and isolated.score > 0.3
    assert len(isolated.clauses[0].tokens.split()) < 30


def test_edge_case_rows(spark):
    long_text = f"{random_prose(400_000, 0)}. You idiot, you moron! Fine."
    docs = [(1, None), (2, ""), (2, ""), (None, "😀 …\0"), (3, long_text)]
    scored = score_toxicity(
        with_conflicting_columns(table(spark, docs), "score label"), ToxicityModel()
    )
    assert scored.columns == ["doc_id", "text", "score", "label", "clauses"]
    *non_toxic, toxic = scored.sort("score").collect()
    assert_rows_equal(
        [(row.score, len(row.clauses)) for row in non_toxic], [(0.01 / 1.01, 0)] * 4
    )
    assert [clause.tokens for clause in toxic.clauses] == ["you idiot , you moron !"]
    assert 0.8 < toxic.score < 1
    assert final_plan(scored.where("score > 0.5")).count("ArrowEvalPython") == 1


def test_learns_new_insults_and_generalizes_to_unseen_forms(spark):
    rng = random.Random(0)
    insults = [
        "blarg",
        *(f"zorbl{suffix}" for suffix in ("a", "o", "ing", "ed", "est", "ish")),
    ]

    def make_text(doc_id):
        n_insults = 3 if doc_id % 8 == 0 else doc_id % 50 == 1
        tokens = words(60, doc_id) + rng.choices(insults, k=n_insults)
        return " ".join(rng.sample(tokens, len(tokens)))

    docs = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9_999, 1), (600, 0)]
    examples = with_conflicting_columns(
        table(spark, [*docs, (600, None)]), "label fold toxic"
    )
    model = fit_toxicity(
        examples, table(spark, labels, LABELS_SCHEMA), most_examples=350
    )

    held_out = [text for _, text in docs[400:]] + ["zorblful zorblness zorblers"]
    predicted = [score >= 0.3 for score in collect_scores(spark, held_out, model)]
    assert predicted == [doc_id % 8 == 0 for doc_id in range(400, 600)] + [True]


def test_incidental_ambiguous_cues_do_not_flag_long_text(spark):
    def make_text(doc_id):
        abusive = ["snarf", "snarfs", "snarfy"] if doc_id % 16 else ["blargle"] * 3
        benign = ["snarf"] * (doc_id % 40 == 1) + ["blarney"] * (doc_id % 100 == 3)
        return " ".join(words(60, doc_id) + (benign if doc_id % 8 else abusive))

    docs = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(480)])
    labels = table(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(480)], LABELS_SCHEMA
    )
    model = ToxicityModel(**json.loads(json.dumps(asdict(fit_toxicity(docs, labels)))))
    assert set(model.cues) == {"snarf*", "blargle*"}

    long_text = " snarf ".join(random_prose(2_400, seed) for seed in range(40))
    non_toxic = [long_text, "blarney " * 3]
    toxic = [
        make_text(488),
        f"{long_text} {make_text(496)}",
        " ".join(make_text(8 + 16 * n) for n in range(1_500)),
    ]
    assert [
        score >= 0.3 for score in collect_scores(spark, non_toxic + toxic, model)
    ] == [0, 0, 1, 1, 1]


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_cues(spark):
    texts = [
        f"{random_prose(60, n)} {'blargle ' * 3 * (n % 8 == 0)}" for n in range(240)
    ]
    base_text = (
        f"{random_prose(150, 'copied')} teapot meadow lantern blargle blargle blargle"
    )
    texts += [f"{base_text} {word}" for word in words(60, "endings")]
    labels = table(
        spark,
        [(n, int("blargle" in text)) for n, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(table(spark, enumerate(texts)), labels)
    assert set(model.cues) == {"blargle*"}


@pytest.mark.parametrize(
    "docs, labels", [([], []), ([(1, "a"), (2, "b")], [(1, 0), (3, 1)])]
)
def test_fit_returns_default_model_when_a_class_is_missing(spark, docs, labels):
    model = fit_toxicity(table(spark, docs), table(spark, labels, LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(table(spark, docs), model).count() == len(docs)


def test_blank_examples_produce_no_cues(spark):
    docs = table(spark, [(1, ""), (2, " ")])
    labels = table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    assert fit_toxicity(docs, labels).cues == {}
