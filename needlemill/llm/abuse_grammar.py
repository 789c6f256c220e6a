"""A grammar of abusive clauses, as a cascade of five weighted transducers over word classes.

The insult and threat transducers flag the token that completes a match. The target, negation
and reported-speech transducers add their weight to each match within their scope.
"""

from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

from needlemill.llm.transducers import (
    Arc,
    CompiledTransducer,
    Transducer,
    compile_transducer,
    compose,
)


class Tag(IntEnum):
    """The class of a word or punctuation mark.

    ``OBJECT`` is a target that precedes its verb. ``SELF`` and ``OTHERS`` are first- and
    third-person pronouns.
    """

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    PAUSE = 8
    END = 9
    OBJECT = 10
    SELF = 11
    OTHERS = 12


class Token(NamedTuple):
    """A token passed between transducers: its tag and whether it completes a match."""

    tag: Tag
    is_match: bool = False


# Common English, German, Spanish and French tokens for each tag. Apostrophes are word boundaries.
LEXICON = {
    Tag.INSULT: """idiot idiots moron morons imbecile imbeciles dumbass asshole bastard scumbag
        dummkopf arschloch vollidiot idiota imbécil gilipollas imbécile connard crétin""",
    Tag.VIOLENCE: """kill hurt murder stab shoot strangle punch destroy
        töte töten erschieße erschießen umbringen matar mataré tuer tuerai frapper""",
    Tag.INTENT: "will ll shall gonna going want werde voy vais",
    Tag.TARGET: "you your yourself du dir tú usted eres tu toi vous",
    Tag.OBJECT: "dich euch te",
    Tag.NEGATION: """not no never nobody neither don doesn didn isn aren wasn weren won wouldn ain
        nicht kein keine nie nunca jamás pas jamais""",
    Tag.REPORT: """said says wrote writes called calls told shouted claimed quoted alleged
        read reads went sagte schrieb nannte dijo escribió llamó dit écrit traité""",
    Tag.SELF: "i we ich wir yo nosotros je j nous",
    Tag.OTHERS: "he she they someone er sie él ella il elle",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", : but aber pero mais",
    Tag.END: ". ! ? ;",
}

# Natural-log weights. A match's score is the exponential of the sum of the weights on its arc.
PRIOR_WEIGHTS = {
    "insult": -0.7,
    "threat": -0.7,
    "intent": 1.0,
    "target": 1.0,
    "negation": -3.0,
    "reported": -2.5,
}

ADDRESSEE_TAGS = {Tag.TARGET, Tag.OBJECT}
NO_THREAT = frozenset(), 0
THREAT_SCOPES = {Tag.INTENT: 4, Tag.OBJECT: 3, Tag.VIOLENCE: 3}
TARGET_SCOPE = 5
NEGATION_SCOPE = 5


def _insult_transition(state: None, token: Token) -> Arc:
    if token.tag == Tag.INSULT:
        return state, token._replace(is_match=True), ("insult",)
    return state, token, ()


def _threat_transition(state: tuple[frozenset[Tag], int], token: Token) -> Arc:
    """Match a violent verb followed by a target or preceded by an object, with optional intent.

    The state holds the tags seen so far and the number of tokens until the partial match expires.
    """
    seen_tags, n_remaining = state
    is_targeted = token.tag in ADDRESSEE_TAGS and Tag.VIOLENCE in seen_tags
    if is_targeted or (token.tag == Tag.VIOLENCE and Tag.OBJECT in seen_tags):
        weights = ("threat", "intent") if Tag.INTENT in seen_tags else ("threat",)
        return NO_THREAT, token._replace(is_match=True), weights
    if token.tag in THREAT_SCOPES:
        return (
            ((seen_tags - {Tag.VIOLENCE}) | {token.tag}, THREAT_SCOPES[token.tag]),
            token,
            (),
        )
    is_in_scope = n_remaining > 1 and token.tag != Tag.PAUSE
    return (seen_tags, n_remaining - 1) if is_in_scope else NO_THREAT, token, ()


def _scope_transducer(
    openers: set[Tag], n_tokens: int, weight_name: str, closer: Tag | None = None
) -> Transducer:
    """Build a transducer that weights matches up to ``n_tokens`` past an opener, until a closer."""

    def transition(n_remaining: int, token: Token) -> Arc:
        weights = (weight_name,) if token.is_match and n_remaining else ()
        if token.tag in openers:
            return n_tokens, token, weights
        return 0 if token.tag == closer else max(n_remaining - 1, 0), token, weights

    return Transducer(0, transition)


def _reported_speech_transition(state: tuple[Tag | None, bool], token: Token) -> Arc:
    """Weight matches attributed to another speaker: after a reporting verb or inside quotes.

    The state holds the previous tag within reported speech (``REPORT``, ``PAUSE`` or ``OTHER``;
    ``None`` outside it) and whether a quote is open. Reported speech ends when the writer resumes
    in the first person after a pause.
    """
    prev_tag, is_quoted = state
    weights = (
        ("reported",) if token.is_match and (prev_tag is not None or is_quoted) else ()
    )
    if token.tag == Tag.REPORT:
        prev_tag = Tag.REPORT
    elif prev_tag is None or (prev_tag, token.tag) == (Tag.PAUSE, Tag.SELF):
        prev_tag = None
    else:
        prev_tag = (
            Tag.PAUSE
            if token.tag == Tag.PAUSE and prev_tag != Tag.REPORT
            else Tag.OTHER
        )
    return (prev_tag, is_quoted != (token.tag == Tag.QUOTE)), token, weights


def clause_transducer() -> Transducer:
    """Compose the cascade into one transducer that reads the tokens of a clause."""
    cascade = [
        Transducer(None, _insult_transition),
        Transducer(NO_THREAT, _threat_transition),
        _scope_transducer(ADDRESSEE_TAGS, TARGET_SCOPE, "target"),
        _scope_transducer({Tag.NEGATION}, NEGATION_SCOPE, "negation", closer=Tag.PAUSE),
        Transducer((None, False), _reported_speech_transition),
    ]
    return reduce(compose, cascade)


@cache
def clause_machine() -> CompiledTransducer:
    """Compile the cascade into transition tables indexed by state and tag."""
    return compile_transducer(clause_transducer(), [Token(tag) for tag in Tag])


def word_classes() -> dict[str, int]:
    """Map each built-in word and punctuation mark to its tag. A newline ends a clause."""
    tag_by_word = {
        word: int(tag) for tag, words in LEXICON.items() for word in words.split()
    }
    return tag_by_word | {"\n": int(Tag.END)}
