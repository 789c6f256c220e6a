import json
import re
from copy import deepcopy
from functools import cache
from types import SimpleNamespace

from tests.brute_force.basics import starts
from tests.brute_force.dictionaries import longest_suffix, distinct_prefixes

STATE = re.compile(r"0|-?[1-9][0-9]*")
SYMBOL = re.compile(r"(?s).")
LAYOUT = {
    "algorithm": str,
    "pattern": str,
    "patterns": [str],
    "dfa": {
        "states": int,
        "alphabets": [str],
        "transitions": (STATE, (SYMBOL, int)),
        "transition_types": (STATE, (SYMBOL, str)),
        "initial_state": int,
        "accepting_states": [int],
    },
    "fail_functions": [int],
    "pattern_map": (STATE, str),
}


def conforms_to_schema(value, schema):
    """Check a value against a type, ``[element]``, ``{field: schema}`` or ``(key regex, value)``."""
    if value is None or isinstance(schema, type):
        return value is None or type(value) is schema
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            conforms_to_schema(item, schema[0]) for item in value
        )
    if not isinstance(value, dict):
        return False
    if isinstance(schema, dict):
        return all(
            conforms_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        )
    return all(
        schema[0].fullmatch(key) and conforms_to_schema(item, schema[1])
        for key, item in value.items()
    )


def flatten(nested):
    return {
        (int(state), symbol): value
        for state, row in (nested or {}).items()
        for symbol, value in (row or {}).items()
        if value is not None
    }


def parse(body):
    try:
        document = json.loads(body or "")
    except ValueError:
        return None
    if not document or not conforms_to_schema(document, LAYOUT):
        return None
    dfa = document.get("dfa") or {}
    if dfa.get("transitions") is None:
        return None
    patterns = document.get("patterns")
    if patterns is None and document.get("pattern") is not None:
        patterns = [document["pattern"]]
    return SimpleNamespace(
        algorithm=document.get("algorithm"),
        listed=patterns,
        has_states=dfa.get("states") is not None,
        states=range(0 if dfa.get("states") is None else dfa["states"] + 1),
        alphabet=set(dfa.get("alphabets") or ()) - {None},
        edges=flatten(dfa["transitions"]),
        kinds=flatten(dfa.get("transition_types")),
        initial=dfa.get("initial_state"),
        accepting=set(dfa.get("accepting_states") or ()) - {None},
        links=document.get("fail_functions"),
        labels=document.get("pattern_map"),
    )


@cache
def readable(house):
    parsed = {row.automaton_id: parse(row.body) for row in house.saved_automata}
    return {
        automaton_id: automaton
        for automaton_id, automaton in parsed.items()
        if automaton
    }


def patterns_of(automaton):
    labels = [(automaton.labels or {}).get(str(state)) for state in automaton.accepting]
    return list(filter(None, labels if automaton.listed is None else automaton.listed))


def resolve_calls(house, *ops):
    sorted_calls = sorted(house.automaton_calls, key=lambda call: call.call_id)
    return [
        (call, readable(house).get(call.automaton_id))
        for call in sorted_calls
        if call.op in ops
    ]


def distances(roots, edges):
    distance_by_state, frontier, distance = {}, set(roots), 0
    while frontier:
        distance_by_state |= dict.fromkeys(frontier, distance)
        frontier = {target for source, target in edges if source in frontier} - set(
            distance_by_state
        )
        distance += 1
    return distance_by_state


def words(automaton):
    success_edges = [
        (*edge, target)
        for edge, target in automaton.edges.items()
        if automaton.kinds.get(edge) == "success"
    ]
    word_by_state, frontier = {}, {0: ""}
    while frontier:
        word_by_state |= frontier
        candidates = [
            (frontier[source] + symbol, target)
            for source, symbol, target in success_edges
            if source in frontier
        ]
        frontier = {
            target: word
            for word, target in sorted(candidates, reverse=True)
            if target not in word_by_state
        }
    return word_by_state


def saved_automaton_edges(house):
    return [
        (
            automaton_id,
            *edge,
            target,
            automaton.kinds.get(edge),
            target in automaton.accepting,
        )
        for automaton_id, automaton in readable(house).items()
        for edge, target in automaton.edges.items()
    ]


def check_saved_automata(house):
    for row in house.saved_automata:
        error_counts = {"unreadable": 1}
        if automaton := readable(house).get(row.automaton_id):
            states, edges, alphabet = (
                automaton.states,
                automaton.edges,
                automaton.alphabet,
            )
            error_counts = {
                "unknown_source": sum(state not in states for state, _ in edges),
                "unknown_target": sum(state not in states for state in edges.values()),
                "foreign_symbol": sum(symbol not in alphabet for _, symbol in edges),
                "bad_kind": sum(
                    automaton.kinds.get(edge) not in ("success", "failure")
                    for edge in edges
                ),
                "unknown_accepting": sum(
                    state not in states for state in automaton.accepting
                ),
                "no_initial": int(automaton.initial not in states),
                "incomplete": sum(
                    (state, s) not in edges for state in states for s in alphabet
                ),
            }
        yield from (
            (row.automaton_id, error, n) for error, n in error_counts.items() if n
        )


def lookup_transitions(house):
    for call, automaton in resolve_calls(house, "lookup"):
        edge = call.state, call.symbol
        if not automaton:
            yield call.call_id, "no_automaton", None, None, None
        elif call.state not in automaton.states:
            yield call.call_id, "no_state", None, None, None
        elif edge not in automaton.edges:
            yield call.call_id, "no_transition", None, None, call.state in automaton.accepting
        else:
            transition = automaton.edges[edge], automaton.kinds.get(edge)
            yield call.call_id, "found", *transition, call.state in automaton.accepting


def add_transitions_checked(house):
    added_edges = set()
    for call, automaton in resolve_calls(house, "add_edge"):
        edge = call.state, call.symbol
        if not automaton:
            yield call.call_id, "no_automaton", None
        elif not automaton.has_states:
            yield call.call_id, "no_states", None
        elif call.state not in automaton.states:
            yield call.call_id, "bad_source", None
        elif call.to_state not in automaton.states:
            yield call.call_id, "bad_target", None
        elif call.symbol not in automaton.alphabet:
            yield call.call_id, "bad_symbol", None
        elif edge in automaton.edges or (call.automaton_id, edge) in added_edges:
            yield call.call_id, "exists", None
        else:
            added_edges.add((call.automaton_id, edge))
            yield call.call_id, "added", "success" if call.kind is None else call.kind


def update_accepting_states(house):
    automata = readable(house)
    statuses = {
        (automaton_id, state): (True, None)
        for automaton_id in automata
        for state in automata[automaton_id].accepting
    }
    for call, automaton in resolve_calls(house, "mark", "unmark"):
        if automaton and call.state in automaton.states:
            statuses[call.automaton_id, call.state] = call.op == "mark", call.call_id
    return [
        (automaton_id, state, state in automata[automaton_id].accepting, *status)
        for (automaton_id, state), status in statuses.items()
    ]


def edited(house):
    automata = deepcopy(readable(house))
    for automaton in automata.values():
        automaton.kinds = {
            edge: kind
            for edge, kind in automaton.kinds.items()
            if edge in automaton.edges
        }
    for (call, _), (_, _, kind) in zip(
        resolve_calls(house, "add_edge"), add_transitions_checked(house)
    ):
        if kind is not None:
            automata[call.automaton_id].edges[call.state, call.symbol] = call.to_state
            automata[call.automaton_id].kinds[call.state, call.symbol] = kind
    for automaton_id, state, _, is_accepting, _ in update_accepting_states(house):
        (
            automata[automaton_id].accepting.add
            if is_accepting
            else automata[automaton_id].accepting.discard
        )(state)
    for automaton_id, automaton in automata.items():
        if automaton.accepting != readable(house)[automaton_id].accepting:
            labels = {
                str(state): word for state, word in accepted_words(automaton).items()
            }
            is_kmp = automaton.algorithm == "kmp" and len(labels) == 1
            automaton.algorithm = "kmp" if is_kmp else "aho-corasick"
            automaton.listed, automaton.labels = [*labels.values()], (
                None if is_kmp else labels
            )
    return automata


def accepted_words(automaton):
    word_by_state = words(automaton)
    return {
        state: word_by_state[state]
        for state in sorted(automaton.accepting)
        if word_by_state.get(state)
    }


def search_with_edited_automata(house):
    updated_automata = deepcopy(readable(house))
    for automaton_id, automaton in edited(house).items():
        updated_automata[automaton_id].accepting = automaton.accepting
    for row in house.search_requests:
        if row.automaton_id in updated_automata:
            original_accepting = readable(house)[row.automaton_id].accepting
            for state, word in accepted_words(
                updated_automata[row.automaton_id]
            ).items():
                for start in starts(row.text, word):
                    yield row.request_id, start, word, state, state in original_accepting


def precompute_saved_automata(house):
    def resolve_target(automaton, state, symbol):
        visited = set()
        fail_links = dict(enumerate(automaton.links or (), 1))
        while state in automaton.states and state not in visited:
            if state == 0 or (state, symbol) in automaton.edges:
                return automaton.edges.get((state, symbol), 0)
            visited.add(state)
            state = fail_links.get(state) or 0
        return None

    return [
        (automaton_id, state, symbol, resolve_target(automaton, state, symbol))
        for automaton_id, automaton in readable(house).items()
        for state in automaton.states
        for symbol in automaton.alphabet
        if (state, symbol) not in automaton.edges
    ]


def summary(automaton):
    has_known_algorithm = automaton.algorithm in ("kmp", "aho-corasick")
    inferred_algorithm = "kmp" if automaton.labels is None else "aho-corasick"
    components = (
        automaton.states,
        automaton.alphabet,
        automaton.edges,
        automaton.accepting,
    )
    return (
        True,
        automaton.algorithm if has_known_algorithm else inferred_algorithm,
        not has_known_algorithm,
        *map(len, components),
    )


def rewrite_edited_automata(house):
    return [
        (automaton_id, *summary(automaton))
        for automaton_id, automaton in edited(house).items()
    ]


def scan_with_saved_transitions(house):
    for row in house.search_requests:
        automaton = readable(house).get(row.automaton_id)
        if automaton and row.text is not None:
            path = [0]
            for symbol in row.text:
                if (path[-1], symbol) not in automaton.edges:
                    break
                path.append(automaton.edges[path[-1], symbol])
            stopped_at = len(path) - 1 if len(path) <= len(row.text) else None
            match_ends = [
                pos
                for pos, state in enumerate(path[1:])
                if state in automaton.accepting
            ]
            yield row.request_id, stopped_at, path[-1], match_ends


def automaton_breadth_first_edges(house):
    for automaton_id, automaton in readable(house).items():
        root, edges = automaton.initial, automaton.edges.items()
        depths = distances([root], [(source, target) for (source, _), target in edges])
        sorted_edges = sorted(
            (depths[source] + 1, source, symbol, target)
            for (source, symbol), target in edges
            if source in depths and not source == target == root
        )
        yield from (
            (automaton_id, rank, *edge) for rank, edge in enumerate(sorted_edges, 1)
        )


def automaton_useless_states(house):
    for automaton_id, automaton in readable(house).items():
        states = automaton.states
        edges = {
            (source, target)
            for (source, _), target in automaton.edges.items()
            if source in states and target in states
        }
        reachable = distances([0], edges)
        productive = distances(automaton.accepting, [edge[::-1] for edge in edges])
        for state in states:
            if state not in reachable or state not in productive:
                yield automaton_id, state, state in reachable, state in productive


def recover_saved_patterns(house):
    for automaton_id, automaton in readable(house).items():
        if automaton.listed is None:
            word_by_state = words(automaton)
            for state in automaton.accepting:
                word = word_by_state.get(state)
                label = (automaton.labels or {}).get(str(state))
                yield automaton_id, state, word, (
                    None if None in (word, label) else word == label
                )


def audit_saved_fail_links(house):
    for automaton_id, automaton in readable(house).items():
        if automaton.links is not None:
            state_by_word = {word: state for state, word in words(automaton).items()}
            stored_links = dict(enumerate(automaton.links, 1))
            for word in filter(None, state_by_word):
                expected_link = state_by_word[longest_suffix(word[1:], state_by_word)]
                if stored_links.get(state_by_word[word]) != expected_link:
                    yield automaton_id, state_by_word[word], word, stored_links.get(
                        state_by_word[word]
                    ), expected_link


def panel_edges_by_level(house):
    state_ids = distinct_prefixes(house.probes)
    edges = sorted(
        (
            len(state) + 1,
            state_id,
            symbol,
            state_ids[longest_suffix(state + symbol, state_ids)],
        )
        for state, state_id in state_ids.items()
        for symbol in set("".join(house.probes))
        if state or symbol in state_ids
    )
    return [(rank, *edge) for rank, edge in enumerate(edges, 1)]


def import_automata_by_ranges(house):
    return [edge[:5] for edge in saved_automaton_edges(house)]


def search_with_one_large_automaton(house):
    alphabet = set("".join(house.probes))
    valid_texts = [row.text for row in house.texts if set(row.text or "") <= alphabet]
    for state, state_id in (distinct_prefixes(house.probes) or {"": 0}).items():
        if state in house.probes:
            yield state_id, len(state), state, sum(
                len(starts(text, state)) for text in valid_texts
            )
        else:
            yield state_id, len(state), None, None
