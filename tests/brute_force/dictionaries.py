from collections import Counter, defaultdict

from tests.brute_force.basics import (
    first_outside_alphabet,
    search,
    starts,
    non_empty_patterns,
)


def distinct_prefixes(patterns):
    """Map each distinct prefix to a state ID, assigned in insertion order."""
    prefixes = (
        pattern[:n] for pattern in patterns if pattern for n in range(len(pattern) + 1)
    )
    return {state: state_id for state_id, state in enumerate(dict.fromkeys(prefixes))}


def longest_suffix(text, states):
    return next(
        text[start:] for start in range(len(text) + 1) if text[start:] in states
    )


def ending_patterns(state, patterns):
    return [state[start:] for start in range(len(state)) if state[start:] in patterns]


def validate_pattern_list(entries, algorithm, alphabet):
    """Validate a pattern list and return ``(error, effective patterns, allowed symbols)``."""
    patterns = entries[:1] if algorithm == "kmp" else entries
    symbols = set("".join(non_empty_patterns(patterns)))
    allowed_symbols = set(alphabet) if alphabet else symbols
    errors = {
        "no_patterns": not patterns,
        "empty_pattern": not all(patterns),
        "foreign_symbol": symbols - allowed_symbols,
    }
    return (
        next((name for name, failed in errors.items() if failed), None),
        patterns,
        allowed_symbols,
    )


def alphabets(warehouse):
    return {
        row.set_id: set(row.alphabet or "".join(warehouse.lists.get(row.set_id, ())))
        for row in warehouse.pattern_sets
    }


def validate_patterns(warehouse):
    first_ids = {}
    for row in sorted(warehouse.patterns, key=lambda row: row.pattern_id):
        if row.pattern is None:
            yield row.pattern_id, row.set_id, "null", None, None
        elif not row.pattern:
            yield row.pattern_id, row.set_id, "empty", None, 0
        else:
            first_id = first_ids.setdefault((row.set_id, row.pattern), row.pattern_id)
            status = "ok" if first_id == row.pattern_id else "repeat"
            yield row.pattern_id, row.set_id, status, first_id, len(row.pattern)


def set_alphabets(warehouse):
    alphabet_by_set = alphabets(warehouse)
    for row in warehouse.pattern_sets:
        symbol_counts = Counter("".join(warehouse.lists.get(row.set_id, ())))
        yield from (
            (row.set_id, s, bool(row.alphabet), symbol_counts[s])
            for s in alphabet_by_set[row.set_id]
        )


def text_alphabet_violations(warehouse):
    alphabet_by_set = alphabets(warehouse)
    return [
        (row.doc_id, symbol, row.text.index(symbol), row.text.count(symbol))
        for row in warehouse.texts
        if row.text and row.set_id in alphabet_by_set
        for symbol in set(row.text) - alphabet_by_set[row.set_id]
    ]


def pattern_alphabet_violations(warehouse):
    explicit_alphabets = {
        row.set_id: row.alphabet for row in warehouse.pattern_sets if row.alphabet
    }
    return [
        (row.pattern_id, row.set_id, position, symbol)
        for row in warehouse.patterns
        for position, symbol in enumerate(row.pattern or "")
        if row.set_id in explicit_alphabets
        and symbol not in explicit_alphabets[row.set_id]
    ]


def dictionary_states(warehouse):
    for set_id, patterns in warehouse.lists.items():
        prefix_counts = Counter(
            state for pattern in patterns for state in distinct_prefixes([pattern])
        )
        child_counts = Counter(state[:-1] for state in prefix_counts if state)
        for state, n_patterns in prefix_counts.items():
            yield set_id, state, len(
                state
            ), state in patterns, n_patterns, child_counts[state]


def dictionary_edges_by_depth(warehouse):
    for set_id, patterns in warehouse.lists.items():
        edges = sorted(
            (len(s), s[:-1], s[-1], s) for s in distinct_prefixes(patterns) if s
        )
        yield from ((set_id, rank, *edge) for rank, edge in enumerate(edges, 1))


def dictionary_fail_links(warehouse):
    for set_id, patterns in warehouse.lists.items():
        states = distinct_prefixes(patterns)
        yield from (
            (set_id, state, longest_suffix(state[1:], states))
            for state in states
            if state
        )


def dictionary_outputs(warehouse):
    return [
        (set_id, state, pattern, len(pattern), pattern != state)
        for set_id, patterns in warehouse.lists.items()
        for state in distinct_prefixes(patterns)
        for pattern in ending_patterns(state, patterns)
    ]


def dictionary_transitions(warehouse):
    explicit_alphabets = {
        row.set_id: row.alphabet for row in warehouse.pattern_sets if row.alphabet
    }
    for set_id, patterns in warehouse.lists.items():
        states = distinct_prefixes(patterns)
        for symbol in set("".join(patterns) + explicit_alphabets.get(set_id, "")):
            for state in states:
                target = longest_suffix(state + symbol, states)
                kind = "success" if target == state + symbol else "failure"
                yield set_id, state, symbol, target, kind


def patterns_within_patterns(warehouse):
    return [
        (set_id, outer, inner, len(starts(outer, inner)), outer.index(inner))
        for set_id, patterns in warehouse.lists.items()
        for outer in patterns
        for inner in patterns
        if inner != outer and inner in outer
    ]


def build_dictionaries(warehouse):
    for row in warehouse.pattern_sets:
        entries = warehouse.entries.get(row.set_id, [])
        error, patterns, alphabet = validate_pattern_list(
            entries, row.algorithm, row.alphabet
        )
        n_states = len(distinct_prefixes(patterns))
        n_transitions = (
            n_states - 1 if row.precompute is False else n_states * len(alphabet)
        )
        sizes = (
            [None] * 4
            if error
            else [len(set(patterns)), len(alphabet), n_states, n_transitions]
        )
        yield row.set_id, error or "built", len(patterns) < len(entries), *sizes


def build_numbered_dictionaries(warehouse):
    for row in warehouse.pattern_sets:
        entries = warehouse.entries.get(row.set_id, [])
        error, patterns, alphabet = validate_pattern_list(
            entries, row.algorithm, row.alphabet
        )
        if error:
            continue
        state_ids, accepting_states = distinct_prefixes(patterns), set(patterns)
        child_counts = Counter(state[:-1] for state in state_ids if state)
        for state, (*edge, fail_id, is_accepting) in zip(
            state_ids, numbered_records(patterns)
        ):
            output_id = next(
                map(state_ids.get, ending_patterns(state[1:], accepting_states)), None
            )
            n_transitions = (
                child_counts[state] if row.precompute is False else len(alphabet)
            )
            yield row.set_id, *edge, (
                state if is_accepting else None
            ), fail_id, output_id, n_transitions


def build_single_pattern_automata(warehouse):
    for row in warehouse.pattern_sets:
        entries = warehouse.entries.get(row.set_id, [])
        if (
            row.algorithm == "kmp"
            and not validate_pattern_list(entries, "kmp", row.alphabet)[0]
        ):
            states = distinct_prefixes(entries[:1])
            border_lengths = [
                len(longest_suffix(state[1:], states)) for state in states if state
            ]
            yield row.set_id, entries[0], len(entries) - 1, border_lengths


def build_multi_pattern_automata(warehouse):
    for row in warehouse.pattern_sets:
        error, patterns, alphabet = validate_pattern_list(
            warehouse.entries.get(row.set_id, []), None, row.alphabet
        )
        if row.algorithm == "kmp" or error:
            continue
        state_ids, accepting_states = distinct_prefixes(patterns), set(patterns)
        for state, state_id in state_ids.items():
            kinds = {
                s: "success" if state + s in state_ids else "failure"
                for s in sorted(alphabet)
            }
            edges = [
                (symbol, state_ids[longest_suffix(state + symbol, state_ids)], kind)
                for symbol, kind in kinds.items()
                if row.precompute is not False or kind == "success"
            ]
            fail_id = state_ids[longest_suffix(state[1:], state_ids)] if state else None
            yield row.set_id, state_id, (
                state if state in accepting_states else None
            ), fail_id, edges


def search_with_built_dictionaries(warehouse):
    validation_results = {
        row.set_id: validate_pattern_list(
            warehouse.entries.get(row.set_id, []), row.algorithm, row.alphabet
        )
        for row in warehouse.pattern_sets
    }
    for row in warehouse.texts:
        error, patterns, alphabet = validation_results.get(
            row.set_id, ("unknown", None, None)
        )
        if error:
            yield row.doc_id, "no_dictionary", None, None
        elif violation := first_outside_alphabet(row.text, alphabet):
            yield row.doc_id, "refused", violation[0], None
        else:
            yield row.doc_id, "searched", None, search(row.text, patterns)


def transition_usage(warehouse):
    states_by_set = {
        set_id: distinct_prefixes(patterns)
        for set_id, patterns in warehouse.lists.items()
    }
    doc_ids_by_transition = defaultdict(list)
    for row in warehouse.texts:
        state = ""
        for symbol in row.text if row.text and row.set_id in states_by_set else "":
            target = longest_suffix(state + symbol, states_by_set[row.set_id])
            kind = "success" if target == state + symbol else "failure"
            doc_ids_by_transition[row.set_id, state, symbol, target, kind].append(
                row.doc_id
            )
            state = target
    return [
        (*transition, len(doc_ids), len(set(doc_ids)))
        for transition, doc_ids in doc_ids_by_transition.items()
    ]


def chain_states(pattern):
    """Yield ``(state, symbol, fail_state, accepting)`` for each non-root state of a pattern.

    The failure state increases by at most one from one state to the next.
    """
    fail_state = -1
    for state, symbol in enumerate(pattern, 1):
        fail_state = next(
            n
            for n in range(fail_state + 1, -1, -1)
            if pattern.endswith(pattern[:n], 0, state)
        )
        yield state, symbol, fail_state, state == len(pattern)


def build_long_pattern_automata(warehouse):
    return [
        (stream_id, *row)
        for stream_id, pattern in warehouse.streams.items()
        for row in chain_states(pattern)
    ]


def numbered_records(patterns):
    """Yield ``(state_id, parent_id, symbol, fail_id, accepting)`` records for a pattern list."""
    state_ids = distinct_prefixes(patterns)
    accepting_states = set(patterns)
    yield 0, None, None, None, False
    for state, state_id in list(state_ids.items())[1:]:
        fail_id = state_ids[longest_suffix(state[1:], state_ids)]
        yield state_id, state_ids[state[:-1]], state[
            -1
        ], fail_id, state in accepting_states


def passage_automaton_states(warehouse):
    sorted_passages = sorted((row.item_id, row.text) for row in warehouse.benchmark)
    return numbered_records([text for _, text in sorted_passages])


def export_automata_json(warehouse):
    for set_id, patterns in warehouse.lists.items():
        state_ids = distinct_prefixes(warehouse.entries[set_id])
        yield set_id, 0, None, None, None, False
        for state in filter(None, state_ids):
            fail_id = state_ids[longest_suffix(state[1:], state_ids)]
            yield set_id, state_ids[state], state_ids[state[:-1]], state[
                -1
            ], fail_id, state in patterns


def extend_saved_dictionaries(warehouse):
    for set_id in {set_id for set_id, _ in warehouse.edits}:
        original_patterns = warehouse.lists.get(set_id, set())
        active_patterns = warehouse.active_patterns(set_id)
        old_states = distinct_prefixes(original_patterns)
        new_states = distinct_prefixes(
            original_patterns
            | {
                pattern
                for edited_set_id, pattern in warehouse.edits
                if edited_set_id == set_id
            }
        )
        for state in filter(None, new_states):
            after = longest_suffix(state[1:], new_states), state in active_patterns
            before = None, None
            if state in old_states:
                before = (
                    longest_suffix(state[1:], old_states),
                    state in original_patterns,
                )
            if before != after:
                yield set_id, state, before[0], after[0], before[1], after[1]


def extend_numbered_dictionaries(warehouse):
    sorted_edits = sorted(warehouse.pattern_edits, key=lambda row: row.edit_id)
    state_ids_by_set = {}
    for (
        set_id,
        state,
        old_fail,
        new_fail,
        *accepting_flags,
    ) in extend_saved_dictionaries(warehouse):
        if set_id not in state_ids_by_set:
            edited_patterns = [
                row.pattern for row in sorted_edits if row.set_id == set_id
            ]
            state_ids_by_set[set_id] = distinct_prefixes(
                warehouse.entries.get(set_id, []) + edited_patterns
            )
        yield set_id, *map(
            state_ids_by_set[set_id].get, (state, old_fail, new_fail)
        ), *accepting_flags


def lookup_edits_in_catalog(warehouse):
    options = {
        row.set_id: (row.alphabet or "", row.precompute)
        for row in warehouse.pattern_sets
    }
    for (set_id, pattern), edits in warehouse.edits.items():
        patterns = warehouse.lists.get(set_id, ())
        state = pattern[:-1]
        symbol = pattern[-1]
        states, (alphabet, precompute) = distinct_prefixes(patterns), options.get(
            set_id, ("", None)
        )
        is_precomputed = precompute is not False and symbol in alphabet + "".join(
            patterns
        )
        transition = None, None
        if pattern in states or (state in states and is_precomputed):
            transition = longest_suffix(pattern, states), (
                "success" if pattern in states else "failure"
            )
        result = (
            set_id,
            state,
            symbol,
            state in patterns if state in states else None,
            *transition,
        )
        yield from ((edit_id, *result) for edit_id in {row.edit_id for row in edits})
