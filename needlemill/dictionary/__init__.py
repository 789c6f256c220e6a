"""Pattern dictionaries: Aho-Corasick automata as tables.

Each state is identified by the pattern prefix it represents; the root is the empty string. Every
table holds any number of pattern lists, keyed by ``set_id``. Patterns that are too long to store
a full prefix per state use the numbered states of :mod:`long_patterns`.
"""
