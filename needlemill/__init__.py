"""Exact multi-pattern text search on Spark."""

import sys

from pyspark import cloudpickle

from needlemill.dictionary.numbered import NumberedDictionary, build_numbered
from needlemill.dictionary.store import (
    extend_dictionary,
    index_dictionary,
    load_dictionary,
    load_search,
    save_dictionary,
)
from needlemill.dictionary.tables import Dictionary, build_dictionary
from needlemill.jobs.text_index import TextIndex
from needlemill.operators.pieces import find_in_pieces
from needlemill.operators.row_search import RowSearch
from needlemill.operators.search import PatternSearch, find_literal, find_matches
from needlemill.sinks.tables import read_stored
from needlemill.sql import register_list

# Pickle the few functions that run in Python workers by value, so that this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Dictionary",
    "NumberedDictionary",
    "PatternSearch",
    "RowSearch",
    "TextIndex",
    "build_dictionary",
    "build_numbered",
    "extend_dictionary",
    "find_in_pieces",
    "find_literal",
    "find_matches",
    "index_dictionary",
    "load_dictionary",
    "load_search",
    "read_stored",
    "register_list",
    "save_dictionary",
]
