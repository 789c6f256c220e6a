"""Registry of all predefined queries, keyed by name."""

import inspect

from needlemill.queries import automata, commands, dictionaries, matches, statistics

QUERIES = {
    name: function
    for module in (matches, statistics, dictionaries, automata, commands)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
