"""Read, validate, query and edit automata stored as JSON documents with integer states."""
