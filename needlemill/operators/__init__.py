"""DataFrame operators for pattern search and for deriving results from a match table."""
