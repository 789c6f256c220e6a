"""Input sources for texts and patterns: literals, tables and folders of files."""
