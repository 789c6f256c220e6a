"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators follow these conventions:

* Null text is treated as an empty string, and texts are processed in full regardless of length.
* An operator reads only its documented columns. When it passes input columns through, its output
  columns overwrite any with the same name.
* Cross-document operators require a document id. They drop rows with a null id and keep one row
  per id (:func:`frames.deduplicate_by_id`).
* Empty input produces an empty result with the usual output schema.
"""
