"""Predefined queries on a search warehouse, each a function of ``(spark, data_dir)``.

``data_dir`` contains the tables defined in :mod:`needlemill.sources.tables`. The *standing list* is
the shared pattern list in the ``motifs`` table; a text's *own list* is the pattern list referenced
by its ``set_id``. Queries that run a job write to a new folder under ``spark.checkpoint.dir``.
"""
