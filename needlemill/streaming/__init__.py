"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame or a watched folder and an output folder, and
returns the running query. Restarting with the same folder resumes from the checkpoint with
exactly-once output. With a trigger ``interval`` such as ``"1 minute"`` the query runs until
stopped; without one it processes the available data and terminates.

Most jobs accept arbitrarily late data and keep their state in queryable tables.
:mod:`seams` and :mod:`closed_hours` use Spark's state store instead, the latter with a
watermark.
"""
