"""Brute-force reference implementations of the queries, in plain Python over a ``Warehouse``.

A function named after a query returns its expected rows. If a query has several valid results,
``verify_<query>`` asserts the properties its output must satisfy instead.
"""
