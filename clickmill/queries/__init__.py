"""Preconfigured queries that run each job and analysis on a directory of e-commerce tables.

Each function takes ``(spark, sf_dir)`` and returns a DataFrame; see ``tables`` for the directory's
contents. Queries write any output to a scratch directory, never alongside their input.

Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the function holds the
equivalent DuckDB query, and the tests compare the two.
"""
