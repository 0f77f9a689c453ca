"""Warehouse jobs, organized by subject area.

Each module exposes up to three kinds of function: DataFrame transformations, jobs that take storage paths
(``stream_*`` for streaming jobs), and queries that take a session and a data directory and return the final result.
A ``.sql`` file next to the module, named after a query, defines the same result in plain DuckDB SQL.
"""
