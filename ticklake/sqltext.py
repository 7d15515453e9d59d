"""Composition of reference SQL used to check the Spark jobs.

Each query module keeps the SQL that states what its job returns next to
the job itself.  Queries built on other queries reuse those statements as
common table expressions; ``with_ctes`` joins them into one statement.
"""

from __future__ import annotations


def with_ctes(*ctes: tuple[str, str], final: str) -> str:
    """``WITH name AS (sql), ... final`` from (name, sql) pairs."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{final}"
