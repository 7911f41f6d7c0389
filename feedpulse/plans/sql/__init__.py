"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file each.

Each file is a single SELECT over the tables ``feed_actions``,
``message_actions`` and ``experiments`` registered as views, with the jobs'
default parameters. Tests compare the Spark result of the query with it.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).resolve().parent


def sql_statements() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has a SQL statement."""
    return {p.stem: p.read_text() for p in sorted(_FOLDER.glob("*.sql"))}
