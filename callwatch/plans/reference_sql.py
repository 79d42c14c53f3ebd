"""DuckDB SQL stating what the jobs return, over views named like the stored tables.

Each ``sql/<job>.sql`` computes one job's result by another route on another engine:
list functions instead of a look-ahead split, SQL windows instead of streaming state.
The tests run them next to the Spark jobs. Shared steps are their own files and are
inlined where a statement names them in braces: ``{archive_lines}``, ``{replay_lines}``
and ``{feed_intervals}`` define ``source_lines``, and ``{parsed_lines}`` splits it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
SHARED = ("archive_lines", "replay_lines", "feed_intervals", "parsed_lines")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").rstrip()


def statement(name: str) -> str:
    """The full SQL of one job, shared steps inlined."""
    text = _text(name)
    for part in SHARED:
        text = text.replace("{" + part + "}", _text(part))
    return text


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
