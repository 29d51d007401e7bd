"""DuckDB statements of what the jobs return, one file per job under ``sql/``.

Each file states, over views named after the stored tables, what the job of
the same name returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map job name to its DuckDB SQL text."""
    folder = resources.files("aerolith.plans").joinpath("sql")
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
