"""SQL statements that state, in plain SQL over the stored tables, what a query returns.

Each statement sits beside the code of its query as ``<query name>.sql`` and is written for
DuckDB over views named after the tables (``pharmacy_claims``, ``claim_csv_lines``,
``drug_catalog``). They are used to test the Spark implementations against an independent
engine; they are not used by the Spark jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "sources", "streaming", "synth"]


def statement_path(name: str) -> Path | None:
    """Path of the SQL statement for query ``name``, or None when there is none."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path
    return None


def statement(name: str) -> str | None:
    """The SQL statement for query ``name``, without its leading comment lines."""
    path = statement_path(name)
    if path is None:
        return None
    lines = [ln for ln in path.read_text().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def all_statements() -> dict[str, str]:
    """Every SQL statement in the package, by query name."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = statement(path.stem) or ""
    return out
