"""Reference SQL for the jobs, as plain DuckDB-dialect statements.

Each ``<job>.sql`` beside this module states, in the simplest relational form
(interval joins, two-way fills, exact distinct counts), what a job returns.
Tests run it over the same tables, registered as views under their table
names, and compare with the Spark result. Bodies that start with ``,`` or
``SELECT`` continue the shared ``decoded_events.sql`` prefix.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "decoded_events"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != PREFIX)


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``."""
    body = _read(name).strip()
    lines = [ln.strip() for ln in body.splitlines() if ln.strip() and not ln.strip().startswith("--")]
    if lines and lines[0].upper().startswith("WITH"):
        return body
    return _read(PREFIX).strip() + "\n" + body
