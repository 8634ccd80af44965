"""Reference SQL for the jobs, in DuckDB's dialect, over views named like the tables.

Each ``<name>.sql`` states in plain SQL what the job of the same name returns;
the test suite runs it on DuckDB and compares the job's rows with it. A file may
start with ``-- uses: a, b`` to build on other files' results, which are then
supplied as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _read(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:") :].split(",") if u.strip()]
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def query(name: str) -> str:
    """The full, self-contained SQL of ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _read(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
