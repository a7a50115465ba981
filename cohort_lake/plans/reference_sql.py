"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file reads views named like the bronze tables and
states the query's result directly, without the distributed design of the
Spark job; the tests run both and compare the rows.

A file whose first line reads ``-- from: a, b`` selects from the results of
other statements: those are resolved (from ``sql/`` or ``sql/shared/``) and
put in front as common table expressions, so the rules of a shared relation
such as the patient timeline are written once. ``sql/shared/`` holds relations
that are not queries of their own.
"""

from __future__ import annotations

from importlib import resources

_FROM = "-- from:"


def _text(name: str) -> str:
    folder = resources.files(__package__).joinpath("sql")
    for candidate in (folder.joinpath(f"{name}.sql"), folder.joinpath("shared", f"{name}.sql")):
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(name: str) -> str:
    """The SQL text of one query, with the statements it reads from in front."""
    text = _text(name)
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_FROM):
        return text
    deps = [d.strip() for d in first[len(_FROM):].split(",") if d.strip()]
    ctes = ",\n".join(f"{d} as (\n{reference_sql(d)}\n)" for d in deps)
    return f"with {ctes}\nselect * from (\n{text}\n) q"


def reference_sql_names() -> list[str]:
    """Names of every query that has reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
