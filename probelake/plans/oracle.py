"""Reference SQL for the jobs, written for DuckDB over the warehouse tables as views.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same name returns;
the tests run both and compare. Shared fragments (``sql/_*.sql``) are spliced in where a
file names them as ``{{fragment}}``, such as the tolerant JSON parse of raw lines.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def _read(name: str) -> str:
    return resources.files("probelake.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _expand(_read(f"_{m.group(1)}.sql")).strip(), text)


def _collect(suffix: str) -> dict[str, str]:
    folder = resources.files("probelake.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.startswith("_") or not name.endswith(suffix):
            continue
        stem = name[: -len(suffix)]
        if "." in stem:
            continue
        out[stem] = _expand(entry.read_text(encoding="utf-8"))
    return out


@cache
def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL returning exactly the job's columns."""
    return _collect(".sql")


@cache
def flat_reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the job's output with nested columns flattened (``a.b`` as ``a_b``)."""
    return _collect(".flat.sql")


def reference_fragment(name: str) -> str:
    """A shared fragment of the reference SQL, with the fragments that it names spliced in."""
    return _expand("{{%s}}" % name)
