"""DuckDB statements, one ``.sql`` file per job in ``sql/``, stating what a job returns.

Each statement reads the tables as views named after them. A first line
``-- uses: a, b`` makes the statements ``sql/shared/a.sql`` and ``b.sql``
available to it as CTEs named ``a`` and ``b``, so the staging clean-up and the
calendar are written once. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = os.path.join(_HERE, "shared")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _expand(text: str, seen: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """The shared CTEs a statement uses, dependencies first."""
    out: list[tuple[str, str]] = []
    m = _USES.search(text)
    if not m:
        return out
    for name in (n.strip() for n in m.group(1).split(",")):
        if name in seen:
            continue
        body = _read(os.path.join(_SHARED, f"{name}.sql"))
        for dep in _expand(body, seen + (name,)):
            if dep[0] not in [o[0] for o in out]:
                out.append(dep)
        if name not in [o[0] for o in out]:
            out.append((name, body))
    return out


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(name: str) -> str:
    return compose(_read(os.path.join(_HERE, f"{name}.sql")))


def compose(text: str) -> str:
    """A statement with the shared CTEs its ``-- uses:`` line names placed in front of it."""
    ctes = _expand(text)
    body = _strip_comments(text)
    if not ctes:
        return body
    head = ",\n".join(f"{n} AS (\n{_strip_comments(b)}\n)" for n, b in ctes)
    if body[:4].upper() == "WITH":
        return f"WITH {head},\n{body[4:].lstrip()}"
    return f"WITH {head}\n{body}"


def all_statements() -> dict[str, str]:
    if not os.path.isdir(_HERE):
        return {}
    return {f[:-4]: statement(f[:-4]) for f in sorted(os.listdir(_HERE)) if f.endswith(".sql")}
