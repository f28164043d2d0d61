"""Reference SQL: independent DuckDB statements of what some analyses return.

Each ``<name>.sql`` file beside this module states one analysis over views named as
the snapshot tables. Shared steps (document normalization, event cleaning) are their
own files and are included with a ``-- include: <file>`` line, which is replaced by that
file's text. The tests compare the Spark analyses with these statements.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str | None:
    f = resources.files("seatwise.plans").joinpath(f"sql/{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql(name: str) -> str | None:
    text = _read(name)
    if text is None:
        return None
    out = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            out.append(reference_sql(line.removeprefix("-- include: ").strip()))
        else:
            out.append(line)
    return "\n".join(out)
