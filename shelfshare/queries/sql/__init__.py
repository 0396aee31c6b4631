"""The queries once more, in plain DuckDB SQL, as an independent statement of what they return.

Each ``<name>.sql`` file is one SELECT over the raw tables and over the other files, by their names.
``{{name}}`` stands for the text of another file, to apply the same rules to other input.
They are written to be obviously right and not to scale, and the tests compare the queries with them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def definitions() -> dict[str, str]:
    """The text of every file, by name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    texts = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    return {
        name: re.sub(r"\{\{(\w+)\}\}", lambda other: texts[other[1]], text)
        for name, text in texts.items()
    }


def load_query(name: str) -> str:
    """The SELECT of one file, ready to run over the raw tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(select: str) -> str:
    """Put the files that ``select`` reads from, directly or not, into a WITH clause before it."""
    needed: dict[str, str] = {}

    def gather(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in definitions() and name not in needed:
                gather(definitions()[name])
                needed[name] = definitions()[name]

    gather(select)
    clauses = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {clauses}\n{select}" if needed else select
