"""What the queries return, stated in plain DuckDB SQL over the input tables. The tests compare the two.

`{{name}}` in a file stands for the statement in `name.sql`, in parentheses.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def load_statement(name: str) -> str:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda included: f"(\n{load_statement(included[1])})", text
    )
