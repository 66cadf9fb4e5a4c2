"""DuckDB statements that state what some queries return, used to test them."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
