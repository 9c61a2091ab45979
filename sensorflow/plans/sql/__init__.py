"""Expected-result SQL (DuckDB dialect) stating what each named job returns.

Each file is named after the job it describes and reads the tables as views
under their own names. Tests run the file in DuckDB and compare it with the
Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
