"""Access to the SQL texts that ship beside the code that computes them.

Each ``.sql`` file states, in DuckDB's dialect over the input tables
registered as views under their own names, what one job returns.  Tests run
it as an independent statement of the job's result.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
