"""Reference SQL of the reports, in the DuckDB dialect, over tables named
``quotes``, ``companies``, ``quote_feed``, ``company_lines`` and ``tuple_dump``.

Each file states what one report returns in plain SQL, independent of the
Spark plans; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
