"""DuckDB statements that state what a report returns, for testing the Spark jobs.

Each ``duckdb/<report>.sql`` file is one statement over the feed tables
registered as views under their own names (``trip_lines``, ``landed_files``,
``region_areas``). Files that start from clean trips begin with the marker
``-- uses clean_trips`` and get the shared cleaning CTEs of
``duckdb/clean_trips.sql`` put in front; the rest of such a file is either a
``SELECT`` or further CTEs starting with a comma. After ``of`` the marker may name another
source of lines than ``trip_lines``. Parameters are the ones the Spark
jobs use by default.
"""

from __future__ import annotations

from importlib import resources

_MARKER = "-- uses clean_trips"


def _folder():
    return resources.files("wayline.plans").joinpath("duckdb")


def compose(text: str) -> str:
    """Put the shared cleaning CTEs in front of a statement that asks for them."""
    text = text.strip()
    if not text.startswith(_MARKER):
        return text
    prefix = _folder().joinpath("clean_trips.sql").read_text().strip()
    first, _, rest = text.partition("\n")
    source = first[len(_MARKER):].removeprefix(" of ").strip()
    if source:
        prefix = prefix.replace("FROM trip_lines", f"FROM {source}")
    return prefix + "\n" + rest.strip()


def duckdb_statements() -> dict[str, str]:
    out = {}
    for item in sorted(_folder().iterdir(), key=lambda p: p.name):
        name = item.name
        if name.endswith(".sql") and name != "clean_trips.sql":
            out[name[:-4]] = compose(item.read_text())
    return out
