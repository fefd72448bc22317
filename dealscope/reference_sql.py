"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement lives in a ``.sql`` file beside the job it describes and reads
the input tables registered as views under their names.  Tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources

# Statement file -> package holding it.
STATEMENTS = {
    "current_pages": "dealscope.sources",
    "usable_pages": "dealscope.sources",
    "county_without_suffix": "dealscope.plans",
    "deal_searches": "dealscope.plans",
    "intake_address_cells": "dealscope.plans",
    "linked_comp_rows": "dealscope.plans",
    "repaired_map_links": "dealscope.plans",
}


def statement(name: str) -> str:
    """The SQL text of the named statement."""
    return resources.files(STATEMENTS[name]).joinpath(f"{name}.sql").read_text()
