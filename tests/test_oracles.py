"""Jobs whose result plain SQL can state, compared with their reference SQL
(run by DuckDB over the same tables), on sf0.01 and on the odd tables."""

from __future__ import annotations

import math

import pytest

from dealscope import jobs
from dealscope.reference_sql import statement
from tests.conftest import duck, rows

CASES = [
    ("latest_snapshots", "current_pages"),
    ("scan_pages", "usable_pages"),
    ("clean_county", "county_without_suffix"),
    ("deal_inputs", "intake_address_cells"),
    ("filter_linked_rows", "linked_comp_rows"),
    ("repair_map_link", "repaired_map_links"),
    ("expand_categories", "deal_searches"),
]


def normalize(values):
    out = []
    for row in values:
        cells = []
        for v in row:
            if hasattr(v, "timestamp"):
                v = round(v.timestamp(), 6)
            elif isinstance(v, float) and math.isnan(v):
                v = None
            cells.append(v)
        out.append(tuple(cells))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, job)(spark, base)
    expected = duck(base, statement(sql))
    assert normalize(rows(df)) == normalize(expected)
