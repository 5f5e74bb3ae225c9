"""Test analytical queries, charts and dashboard measures against hand-computed results."""

from __future__ import annotations

from herdlake.plans.dashboard import measures
from herdlake.plans.exploration import charts
from tests.builders import cases, coverage, incidence
from tests.compare import values


def test_worst_dropoff_ranks_duplicate_rows_separately(frames):
    first_dose = [coverage(code, 2023, "DTPCV1", 90) for code in "AABC"]
    third_dose = [
        coverage(c, 2023, "DTPCV3", x) for c, x in {"A": 70, "B": 89.5, "C": 90}.items()
    ]
    result_df = charts.worst_dropoff(frames(coverage=first_dose + third_dose), k=3)
    assert values(result_df, "country_code", "dropoff", "global_median") == [
        ("A", 20, 10.2),
        ("A", 20, 10.2),
        ("B", 0.5, 10.2),
    ]
