"""Tests for charts, quality checks and analyses on small inputs with hand-computed results."""

from __future__ import annotations

import pytest
from herdlake.plans.exploration import charts
from herdlake.plans.exploration.frames import frame_sizes
from herdlake.plans.models import countries
from herdlake.plans.quality import checks, plausibility
from herdlake.plans.questions import setbacks
from herdlake.plans.star.model import open_star
from herdlake.plans.star.queries import build_code_dimensions
from herdlake.schemas import FACT_CASES
from herdlake.session import report_frame
from tests.builders import cases, coverage, incidence, introduction
from tests.compare import values

# Countries A and B map to AFRO, C maps to EURO, and N has no region.
REGIONS = [introduction("A"), introduction("B"), introduction("C", region="EURO")]
LARGE_VALUES = (5e18, 6e18)


def admin_coverage(code="A", year=2023, target=None, doses=None, **overrides):
    return coverage(
        code, year, category="ADMIN", target_number=target, doses=doses, **overrides
    )


def test_top_burden_labels_and_frame_sizes(frames):
    case_rows = [
        cases("A", value=3),
        cases("B", value=8),
        cases("C", 2022, value=99),
        cases(value=None),
    ]
    exploration_frames = frames(
        cases=case_rows,
        coverage=[
            coverage("A", antigen="MCV1", value=86.5),
            admin_coverage(),
            admin_coverage(geo_group="GLOBAL"),
        ],
        introduction=REGIONS[:1],
    )
    top_burden_df = charts.top_burden_countries(exploration_frames)
    assert values(top_burden_df, "country_code", "coverage_label") == [
        ("B", "n/a"),
        ("A", "86%"),
    ]
    row_counts = dict(values(frame_sizes(exploration_frames)))
    frame_names = (
        "cases",
        "coverage",
        "coverage_admin",
        "countries",
        "countries_with_region",
    )
    assert [row_counts[name] for name in frame_names] == [3, 2, 1, 3, 1]


def test_bitmap_key_count_finds_exactly_the_duplicate_ids(spark):
    ids = [*range(-70, 200), -1, 63, 63, 2**63 - 1, -(2**63), None, None]
    n_rows, duplicates_df = checks.count_keys(
        report_frame(spark, zip(ids), "case_id long"), FACT_CASES
    )
    assert (n_rows, dict(values(duplicates_df))) == (len(ids), {-1: 2, 63: 3, None: 2})


def test_rollups_are_reconciled_with_country_totals_per_area(spark, tables):
    rows = [
        cases("A", value=4),
        cases("A", value=1),
        cases("C", value=2),
        cases("N", value=3),
    ]
    rollups = [
        ("WHO_REGIONS", " AFRO", 10),
        ("GLOBAL", None, 10),
        ("WHO_REGIONS", None, 0),
        ("WB_SHORT", "LIC", 1),
    ]
    rows += [
        cases(code, value=total, geo_group=group) for group, code, total in rollups
    ]
    reconciled_df = plausibility.reconcile_rollups(
        open_star(spark, tables(cases=rows, introduction=REGIONS))
    )
    assert values(
        reconciled_df.orderBy("row_no"), "code", "n_countries", "ratio", "incomplete"
    ) == [
        ("AFRO", 1, 0.5, True),
        (None, 3, 1, False),
        (None, 0, None, True),
    ]


def test_resurgence_requires_three_baseline_years_and_ends_at_missing_year(star):
    cases_by_year = {2000: 1, 2001: 2, 2002: 6, 2003: 7, 2004: 10, 2006: 11, 2007: 11}
    star_schema = star(
        cases=[cases(year=year, value=total) for year, total in cases_by_year.items()]
    )
    episodes_df = setbacks.case_resurgences(star_schema).drop(
        "country_code", "disease_code"
    )
    assert sorted(values(episodes_df)) == [
        (2003, 2004, 3, 10, 17),
        (2006, 2006, 6.25, 11, 11),
    ]
