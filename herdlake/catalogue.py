"""Registry of the jobs and analyses that can be run by name on a directory of raw tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from herdlake.jobs import (
    export,
    forecast,
    ingest,
    layout,
    load,
    output_catalog,
    publish,
    serve,
    upsert,
)
from herdlake.plans.dashboard import queries as dashboard
from herdlake.plans.exploration import queries as exploration
from herdlake.plans.models import queries as models
from herdlake.plans.profiles import queries as profiles
from herdlake.plans.quality import queries as quality
from herdlake.plans.questions import queries as questions
from herdlake.plans.star import queries as star
from herdlake.streaming import cases, coverage, intake

# Jobs write tables and take an output directory.
JOBS = (
    ingest.read_workbooks,
    export.clean_and_export_star,
    export.workbooks_to_star,
    export.cleaning_audit,
    export.csv_round_trip,
    load.load_star_tables,
    load.rebuild_warehouse,
    layout.write_clustered_facts,
    upsert.upsert_coverage_updates,
    publish.publish_question_results,
    publish.refresh_dashboard,
    publish.run_exploration_report,
    output_catalog.publish_output_catalog,
    serve.answer_from_warehouse,
    serve.refresh_from_releases,
    serve.warehouse_country_years,
    forecast.forecast_dose_demand,
    forecast.backtest_dose_demand,
    intake.stream_workbook_intake,
    coverage.stream_clean_coverage,
    coverage.stream_latest_coverage,
    cases.stream_regional_case_totals,
)
# Analyses only compute a result.
ANALYSES = (
    ingest.list_rejected_workbooks,
    *(
        function
        for module in (
            profiles,
            star,
            quality,
            questions,
            exploration,
            dashboard,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in ANALYSES + JOBS
}
