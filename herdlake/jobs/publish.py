"""Jobs that publish groups of result datasets as Parquet for downstream consumers.

Each job cleans its input once, computes its datasets concurrently and publishes them together, each
at the fixed path ``<output_dir>/<name>``. Publishing a subset leaves the other datasets unchanged.
Jobs that read the same sheets can share one ``star`` from ``stage_star``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from herdlake.functions.selection import resolve_names
from herdlake.operators import profiling
from herdlake.plans.dashboard import measures, pages
from herdlake.plans.dashboard.slicers import Slice
from herdlake.plans.exploration import charts, panel
from herdlake.plans.exploration.frames import Frames, frame_sizes
from herdlake.plans.questions import coverage, disease, introductions
from herdlake.plans.star.model import Star, StoredStar, open_star
from herdlake.schemas import MEASURE_SHEETS, STAR_TABLES, Table
from herdlake.session import (
    INPUT_BYTES_PER_TASK,
    fallback_settings,
    report_frame,
    run_concurrently,
)
from herdlake.sources import files
from herdlake.sources.outputs import DatasetFolder, dataset_folder
from herdlake.sources.raw import SheetFolder
from herdlake.sources.workspace import scratch_folder, stage, stage_compressed

Source = TypeVar("Source")

FRAME_SIZES = "frame_sizes.txt"


def _index_by_name(
    *builders: Callable[[Source], DataFrame]
) -> dict[str, Callable[[Source], DataFrame]]:
    return {builder.__name__: builder for builder in builders}


QUESTIONS = _index_by_name(
    introductions.cases_around_introduction,
    introductions.low_coverage_after_introduction,
    introductions.introduction_timeline,
    coverage.dose_dropoff,
    coverage.target_size_vs_coverage,
    coverage.target_covered_by_antigen,
    coverage.priority_coverage_gaps,
    coverage.regional_coverage,
    coverage.booster_trend,
    coverage.campaign_trend,
    coverage.goal_progress,
    disease.coverage_incidence_pairs,
    disease.incidence_despite_coverage,
    disease.cases_first_vs_last,
    disease.regional_incidence,
)

DASHBOARD = {
    "coverage_measure_cube": measures.coverage_cube,
    "disease_measure_cube": measures.disease_cube,
    **_index_by_name(
        pages.above_median_despite_coverage,
        pages.yoy_coverage_change,
        pages.overview_kpis,
        pages.coverage_map,
        pages.burden_combo,
        pages.burden_scatter,
        pages.burden_table,
        pages.regions_vs_goal,
        pages.allocation_targets,
        pages.dropoff_by_country,
        pages.adoption_by_region,
        pages.schedule_detail,
        pages.priority_comparison,
    ),
    "target_covered_by_antigen": lambda view: coverage.target_covered_by_antigen(
        view.star
    ),
}

PROFILES = {
    "describe_numeric": profiling.describe_numbers,
    "describe_categorical": profiling.describe_text,
    "profile_columns": profiling.column_profile,
    "profile_shape": profiling.shape,
    "profile_missing_map": lambda tables: profiling.missing_map(
        {sheet.kind: tables[sheet.kind] for sheet in MEASURE_SHEETS}
    ),
    "preview_sheets": profiling.preview,
}
CHARTS = _index_by_name(
    charts.dropoff_by_region,
    charts.worst_dropoff,
    charts.methodology_spread,
    charts.country_year_correlation,
    charts.coverage_trend,
    charts.coverage_incidence_trend,
    charts.yearly_correlation,
    charts.region_ranking,
    charts.lowest_coverage_countries,
    charts.adoption_curve,
    charts.target_covered_extremes,
    charts.case_trend,
    charts.top_burden_countries,
)
PANEL_CHARTS = {
    **_index_by_name(
        panel.indicator_densities, panel.indicator_correlations, panel.indicator_sample
    ),
    "indicator_panel": lambda df: df,
}
EXPLORATION = [*PROFILES, *CHARTS, *PANEL_CHARTS]


class _StagedTables(dict):
    """A lazy cache of star schema tables, each cleaned and staged on first access."""

    def __init__(self, star: Star, folder: str) -> None:
        self._star = star
        self._folder = folder
        self._locks = {table: Lock() for table in STAR_TABLES}

    def __missing__(self, table: Table) -> DataFrame:
        with self._locks[table]:
            if table not in self:
                df = self._star.rows(table) if table.sheet else self._star.table(table)
                self[table] = stage_compressed(df, self._folder, table.name)
        return self[table]


def stage_star(spark: SparkSession, data_dir: str, folder: str) -> StoredStar:
    """Return a star schema that lazily cleans and stages each table once for all analyses."""
    return StoredStar(spark, _StagedTables(open_star(spark, data_dir), folder))


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, Callable[[], DataFrame]], folder: str
) -> DataFrame:
    """Write each dataset under its name and return row counts from the Parquet footers."""

    def write_dataset(name: str) -> int:
        return stage_compressed(datasets[name](), folder, name).count()

    # A default-sized input split holds more rows than a task can aggregate without spilling.
    with fallback_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_TASK)}
    ):
        counts = run_concurrently(spark, write_dataset, datasets)
    return report_frame(spark, zip(datasets, counts), "dataset string, n_rows bigint")


def _bound(
    datasets: Mapping[str, Callable[[Source], DataFrame]],
    source: Source,
    names: Iterable[str],
) -> dict[str, Callable[[], DataFrame]]:
    return {name: partial(datasets[name], source) for name in names if name in datasets}


def publish_answers(
    star: Star, output: DatasetFolder, questions: Iterable[str] | None = None
) -> DataFrame:
    """Publish some or all question results from a materialized star schema, e.g. the warehouse."""
    builders = _bound(QUESTIONS, star, resolve_names(questions, QUESTIONS, "questions"))
    with output.publish() as folder:
        counts = write_datasets(output.spark, builders, folder)
    return counts.withColumnRenamed("dataset", "question")


def publish_dashboard(
    star: Star, output: DatasetFolder, datasets: Iterable[str] | None = None
) -> DataFrame:
    """Publish the dashboard datasets from a materialized star schema, e.g. the warehouse."""
    builders = _bound(
        DASHBOARD, Slice(star), resolve_names(datasets, DASHBOARD, "datasets")
    )
    with output.publish() as folder:
        return write_datasets(output.spark, builders, folder)


def publish_question_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    questions: Iterable[str] | None = None,
    star: Star | None = None,
) -> DataFrame:
    """Publish the results for the fifteen predefined questions.

    If ``questions`` is given, only those are refreshed; the rest keep their last published results.
    """
    output = dataset_folder(spark, output_dir, "questions")
    with scratch_folder(spark, "star") as scratch_dir:
        return publish_answers(
            star or stage_star(spark, data_dir, scratch_dir), output, questions
        )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Iterable[str] | None = None,
    star: Star | None = None,
) -> DataFrame:
    """Publish the measures and datasets for all five dashboard pages.

    The previous datasets remain available until the refresh completes.
    """
    output = dataset_folder(spark, output_dir, "dashboard")
    with scratch_folder(spark, "star") as scratch_dir:
        return publish_dashboard(
            star or stage_star(spark, data_dir, scratch_dir), output, datasets
        )


def run_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Iterable[str] | None = None,
) -> DataFrame:
    """Publish raw sheet profiles, all chart datasets, and row counts for the analysis frames."""
    names = resolve_names(datasets, EXPLORATION, "datasets")
    sheets = SheetFolder(spark, data_dir)
    with scratch_folder(spark, "frames") as scratch_dir:
        frames = Frames(sheets)
        shared_dfs = {
            "countries": frames.countries,
            "panel": panel.indicator_panel(frames),
        }
        countries_df, panel_df = run_concurrently(
            spark, lambda name: stage(shared_dfs[name], scratch_dir, name), shared_dfs
        )
        frames = Frames(sheets, countries_df)
        builders = {
            **_bound(PROFILES, {sheet.kind: df for sheet, df in sheets.items()}, names),
            **_bound(CHARTS, frames, names),
            **_bound(PANEL_CHARTS, panel_df, names),
        }
        with dataset_folder(spark, output_dir, "exploration").publish() as folder:
            counts = write_datasets(spark, builders, folder)
            size_report = "".join(
                f"{name}: {n:,} rows\n" for name, n in frame_sizes(frames).collect()
            )
            files.write_text(spark, files.child(folder, FRAME_SIZES), size_report)
    return counts
