"""Dashboard measures that can be evaluated for any selection and grouping.

Each measure is an expression over sums, so cards, charts and cubes share one definition. Rows can
also be pre-aggregated by country before the region join without changing the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import mean_where
from herdlake.functions.selection import NOT_NULL, filter_rows
from herdlake.operators.rows import move_columns_to_front, union_by_name
from herdlake.operators.series import partial_cube, prior_period_value
from herdlake.plans.dashboard.slicers import Slice
from herdlake.schemas import FACT_CASES, FACT_COVERAGE, FACT_INCIDENCE, Table

LOW_COVERAGE = 80


class _MeasureSource(NamedTuple):
    """A fact table and the row-level expressions that its measures sum."""

    fact: Table
    terms: tuple[str, ...]


_COVERAGE_SOURCE = _MeasureSource(
    FACT_COVERAGE,
    (
        "coverage AS sum_coverage",
        "bigint(coverage IS NOT NULL) AS sum_figures",
        f"bigint(coverage < {LOW_COVERAGE}) AS sum_low",
    ),
)
# Counts can use all 64 bits, so sum them as decimals. A total that overflows BIGINT becomes null.
_COUNTS_SOURCE = _MeasureSource(
    FACT_COVERAGE,
    (
        "CAST(doses AS DECIMAL(19)) AS sum_doses",
        "CAST(target_number AS DECIMAL(19)) AS sum_target",
    ),
)
_CASES_SOURCE = _MeasureSource(FACT_CASES, ("CAST(cases AS DECIMAL(19)) AS sum_cases",))
_RATES_SOURCE = _MeasureSource(
    FACT_INCIDENCE,
    ("incidence_rate AS sum_rate", "bigint(incidence_rate IS NOT NULL) AS sum_rated"),
)

AVG_COVERAGE = "try_divide(sum(sum_coverage), sum(sum_figures)) AS avg_coverage"
TOTAL_DOSES = "try_cast(sum(sum_doses) AS BIGINT) AS total_doses"
TOTAL_TARGET = "try_cast(sum(sum_target) AS BIGINT) AS total_target"
SHARE_OF_TARGET = (
    "try_divide(double(sum(sum_doses)), double(sum(sum_target))) AS share_of_target"
)
# A country is counted if any of its values is below the threshold, regardless of their mean.
_COUNTRIES_BELOW_COLUMN = f"countries_below_{LOW_COVERAGE}"
COUNTRIES_BELOW = (
    f"count(DISTINCT IF(sum_low > 0, country_code, NULL)) AS {_COUNTRIES_BELOW_COLUMN}"
)
TOTAL_CASES = "try_cast(sum(sum_cases) AS BIGINT) AS total_cases"
# Rate denominators differ by disease, so this measure is only meaningful within a single disease.
AVG_INCIDENCE = "try_divide(sum(sum_rate), sum(sum_rated)) AS avg_incidence"

_SOURCES = {
    **dict.fromkeys((AVG_COVERAGE, COUNTRIES_BELOW), _COVERAGE_SOURCE),
    **dict.fromkeys((TOTAL_DOSES, TOTAL_TARGET, SHARE_OF_TARGET), _COUNTS_SOURCE),
    TOTAL_CASES: _CASES_SOURCE,
    AVG_INCIDENCE: _RATES_SOURCE,
}


def _measure_inputs(
    view: Slice, measures: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return the measures' input rows, pre-aggregated by country if the region join shuffles."""
    keys = list(
        dict.fromkeys(
            ["country_code", *(name for name in group_cols if name != "who_region")]
        )
    )
    terms_by_scan: dict[tuple[Slice, Table], list[str]] = {}
    for source in dict.fromkeys(_SOURCES[measure] for measure in measures):
        source_view = view.for_counts() if source is _COUNTS_SOURCE else view
        terms_by_scan.setdefault((source_view, source.fact), []).extend(source.terms)
    inputs_df = union_by_name(
        source_view.rows(fact).selectExpr(
            *(key for key in keys if key in fact.columns), *terms
        )
        for (source_view, fact), terms in terms_by_scan.items()
    )
    if "who_region" not in group_cols:
        return inputs_df
    if not view.star.broadcasts_regions():
        inputs_df = inputs_df.groupBy(keys).agg(*_sum_aggregates(inputs_df.columns))
    return view.star.with_region(inputs_df)


def _sum_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns if name.startswith("sum_")]


def evaluate(
    view: Slice, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate measures by ``group_cols``, which may include any fact column and ``who_region``.

    Each measure reads its own fact table. The tables are unioned rather than joined, so a single
    aggregation covers them all and duplicate keys cannot cause join fan-out.
    """
    return (
        _measure_inputs(view, measures, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, measures))
    )


def evaluate_by_region_and_world(
    view: Slice, measures: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Like ``evaluate``, but per region and globally. Global rows have a null ``who_region``.

    Input rows without a region contribute only to the global totals.
    """
    inputs_df = _measure_inputs(view, measures, [*group_cols, "who_region"])
    totals_df = partial_cube(
        inputs_df, group_cols, {"who_region": "is_world"}, *map(F.expr, measures)
    )
    filtered_df = totals_df.filter("is_world OR who_region IS NOT NULL").drop(
        "is_world"
    )
    return move_columns_to_front(filtered_df, ["who_region"])


def pivot_coverage_by_antigen(
    view: Slice, antigens: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Pivot mean coverage by antigen. ``antigens`` maps output column names to antigen codes."""
    view = view.set(antigen=list(antigens.values()))
    means_df = evaluate(
        view, [AVG_COVERAGE], list(dict.fromkeys([*group_cols, "antigen_code"]))
    )
    return means_df.groupBy(*group_cols).agg(
        *(
            mean_where("avg_coverage", "antigen_code", code).alias(name)
            for name, code in antigens.items()
        )
    )


def _difference(minuend: Column, subtrahend: Column, null_as_zero: bool) -> Column:
    difference = minuend - subtrahend
    return F.coalesce(difference, minuend, -subtrahend) if null_as_zero else difference


def dose_gap(
    view: Slice,
    group_cols: Sequence[str] = (),
    first: str = "DTPCV1",
    last: str = "DTPCV3",
    null_as_zero: bool = False,
) -> DataFrame:
    """Compute mean first-dose minus mean last-dose coverage, ignoring the antigen slicer.

    The gap is null if either dose has no coverage value, unless ``null_as_zero`` is set, which
    treats the missing value as 0 like a blank spreadsheet cell.
    """
    doses_df = pivot_coverage_by_antigen(
        view, {"dose1_coverage": first, "dose3_coverage": last}, group_cols
    )
    gap = _difference(F.col("dose1_coverage"), F.col("dose3_coverage"), null_as_zero)
    return doses_df.withColumn("drop_off_pp", gap)


def with_yoy_change(
    yearly_df: DataFrame, group_cols: Sequence[str], null_as_zero: bool = False
) -> DataFrame:
    """Add ``yoy_change``, the change in ``avg_coverage`` from the previous calendar year."""
    prior_coverage = prior_period_value("avg_coverage", group_cols, "year")
    change = _difference(F.col("avg_coverage"), prior_coverage, null_as_zero)
    return yearly_df.withColumn("yoy_change", change)


def yoy_change(
    view: Slice, group_cols: Sequence[str] = (), null_as_zero: bool = False
) -> DataFrame:
    """Compute mean coverage and its change from the prior year, even if that year is unselected."""
    yearly_df = evaluate(view.set(year=NOT_NULL), [AVG_COVERAGE], [*group_cols, "year"])
    return filter_rows(
        with_yoy_change(yearly_df, group_cols, null_as_zero), {"year": view.year}
    )


def coverage_cube(view: Slice) -> DataFrame:
    """Build a cube of all coverage measures over year, region and antigen, per methodology.

    A plain cube would replicate each fact row eight times. Here only low-coverage rows are expanded
    up front, since distinct country counts are not additive over years or antigens. The sums are
    expanded after aggregating by region. A country has one region, so both add up over regions.
    """
    group_cols = [
        "coverage_category",
        "all_years",
        "all_antigens",
        "year",
        "antigen_code",
    ]
    measures = [AVG_COVERAGE, TOTAL_DOSES, TOTAL_TARGET, SHARE_OF_TARGET]
    sum_cols = ["sum_coverage", "sum_figures", "sum_doses", "sum_target"]
    grain_cols = ["coverage_category", "year", "antigen_code", "who_region"]
    country_df = _measure_inputs(
        view.set(category=None), measures, grain_cols
    ).selectExpr("*", "false AS all_years", "false AS all_antigens")
    region_df = _sums_and_low_countries(
        country_df, [*group_cols, "who_region"], sum_cols
    )
    cube_df = partial_cube(
        _expand_grouping_sets(
            region_df,
            "NOT (all_years OR all_antigens)",
            blank=[_COUNTRIES_BELOW_COLUMN],
        ),
        group_cols,
        {"who_region": "all_regions"},
        *map(
            F.expr,
            [
                *measures,
                f"coalesce(sum({_COUNTRIES_BELOW_COLUMN}), 0) AS {_COUNTRIES_BELOW_COLUMN}",
            ],
        ),
    )
    slicer_cols = [
        "all_years",
        "all_regions",
        "all_antigens",
        "year",
        "who_region",
        "antigen_code",
    ]
    return move_columns_to_front(cube_df, ["coverage_category", *slicer_cols])


def _sums_and_low_countries(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute sums at the finest grain and count low-coverage countries for every grouping set.

    Sums are shuffled without the country key. Low-coverage rows are duplicated for the count and
    shuffled as one bitmap per country and 64 years, where bit ``step`` represents ``year + step``.
    """
    is_low = "sum_low > 0 AND country_code IS NOT NULL"
    is_count_row = F.expr(f"explode(IF({is_low}, array(false, true), array(false)))")
    masked_cols = {
        "country_code": F.expr("IF(counted, country_code, NULL)"),
        **{name: F.expr(f"IF(counted, NULL, {name})") for name in sum_cols},
    }
    expanded_df = df.withColumn("counted", is_count_row).withColumns(masked_cols)
    bitmaps_df = (
        _expand_grouping_sets(expanded_df, "counted", blank=[])
        .withColumn("step", F.expr("IF(counted, coalesce(year & 63, 0), 0)"))
        .withColumn("year", F.expr("year - step"))
        .groupBy(*group_cols, "country_code")
        .agg(*_sum_aggregates(sum_cols), F.expr("bit_or(shiftleft(1L, step)) AS steps"))
    )
    return (
        bitmaps_df.withColumn(
            "step", F.expr("explode(IF(steps = 1, array(0), sequence(0, 63)))")
        )
        .filter("getbit(steps, step) = 1")
        .withColumn("year", F.expr("year + step"))
        .groupBy(*group_cols)
        .agg(
            *_sum_aggregates(sum_cols),
            F.count("country_code").alias(_COUNTRIES_BELOW_COLUMN),
        )
    )


def _expand_grouping_sets(
    df: DataFrame, condition: str, blank: Sequence[str]
) -> DataFrame:
    """Copy matching rows for all years, all antigens and both, nulling ``blank`` in the copies."""
    grouping_id = F.expr(f"explode(IF({condition}, array(0, 1, 2, 3), array(0)))")
    column_exprs = {
        "all_years": "all_years OR copy IN (1, 3)",
        "year": "IF(copy IN (1, 3), NULL, year)",
        "all_antigens": "all_antigens OR copy > 1",
        "antigen_code": "IF(copy > 1, NULL, antigen_code)",
        **{name: f"IF(copy = 0, {name}, NULL)" for name in blank},
    }
    return df.withColumn("copy", grouping_id).withColumns(
        {k: F.expr(v) for k, v in column_exprs.items()}
    )


def disease_cube(view: Slice) -> DataFrame:
    """Build a cube of total cases and mean incidence over year and region, per disease."""
    measures = [TOTAL_CASES, AVG_INCIDENCE]
    grain_cols = ["disease_code", "year", "who_region"]
    inputs_df = _measure_inputs(view, measures, grain_cols).filter(
        "disease_code IS NOT NULL"
    )
    cube_df = partial_cube(
        inputs_df.groupBy(grain_cols).agg(*_sum_aggregates(inputs_df.columns)),
        ["disease_code"],
        {"year": "all_years", "who_region": "all_regions"},
        *map(F.expr, measures),
    )
    return move_columns_to_front(cube_df, ["disease_code", "all_years", "all_regions"])
