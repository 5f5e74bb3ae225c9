"""Dashboard slicer state and filter propagation to the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.selection import FilterCondition, build_predicate, filter_rows
from herdlake.plans.star.model import Star
from herdlake.schemas import ADMIN, FACTS, MEASURE_FACTS, ROW_NO, WUENIC, Table


class Unset(Enum):
    """Sentinel for a methodology slicer that the user has not set."""

    CATEGORY = "each measure's usual methodology"


@dataclass(frozen=True, eq=False)
class Slice:
    """A view of the star schema filtered by the dashboard's slicers.

    A slicer takes one or more values; ``None`` selects everything. Each one filters exactly the
    fact tables that have its column: year, country and region filter all five, antigen and category
    only coverage, disease only incidence and cases, and vaccine only the schedule.

    Unless a category is selected, coverage comes from WUENIC, the comparable series, while doses
    and targets come from ADMIN, the only methodology that reports them.
    """

    star: Star
    year: FilterCondition = None
    region: FilterCondition = None
    country: FilterCondition = None
    antigen: FilterCondition = None
    category: FilterCondition | Unset = Unset.CATEGORY
    disease: FilterCondition = None
    vaccine: FilterCondition = None

    def set(self, **slicers: FilterCondition) -> Slice:
        """Return a copy with the given slicers replaced. ``None`` clears a slicer."""
        return replace(self, **slicers)

    def default(self, **slicers: FilterCondition) -> Slice:
        """Return a copy with the given defaults applied to slicers that are ``None``."""
        return self.set(
            **{k: v for k, v in slicers.items() if getattr(self, k) is None}
        )

    def for_counts(self) -> Slice:
        """Return the slice used to read dose and target counts."""
        return self.set(category=ADMIN) if self.category is Unset.CATEGORY else self

    def latest_year(self, fact: Table) -> Column:
        """Return the latest selected year with data for the selected methodology or disease.

        Ignores the geography and antigen slicers so that all visuals on a page show the same year.
        """
        page_view = self.set(country=None, antigen=None, vaccine=None)
        return self.star.latest_year(fact, **page_view._selection(fact))

    def rows(self, fact: Table) -> DataFrame:
        """Return the rows of a fact table that match the slicers."""
        return self._in_region(self.star.rows(fact, **self._selection(fact)), fact)

    def occurrences(
        self, fact: Table, columns: Sequence[str], **filters: FilterCondition
    ) -> DataFrame:
        """Return matching rows without deduplication. ``columns`` must include ``country_code``."""
        df = self.star.occurrences(fact, columns, **filters, **self._selection(fact))
        return self._in_region(df, fact)

    def table(self, fact: Table) -> DataFrame:
        """Return the matching rows, preserving their IDs from the unfiltered fact table."""
        filtered_df = filter_rows(self.star.table(fact), self._selection(fact))
        in_region_df = self._in_region(
            filtered_df.withColumn(ROW_NO, F.col(fact.key)), fact
        )
        return in_region_df.select(fact.columns)

    def _selection(self, fact: Table) -> dict[str, FilterCondition]:
        filters = {
            "antigen_code": self.antigen,
            "coverage_category": (
                WUENIC if self.category is Unset.CATEGORY else self.category
            ),
            "disease_code": self.disease,
            "vaccine_code": self.vaccine,
            "country_code": self.country,
            "year": self.year,
        }
        return {
            column: condition
            for column, condition in filters.items()
            if column in fact.columns
        }

    def _in_region(self, df: DataFrame, fact: Table) -> DataFrame:
        if self.region is None:
            return df
        add_region = (
            self.star.with_region if fact in MEASURE_FACTS else self.star.with_country
        )
        return (
            add_region(df)
            .filter(build_predicate(F.col("who_region"), self.region))
            .select(df.columns)
        )


def selected_ids(view: Slice) -> DataFrame:
    """Return the table name, ID and country of every fact row that matches the slicers."""
    return view.star.per_table(
        FACTS,
        lambda fact: view.table(fact).selectExpr(
            f"{fact.key} AS fact_id", "country_code"
        ),
    )
