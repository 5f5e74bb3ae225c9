"""Query interface to the star schema, backed by stored tables or raw sheets cleaned on demand."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.numbers import round_to_bigint
from herdlake.functions.selection import (
    NOT_NULL,
    GreaterThan,
    FilterCondition,
    get_active_filters,
    build_predicate,
    filter_rows,
)
from herdlake.operators.numbering import number_rows, number_stored_rows
from herdlake.operators.rows import union_with_label
from herdlake.operators.sizing import is_costly_to_shuffle
from herdlake.plans.star import cleaning, dimensions
from herdlake.plans.star.countries import CountryLabels, CountryLookup
from herdlake.schemas import (
    DIM_ANTIGEN,
    DIM_COUNTRY,
    DIM_DISEASE,
    DIM_VACCINE,
    ROW_NO,
    Field,
    Sheet,
    Table,
)
from herdlake.session import run_concurrently
from herdlake.sources.raw import SheetFolder, Sheets
from herdlake.sources.workspace import materialize


class Star(ABC):
    """A star schema with four dimensions and five fact tables.

    Facts have three accessors of increasing cost; use the cheapest that meets the need:
    ``occurrences`` may contain exact duplicates, ``rows`` is deduplicated, ``table`` adds the ids.
    Filters map fact columns to conditions; ``None`` leaves a column unfiltered.
    """

    spark: SparkSession

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return a full dimension or fact table with its declared columns."""

    @abstractmethod
    def rows(self, fact: Table, **filters: FilterCondition) -> DataFrame:
        """Return matching fact rows, with a unique, increasing ``row_no`` in place of the id."""

    def occurrences(
        self, fact: Table, columns: Sequence[str], **filters: FilterCondition
    ) -> DataFrame:
        """Select columns of ``rows`` for duplicate-insensitive operations: min, max, distinct."""
        return self.rows(fact, **filters).select(ROW_NO, *columns)

    def per_table(
        self, tables: Sequence[Table], build_report: Callable[[Table], DataFrame]
    ) -> DataFrame:
        """Build a report for each table and union the results with a ``table_name`` column.

        Reports are materialized concurrently. As a single plan they would have dozens of stages,
        and the cluster would sit idle while Spark replans the remaining stages after each one.
        """
        report_dfs = run_concurrently(
            self.spark, lambda table: materialize(build_report(table)), tables
        )
        return union_with_label(
            "table_name", {t.name: df for t, df in zip(tables, report_dfs)}
        )

    def latest_year(self, fact: Table, **filters: FilterCondition) -> Column:
        """Return the latest year among the matching rows as a scalar subquery."""
        return self.occurrences(fact, ["year"], **filters).agg(F.max("year")).scalar()

    def with_country(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``country_name`` and ``who_region``. ``inner`` drops null and unknown countries."""
        return self._named.join(df, how)

    def with_region(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Like ``with_country`` without the name, for rows of coverage, incidence or cases."""
        return self._located.join(df, how)

    def broadcasts_regions(self) -> bool:
        """Return whether ``with_region`` is guaranteed not to shuffle its input."""
        return self._located.is_small()

    @cached_property
    def _named(self) -> CountryLookup:
        return CountryLookup(self.table(DIM_COUNTRY))

    @cached_property
    def _located(self) -> CountryLookup:
        return CountryLookup(self.table(DIM_COUNTRY).drop("country_name"))


class SheetStar(Star):
    """A star schema backed by raw sheets. Each plan cleans only the rows and sheets it needs."""

    _CODE_DIMENSIONS = {
        DIM_ANTIGEN: dimensions.antigen_dimension,
        DIM_DISEASE: dimensions.disease_dimension,
        DIM_VACCINE: dimensions.vaccine_dimension,
    }

    def __init__(self, spark: SparkSession, sheets: Sheets) -> None:
        self.spark = spark
        self.sheets = sheets
        self._countries = CountryLabels(sheets)

    def cleaned(self, sheet: Sheet, **filters: FilterCondition) -> DataFrame:
        """Return a sheet's cleaned rows that match ``filters``, keeping the source column names."""
        names_df = self._countries.names(sheet) if sheet.measure else None
        return cleaning.clean_sheet(self.sheets[sheet], sheet, names_df, filters)

    def table(self, table: Table) -> DataFrame:
        if table.sheet:
            return _with_fact_ids(
                self.rows(table), table, source=self.sheets[table.sheet]
            )
        if table == DIM_COUNTRY:
            return self._countries.dimension()
        return self._CODE_DIMENSIONS[table](self.sheets)

    def rows(self, fact: Table, **filters: FilterCondition) -> DataFrame:
        cleaned_df = self.cleaned(fact.sheet, **_to_source_selection(fact, filters))
        return cleaning.to_star_columns(cleaned_df, fact.attributes, keep=[ROW_NO])

    def occurrences(
        self, fact: Table, columns: Sequence[str], **filters: FilterCondition
    ) -> DataFrame:
        fields = [fact.field(name) for name in columns]
        raw_df = cleaning.filter_raw_rows(
            self.sheets[fact.sheet], fact.sheet, _to_source_selection(fact, filters)
        )
        return cleaning.clean_to_star_columns(raw_df, fields, keep=[ROW_NO])

    def with_region(self, df: DataFrame, how: str = "left") -> DataFrame:
        # The measure facts define the dimension's members, so their sheets need no second scan.
        if how == "inner":
            df = df.filter("country_code IS NOT NULL")
        return self._located.join(df)

    @cached_property
    def _located(self) -> CountryLookup:
        return CountryLookup(self._countries.regions())


class StoredStar(Star):
    """A star schema backed by cleaned tables. Each fact table has an id, a ``row_no``, or both."""

    def __init__(self, spark: SparkSession, tables: Mapping[Table, DataFrame]) -> None:
        self.spark = spark
        self._tables = tables

    def table(self, table: Table) -> DataFrame:
        stored_df = self._tables[table]
        if table.key in stored_df.columns:
            return stored_df.drop(ROW_NO)
        return _with_fact_ids(stored_df, table, source=stored_df)

    def rows(self, fact: Table, **filters: FilterCondition) -> DataFrame:
        stored_df = self._tables[fact]
        if ROW_NO not in stored_df.columns:
            stored_df = stored_df.withColumnRenamed(fact.key, ROW_NO)
        return filter_rows(stored_df.drop(fact.key), filters)


def open_star(spark: SparkSession, data_dir: str) -> SheetStar:
    """Open a star schema over the raw sheets in ``data_dir``. Facts are cleaned lazily."""
    return SheetStar(spark, SheetFolder(spark, data_dir))


def _with_fact_ids(df: DataFrame, fact: Table, source: DataFrame) -> DataFrame:
    """Assign surrogate keys to fact rows, always materializing the rows if ``source`` is large."""
    assign_ids = number_stored_rows if is_costly_to_shuffle(source) else number_rows
    return assign_ids(df, fact.key).drop(ROW_NO)


def _to_source_selection(
    fact: Table, filters: Mapping[str, FilterCondition]
) -> dict[str, FilterCondition]:
    """Translate filters on fact columns to sheet columns, where counts are not yet rounded."""

    def to_source_condition(
        field: Field, condition: FilterCondition
    ) -> FilterCondition:
        if field.type == "bigint":
            return lambda _: _pushdown_predicate(field, condition) & build_predicate(
                round_to_bigint(field.source), condition
            )
        if isinstance(condition, GreaterThan) and field.type == "double":
            return lambda cleaned_col: _pushdown_predicate(
                field, condition
            ) & condition(cleaned_col)
        return condition

    filters_by_field = {
        fact.field(name): condition
        for name, condition in get_active_filters(filters).items()
    }
    return {
        field.source: to_source_condition(field, condition)
        for field, condition in filters_by_field.items()
    }


def _pushdown_predicate(field: Field, condition: FilterCondition) -> Column:
    """Build a Parquet pushdown predicate on the raw value, allowing for rounding and clamping."""
    raw_col = F.col(field.source)
    if not isinstance(condition, GreaterThan):
        return raw_col.isNotNull() if condition is NOT_NULL else F.lit(True)
    if condition.or_equal:
        return (
            raw_col >= condition.bound - 0.5
            if condition.bound > 0
            else raw_col.isNotNull()
        )
    return (
        raw_col > math.floor(condition.bound)
        if condition.bound >= 0
        else raw_col.isNotNull()
    )
