"""Lightly cleaned DataFrames for exploratory analysis.

Unlike the star schema, these frames preserve raw text and duplicate rows. They are plain filters
and projections of the raw sheets, so they need no shuffle and filters push down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.selection import FilterCondition, filter_rows
from herdlake.functions.text import yes_or_no
from herdlake.operators.rows import union_with_label
from herdlake.plans.star.cleaning import cleaned_value, filter_raw_rows
from herdlake.plans.star.countries import CountryLabels, CountryLookup
from herdlake.schemas import (
    ADMIN,
    CASES,
    COVERAGE,
    INCIDENCE,
    INTRODUCTION,
    NUMBER_COLUMNS,
    ROW_NO,
    SHEETS,
    WUENIC,
    Sheet,
)
from herdlake.sources.raw import SheetFolder, Sheets


class Frames:
    """Analysis-ready views of the five raw sheets, plus a country lookup."""

    def __init__(self, sheets: Sheets, countries: DataFrame | None = None) -> None:
        """Pass a materialized lookup as ``countries`` to reuse it across many analyses."""
        self._sheets = sheets
        self._labels = CountryLabels(sheets, repair=False)
        self._stored_countries = countries
        self._frames: dict[Sheet, DataFrame] = {}

    def frame(self, sheet: Sheet) -> DataFrame:
        """Return the country-level rows that have a measure, with all columns.

        Casts the year, clamps coverage and converts NaN to null. The introduction sheet also gets
        a boolean ``introduced`` column.
        """
        if sheet not in self._frames:
            numeric_cols = [
                name for name in sheet.columns if name in ("year", *NUMBER_COLUMNS)
            ]
            exprs = {name: cleaned_value(name) for name in numeric_cols}
            if sheet == INTRODUCTION:
                exprs["introduced"] = yes_or_no("intro").eqNullSafe("Yes")
            self._frames[sheet] = filter_raw_rows(
                self._sheets[sheet], sheet
            ).withColumns(exprs)
        return self._frames[sheet]

    def view(self, sheet: Sheet, **filters: FilterCondition) -> DataFrame:
        """Filter a frame and rename its country code column to ``country_code``."""
        filtered_df = filter_rows(self.frame(sheet), filters)
        return filtered_df.withColumnRenamed(sheet.code, "country_code")

    def coverage(
        self,
        antigen: FilterCondition = None,
        category: FilterCondition = WUENIC,
        year: FilterCondition = None,
    ) -> DataFrame:
        """Return coverage for a methodology. WUENIC is comparable; ADMIN has doses and targets."""
        return self.view(
            COVERAGE, antigen=antigen, coverage_category=category, year=year
        )

    def incidence(self, disease: FilterCondition = None) -> DataFrame:
        return self.view(INCIDENCE, disease=disease)

    def cases(
        self, disease: FilterCondition = None, year: FilterCondition = None
    ) -> DataFrame:
        return self.view(CASES, disease=disease, year=year)

    def latest_coverage(
        self, antigen: FilterCondition = None, category: FilterCondition = WUENIC
    ) -> DataFrame:
        """Return coverage for the methodology's latest year, determined across all antigens."""
        return self.coverage(
            antigen, category, latest_year(self.coverage(category=category))
        )

    @cached_property
    def countries(self) -> DataFrame:
        """Name and region per raw country code. Whitespace-padded codes are separate countries."""
        if self._stored_countries is not None:
            return self._stored_countries
        return self._labels.dimension()

    def with_country(self, df: DataFrame) -> DataFrame:
        """Add ``country_name`` and ``who_region``, null where they are unknown."""
        return self._named.join(df)

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add ``who_region`` to rows from a measure frame without rescanning the measure frames."""
        return self._located.join(df)

    @cached_property
    def _named(self) -> CountryLookup:
        return CountryLookup(self.countries)

    @cached_property
    def _located(self) -> CountryLookup:
        if self._stored_countries is not None:
            return CountryLookup(self.countries.drop("country_name"))
        return CountryLookup(self._labels.regions())


def open_frames(spark: SparkSession, data_dir: str) -> Frames:
    return Frames(SheetFolder(spark, data_dir))


def latest_year(df: DataFrame) -> Column:
    """Return the maximum year as a scalar subquery."""
    return df.agg(F.max("year")).scalar()


def union_frames(frames: Frames) -> DataFrame:
    """Union the key and measure columns of all five frames."""

    def standardize_columns(sheet: Sheet) -> DataFrame:
        renames = {sheet.item: "item"} | (
            {sheet.measure: "measure"} if sheet.measure else {}
        )
        return frames.view(sheet).withColumnsRenamed(renames)

    union_df = union_with_label(
        "frame", {sheet.kind: standardize_columns(sheet) for sheet in SHEETS}
    )
    key_cols = [ROW_NO, "country_code", "year", "item", "coverage_category"]
    return union_df.select("frame", *key_cols, "measure", "introduced")


def frame_sizes(frames: Frames) -> DataFrame:
    """Return ``n_rows`` for each frame, both coverage views and the country lookup."""
    views = {
        **{sheet.kind: frames.frame(sheet) for sheet in SHEETS},
        "coverage_wuenic": frames.coverage(category=WUENIC),
        "coverage_admin": frames.coverage(category=ADMIN),
        "countries": frames.countries,
        "countries_with_region": frames.countries.filter("who_region IS NOT NULL"),
    }
    row_counts = {
        name: view.selectExpr("count(*) AS n_rows") for name, view in views.items()
    }
    return union_with_label("frame", row_counts)
