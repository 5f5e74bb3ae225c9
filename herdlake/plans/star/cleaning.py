"""Cleaning rules for the raw sheets.

Order matters. Country rows are filtered before text is trimmed, so a padded ``COUNTRIES`` counts as
a rollup. Missing names can also be filled from rows without a measure. Deduplication runs last, so
coverage values of 101 and 105 are duplicates once clamped. A missing measure is never imputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import clamp, nan_to_null, round_to_bigint
from herdlake.functions.selection import (
    NOT_NULL,
    FilterCondition,
    get_active_filters,
    get_literal_values,
    build_predicate,
)
from herdlake.functions.text import (
    MISSING_TEXT,
    clean_text,
    parse_year,
    trim_whitespace,
    yes_or_no,
)
from herdlake.operators.rows import drop_copies, drop_copies_large, fill_nulls_by_key
from herdlake.operators.sizing import fits_broadcast, is_costly_to_shuffle
from herdlake.schemas import (
    COUNTRY_GROUP,
    FOOTER_PREFIX,
    NUMBER_COLUMNS,
    ROW_NO,
    Field,
    Sheet,
)

# Placeholder for a blank target group or age in the schedule.
NOT_SPECIFIED = "NOT_SPECIFIED"


def _clamp_percentage(column: str) -> Column:
    # Adding 0 normalizes -0 to 0. Streaming state compares bytes and would treat them as distinct.
    return clamp(F.col(column), 0.0, 100.0) + 0.0


def _text_or_not_specified(column: str) -> Column:
    return F.coalesce(clean_text(column), F.lit(NOT_SPECIFIED))


# Cleaning rule per sheet column. Unlisted columns are cleaned as plain text.
_CLEANING_RULES = {
    **dict.fromkeys(NUMBER_COLUMNS, nan_to_null),
    "coverage": _clamp_percentage,
    "year": parse_year,
    "intro": yes_or_no,
    "targetpop": _text_or_not_specified,
    "ageadministered": _text_or_not_specified,
}


def cleaned_value(column: str) -> Column:
    return _CLEANING_RULES.get(column, clean_text)(column)


def is_footer(sheet: Sheet) -> Column:
    """Check whether a raw row is the export's timestamp footer. Never null."""
    return F.expr(f"startswith({sheet.marker}, '{FOOTER_PREFIX}') IS TRUE")


def is_country(sheet: Sheet) -> Column:
    """Check whether a raw row describes a single country. Treat a null result as false."""
    if sheet.measure:
        return F.expr(f"{sheet.marker} = '{COUNTRY_GROUP}'")
    return F.expr(f"NOT startswith({sheet.marker}, '{FOOTER_PREFIX}')")


def has_measure(sheet: Sheet) -> Column:
    """Check that a raw row's measure, if the sheet has one, is neither null nor NaN."""
    if sheet.measure:
        return F.expr(f"{sheet.measure} IS NOT NULL AND NOT isnan({sheet.measure})")
    return F.lit(True)


def filter_raw_rows(
    raw_df: DataFrame,
    sheet: Sheet,
    filters: Mapping[str, FilterCondition] | None = None,
) -> DataFrame:
    """Return raw country rows that have a measure and will match ``filters`` once cleaned."""
    # Spark evaluates predicates in this order, and the caller's filters are the most selective.
    predicates = [
        _raw_value_predicate(column, condition)
        for column, condition in get_active_filters(filters or {}).items()
    ]
    return raw_df.filter(
        reduce(and_, [*predicates, is_country(sheet), has_measure(sheet)])
    )


def _raw_value_predicate(column: str, condition: FilterCondition) -> Column:
    values = get_literal_values(condition)
    if values is None or column in _CLEANING_RULES:
        return build_predicate(cleaned_value(column), condition)
    # A predicate on a trimmed value cannot be pushed down to Parquet, but `contains` can, which
    # skips row groups where no value contains a requested code.
    codes = [value for value in values if value not in MISSING_TEXT]
    contains_code = reduce(
        or_, (F.col(column).contains(code) for code in codes), F.lit(False)
    )
    return contains_code & trim_whitespace(column).isin(codes)


def clean_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the cleaned ``columns``."""
    cleaned_df = df.select(*keep, *map(cleaned_value, columns)).toDF(*keep, *columns)
    # A one-row stack is a no-op that blocks predicate pushdown. Otherwise Catalyst inlines the
    # cleaning into every later filter, until the generated method is too long for the JVM to compile.
    column_list = ", ".join(columns)
    return cleaned_df.selectExpr(*keep, f"stack(1, {column_list}) AS ({column_list})")


def clean_sheet(
    raw_df: DataFrame,
    sheet: Sheet,
    names_df: DataFrame | None,
    filters: Mapping[str, FilterCondition],
) -> DataFrame:
    """Return a sheet's cleaned, deduplicated rows with their source row numbers.

    ``names_df`` maps each code to the name used to fill nulls, for sheets that need it.
    ``filters`` refer to cleaned values and give the same result as filtering afterwards, but are
    applied during the scan.
    """
    active_filters = get_active_filters(filters)
    # Not-null filters drop too few rows to justify cleaning a column twice.
    scan_filters = {
        column: condition
        for column, condition in active_filters.items()
        if condition is not NOT_NULL
    }
    not_null_cols = [column for column in active_filters if column not in scan_filters]
    columns = [name for name in sheet.columns if name != "geo_group"]

    def filter_and_clean(conditions: Mapping[str, FilterCondition]) -> DataFrame:
        return clean_values(
            filter_raw_rows(raw_df, sheet, conditions), columns, keep=[ROW_NO]
        )

    df = filter_and_clean(scan_filters)
    if names_df is not None and (scan_filters or fits_broadcast(names_df)):
        df = fill_nulls_by_key(df, names_df, "code", "name")
    elif names_df is not None:
        # The join would shuffle the whole sheet. Rescanning for rows with a null name is cheaper.
        filled_df = fill_nulls_by_key(
            filter_and_clean({"name": F.isnull}), names_df, "code", "name"
        )
        df = df.filter("name IS NOT NULL").unionByName(filled_df)
    deduplicate = (
        drop_copies_large
        if not scan_filters and is_costly_to_shuffle(raw_df)
        else drop_copies
    )
    return deduplicate(df.dropna(subset=not_null_cols) if not_null_cols else df)


def to_star_columns(
    cleaned_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Map cleaned sheet columns to star schema names and types, rounding counts to integers."""
    columns = [
        round_to_bigint(field.source) if field.type == "bigint" else field.source
        for field in fields
    ]
    return cleaned_df.select(*keep, *columns).toDF(
        *keep, *(field.name for field in fields)
    )


def clean_to_star_columns(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Clean raw rows into star schema columns. Stateless, drops no rows and supports streaming."""
    return to_star_columns(
        clean_values(df, [field.source for field in fields], keep), fields, keep
    )


def rollup_rows(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the pre-aggregated regional, income-group and global rows of a measure sheet.

    Mixing them with country rows would double-count people. Source values are preserved, except
    that the year is parsed and NaN is converted to null.
    """
    numeric_cols = {
        name: nan_to_null(name) for name in sheet.columns if name in NUMBER_COLUMNS
    }
    is_rollup = ~is_country(sheet).eqNullSafe(True) & ~is_footer(sheet)
    return raw_df.filter(is_rollup).withColumns(
        {"year": parse_year("year"), **numeric_cols}
    )
