"""The antigen, disease and vaccine dimensions.

Raw labels are deduplicated during the scan, so only distinct values are cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.rows import drop_copies, first_per_key, union_with_label
from herdlake.plans.star.cleaning import clean_values, filter_raw_rows
from herdlake.schemas import (
    CASES,
    COVERAGE,
    DIM_ANTIGEN,
    DIM_DISEASE,
    DIM_VACCINE,
    INCIDENCE,
    ROW_NO,
    SCHEDULE,
    Sheet,
)
from herdlake.sources.raw import Sheets


def disease_dimension(sheets: Sheets) -> DataFrame:
    """Return one row per disease with its first description, preferring incidence over cases."""
    label_cols = ["disease", "disease_description"]
    order_cols = ["priority", ROW_NO]
    labels_by_priority = {
        priority: drop_copies(
            filter_raw_rows(sheets[sheet], sheet).select(ROW_NO, *label_cols)
        )
        for priority, sheet in enumerate((INCIDENCE, CASES))
    }
    cleaned_df = clean_values(
        union_with_label("priority", labels_by_priority), label_cols, keep=order_cols
    )
    first_labels_df = first_per_key(
        cleaned_df.filter("disease IS NOT NULL"), ["disease"], order_cols
    )
    return first_labels_df.select(label_cols).toDF(*DIM_DISEASE.columns)


def antigen_dimension(sheets: Sheets) -> DataFrame:
    """Return distinct (antigen, description) pairs. A code appears once per description."""
    return _distinct_labels(sheets, COVERAGE, "antigen_description").toDF(
        *DIM_ANTIGEN.columns
    )


def vaccine_dimension(sheets: Sheets) -> DataFrame:
    """Return distinct (vaccine, description) pairs. A code appears once per description."""
    return _distinct_labels(sheets, SCHEDULE, "vaccine_description").toDF(
        *DIM_VACCINE.columns
    )


def _distinct_labels(sheets: Sheets, sheet: Sheet, label_col: str) -> DataFrame:
    labels_df = (
        filter_raw_rows(sheets[sheet], sheet).select(sheet.item, label_col).distinct()
    )
    return (
        clean_values(labels_df, labels_df.columns)
        .filter(F.isnotnull(sheet.item))
        .distinct()
    )
