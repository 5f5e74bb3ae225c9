"""Country names and regions.

Both depend only on each label's first occurrence, which deduplication preserves. A single
column-pruned scan therefore reduces a sheet to its few distinct raw labels, which are reused for
filling missing names, the country dimension and the region lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.joins import lookup_join
from herdlake.operators.rows import (
    SALT_COLUMN,
    earliest_values,
    first_per_key,
    union_with_label,
    position_salt,
)
from herdlake.operators.sizing import fits_broadcast, with_known_size
from herdlake.plans.star.cleaning import clean_values, has_measure, is_country
from herdlake.schemas import MEASURE_SHEETS, PROGRAMME_SHEETS, ROW_NO, SHEETS, Sheet
from herdlake.sources.raw import Sheets

_LABEL_COLUMNS = ["country_code", "label"]


class CountryLabels:
    """Country names and regions extracted from the raw sheets.

    A row's label is the country name in the measure sheets and the region in the other two.
    With ``repair=False``, text is not cleaned and missing names are not filled from other rows.
    """

    def __init__(self, sheets: Sheets, repair: bool = True) -> None:
        self._sheets = sheets
        self._repair = repair
        self._scanned: dict[Sheet, DataFrame] = {}
        self._locks = {sheet: Lock() for sheet in SHEETS}

    def names(self, sheet: Sheet) -> DataFrame:
        """Return the code-to-name lookup used to fill missing names in a measure sheet."""
        labels_df = self._tidied(self._spellings(sheet))
        names_df = labels_df.withColumnsRenamed(
            {"country_code": "code", "label": "name"}
        )
        return earliest_values(names_df, "code", "name")

    def dimension(self) -> DataFrame:
        """Build the country dimension: one row per code that reports coverage, incidence or cases.

        Name and region each come from the code's first valid row, in declared sheet order.
        """
        name_expr = "coalesce(own, borrowed)" if self._repair else "own"
        is_measure_sheet = f"priority < {len(MEASURE_SHEETS)}"
        return (
            self._by_priority(SHEETS)
            .groupBy("priority", "country_code")
            .agg(
                F.expr("count(first_kept) > 0 AS survives"),
                F.expr("min_by(label, first_kept) AS own"),
                F.expr(f"min_by(label, IF(label IS NULL, NULL, {ROW_NO})) AS borrowed"),
            )
            .filter("survives")
            .groupBy("country_code")
            .agg(
                F.expr(
                    f"min_by({name_expr}, IF({is_measure_sheet}, priority, NULL)) AS country_name"
                ),
                F.expr(
                    f"min_by(own, IF({is_measure_sheet}, NULL, priority)) AS who_region"
                ),
                F.expr(f"bool_or({is_measure_sheet}) AS is_member"),
            )
            .filter("is_member")
            .drop("is_member")
        )

    def regions(self) -> DataFrame:
        """Return each code's region as in the dimension, reading only the two small sheets."""
        labels_df = self._by_priority(PROGRAMME_SHEETS)
        first_labels_df = first_per_key(
            labels_df, ["country_code"], ["priority", ROW_NO]
        )
        return first_labels_df.selectExpr("country_code", "label AS who_region")

    def _by_priority(self, sheets: Sequence[Sheet]) -> DataFrame:
        labels_by_priority = {
            priority: self._spellings(sheet) for priority, sheet in enumerate(sheets)
        }
        return self._tidied(union_with_label("priority", labels_by_priority))

    def _tidied(self, labels_df: DataFrame) -> DataFrame:
        if not self._repair:
            return labels_df
        return clean_values(
            labels_df,
            _LABEL_COLUMNS,
            [c for c in labels_df.columns if c not in _LABEL_COLUMNS],
        )

    def _spellings(self, sheet: Sheet) -> DataFrame:
        """Return each raw label's first row (``row_no``) and first valid row, per salt bucket."""
        with self._locks[sheet]:
            if sheet not in self._scanned:
                labels_df = (
                    self._sheets[sheet]
                    .filter(is_country(sheet))
                    .groupBy(
                        sheet.code,
                        "name" if sheet.measure else "who_region",
                        position_salt(),
                    )
                    .agg(
                        F.min(ROW_NO), F.min(F.when(has_measure(sheet), F.col(ROW_NO)))
                    )
                    .toDF(*_LABEL_COLUMNS, SALT_COLUMN, ROW_NO, "first_kept")
                )
                # Size only matters with repair enabled, which joins the labels back to a full sheet.
                self._scanned[sheet] = (
                    with_known_size(labels_df) if self._repair else labels_df
                )
            return self._scanned[sheet]


class CountryLookup:
    """A lookup table with one row per country, joined on country code.

    Detail rows, which have a ``row_no``, can be skewed towards one country. For these the lookup
    is sized once and broadcast if small; otherwise the join is salted. Rows without a ``row_no``
    are assumed to be aggregated, with few rows per country.
    """

    def __init__(self, countries: DataFrame) -> None:
        self._countries = countries
        self._measured: DataFrame | None = None
        self._lock = Lock()

    def is_small(self) -> bool:
        return fits_broadcast(self._countries)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        if ROW_NO not in df.columns:
            return df.join(self._countries, "country_code", how)
        with self._lock:
            if self._measured is None:
                self._measured = with_known_size(self._countries)
        return lookup_join(df, self._measured, ["country_code"], how)
