"""Turning "which values do you want" arguments into filters."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = str | int | float
# One value, several values, an expression to equal, a test on the column, or None for "any".
FilterCondition = Value | Collection[Value] | Column | Callable[[Column], Column] | None

# The choice of any value but null.
NOT_NULL: FilterCondition = F.isnotnull


@dataclass(frozen=True)
class GreaterThan:
    """The choice of numbers above a bound. Unlike any test, it can be pushed into a raw scan."""

    bound: float
    or_equal: bool = False

    def __call__(self, number: Column) -> Column:
        return number >= self.bound if self.or_equal else number > self.bound


def get_literal_values(choice: FilterCondition) -> list | None:
    """The plain values that a choice names, or None if it is an expression, a test or unset."""
    if isinstance(choice, Value):
        return [choice]
    if choice is None or isinstance(choice, Column) or callable(choice):
        return None
    return list(choice)


def build_predicate(column: Column, choice: FilterCondition) -> Column:
    """Whether the column holds a chosen value. Null never matches a value."""
    if isinstance(choice, Column):
        return column == choice
    if callable(choice):
        return choice(column)
    return column.isin(get_literal_values(choice))


def get_active_filters(
    selection: Mapping[str, FilterCondition],
) -> dict[str, FilterCondition]:
    """The selection without the columns that it leaves open."""
    return {
        column: choice for column, choice in selection.items() if choice is not None
    }


def filter_rows(rows: DataFrame, selection: Mapping[str, FilterCondition]) -> DataFrame:
    """Keep the rows that match every choice of the selection."""
    for column, choice in get_active_filters(selection).items():
        rows = rows.filter(build_predicate(F.col(column), choice))
    return rows


def resolve_names(
    names: Iterable[str] | None, known: Collection[str], what: str
) -> list[str]:
    """The given names, each once, or else all known ones. An unknown name is an error."""
    names = list(dict.fromkeys(names or known))
    if unknown := [name for name in names if name not in known]:
        raise ValueError(f"unknown {what} {unknown}; choose from {sorted(known)}")
    return names
