"""Constraint checks that count or list violations without modifying the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.joins import lookup_join
from herdlake.operators.rows import union_by_name
from herdlake.plans.star.model import Star
from herdlake.schemas import (
    COUNTRY_YEAR,
    DIMENSIONS,
    FACT_INCIDENCE,
    FACTS,
    FOREIGN_KEYS,
    MEASURE_FACTS,
    STAR_TABLES,
    Table,
)
from herdlake.session import report_frame
from herdlake.sources.workspace import materialize


def count_keys(df: DataFrame, table: Table) -> tuple[int, DataFrame]:
    """Return the total row count and ``n_rows`` for each duplicate key, including null.

    Fact IDs are dense and rarely duplicated, so each bucket of 64 IDs is reduced to a count and a
    bitmap before the shuffle. Only buckets with more rows than set bits are counted per ID.
    """
    if not table.sheet:
        counts_df = materialize(df.groupBy(table.key).agg(F.count("*").alias("n_rows")))
        return counts_df.agg(F.sum("n_rows")).first()[0] or 0, counts_df.filter(
            "n_rows > 1"
        )

    ids_df = df.selectExpr(table.key, f"coalesce(shiftright({table.key}, 6), 0) AS run")
    bitmap_sql = f"bit_or(shiftleft(1L, int({table.key} & 63)))"
    is_candidate = F.expr(f"count(*) > coalesce(bit_count({bitmap_sql}), 0) AS suspect")
    buckets_df = ids_df.groupBy("run").agg(F.count("*").alias("size"), is_candidate)
    n_rows, has_candidates = buckets_df.agg(F.sum("size"), F.bool_or("suspect")).first()
    candidates_df = lookup_join(
        ids_df,
        buckets_df.filter("suspect"),
        ["run"],
        "left_semi",
        spread_by=[table.key],
    )
    duplicates_df = (
        candidates_df.groupBy(table.key)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return n_rows or 0, (
        materialize(duplicates_df) if has_candidates else duplicates_df.limit(0)
    )


def primary_keys(star: Star) -> DataFrame:
    """Count total rows, duplicate primary keys and affected rows for each table."""

    def summarize_duplicates(table: Table) -> DataFrame:
        n_rows, duplicates_df = count_keys(star.table(table), table)
        return duplicates_df.selectExpr(
            f"{n_rows}L AS n_rows",
            "count(*) AS n_repeated_keys",
            "coalesce(sum(n_rows), 0) AS n_rows_affected",
        )

    return star.per_table(STAR_TABLES, summarize_duplicates)


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return every primary key value that appears in more than one row."""

    def list_duplicates(table: Table) -> DataFrame:
        _, duplicates_df = count_keys(star.table(table), table)
        return duplicates_df.selectExpr(f"string({table.key}) AS key_value", "n_rows")

    return star.per_table(STAR_TABLES, list_duplicates)


def required_columns(star: Star) -> DataFrame:
    """Return ``n_null`` for every required column, scanning each table once."""

    def count_nulls(table: Table) -> DataFrame:
        return (
            star.table(table)
            .filter(" OR ".join(f"{name} IS NULL" for name in table.required))
            .selectExpr(
                *(f"count_if({name} IS NULL) AS {name}" for name in table.required)
            )
            .unpivot([], None, "column_name", "n_null")
        )

    return star.per_table(STAR_TABLES, count_nulls)


def foreign_keys(star: Star) -> DataFrame:
    """Count orphan fact rows and distinct orphan keys for each foreign key.

    An existence check runs first, since duplicate rows cannot affect its result. Exact counts are
    computed only for fact tables that have orphan keys.
    """
    dim_keys_df = star.per_table(
        DIMENSIONS,
        lambda dim: star.table(dim).unpivot([], [dim.key], "column_name", "code"),
    )

    def find_orphans(df: DataFrame, key_cols: list[str]) -> DataFrame:
        refs_df = df.unpivot([], key_cols, "column_name", "code").filter(
            "code IS NOT NULL"
        )
        return (
            refs_df.groupBy(refs_df.columns)
            .count()
            .join(dim_keys_df, refs_df.columns, "left_anti")
        )

    def summarize_orphans(fact: Table) -> DataFrame:
        parent_tables = {
            parent.key: parent.name for child, parent in FOREIGN_KEYS if child == fact
        }
        key_cols = list(parent_tables)
        orphans_df = report_frame(star.spark, [], "column_name string, count bigint")
        if not find_orphans(star.occurrences(fact, key_cols), key_cols).isEmpty():
            orphans_df = find_orphans(star.rows(fact), key_cols)
        totals_df = orphans_df.groupBy("column_name").agg(
            F.sum("count").alias("n_orphan_rows"), F.count("*").alias("n_orphan_keys")
        )
        relationships_df = report_frame(
            star.spark, parent_tables.items(), "column_name string, parent_table string"
        )
        return relationships_df.join(totals_df, "column_name", "left").fillna(0)

    return star.per_table(FACTS, summarize_orphans)


def fact_grain(star: Star) -> DataFrame:
    """Return natural keys with more than one fact row, with their minimum and maximum values.

    These keys cause join fan-out and are overweighted in averages.
    """
    renames = {"antigen_code": "item_code", "disease_code": "item_code"}
    measures_df = union_by_name(
        star.rows(fact)
        .withColumnsRenamed(renames)
        .selectExpr(
            "*",
            f"'{fact.name}' AS table_name",
            f"double({fact.sheet.measure}) AS value",
        )
        for fact in MEASURE_FACTS
    )
    return (
        measures_df.groupBy(
            "table_name", *COUNTRY_YEAR, "item_code", "coverage_category"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("n_rows > 1")
    )


def rate_bases(star: Star) -> DataFrame:
    """Summarize rate denominators per disease, flagging diseases with several as ``mixed``."""
    return (
        star.rows(FACT_INCIDENCE)
        .filter("disease_code IS NOT NULL")
        .groupBy("disease_code", "denominator")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("country_code").alias("n_countries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .withColumn(
            "mixed", F.count("denominator").over(Window.partitionBy("disease_code")) > 1
        )
    )
