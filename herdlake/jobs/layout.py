"""Cluster fact tables by their query patterns, using data skipping instead of indexes.

Each fact table is sorted across files by antigen or disease, if present, then by country, year and
id. Parquet statistics let a filter on the code skip whole files, and a filter on country skip most
remaining pages. This needs no catalog, so any new session or external reader benefits. Including
the id in the sort key splits even a heavily skewed country-year into normally sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators.rows import union_with_label
from herdlake.operators.sizing import estimated_bytes, tasks_needed
from herdlake.plans.star.model import open_star
from herdlake.schemas import COUNTRY_YEAR, FACTS, ITEM_COLUMNS, Table
from herdlake.session import run_concurrently
from herdlake.sources import catalog, files
from herdlake.sources.outputs import dataset_folder
from herdlake.sources.workspace import (
    scratch_folder,
    stage_compressed,
    write_compressed,
)

# Fact tables up to this Parquet size are written as a single file, without a shuffle.
_SINGLE_FILE_MAX_BYTES = 4 << 20


def write_sorted_fact(df: DataFrame, fact: Table, path: str) -> None:
    """Write a fact table in clustering order. Materialize ``df`` first; it is read repeatedly."""
    item_columns = [ITEM_COLUMNS[fact]] if fact in ITEM_COLUMNS else []
    order = [*item_columns, *COUNTRY_YEAR, fact.key]
    write_compressed(
        _repartition_by_range(df, order).sortWithinPartitions(*order), path
    )


def _repartition_by_range(df: DataFrame, order: list[str]) -> DataFrame:
    """Range-partition ``df``, or coalesce it to one partition if it is small.

    Uses more partitions than ``spark.sql.shuffle.partitions`` if the sorts would otherwise spill.
    """
    if estimated_bytes(df) <= _SINGLE_FILE_MAX_BYTES:
        return df.coalesce(1)
    num_partitions = tasks_needed(df)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def write_clustered_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Clean raw sheets into clustered fact tables and return row counts per antigen or disease."""
    star = open_star(spark, data_dir)
    output = dataset_folder(spark, output_dir, "clustered")
    with scratch_folder(spark, "facts") as scratch_dir, output.publish() as folder:

        def write_fact(fact: Table) -> None:
            df = stage_compressed(star.table(fact), scratch_dir, fact.name)
            write_sorted_fact(df, fact, files.child(folder, fact.name))

        run_concurrently(spark, write_fact, FACTS)
    database = catalog.ensure_database(spark, database, output.root)
    for fact in FACTS:
        name = catalog.full_name(database, fact.name)
        catalog.replace_table(spark, name, fact.ddl, output.path(fact.name))

    def count_by_country_year(fact: Table) -> DataFrame:
        item_code = F.expr(f"string({ITEM_COLUMNS.get(fact, 'NULL')}) AS item_code")
        return output.read(fact.name).groupBy(item_code, *COUNTRY_YEAR).count()

    return (
        union_with_label(
            "table_name", {fact.name: count_by_country_year(fact) for fact in FACTS}
        )
        .groupBy("table_name", "item_code")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("count(country_code, year) AS n_country_years"),
        )
    )
