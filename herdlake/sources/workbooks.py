"""Read Excel workbooks into DataFrames.

Each workbook is a row of ``file_id``, ``file_path``, ``sheet_kind`` and ``content``. Spark
distributes the files across tasks, Python parses their XML into strings, and Spark casts the values.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdlake.functions.text import parse_number
from herdlake.operators.numbering import number_rows
from herdlake.operators.rows import union_by_name
from herdlake.operators.sizing import scanned_bytes
from herdlake.schemas import NUMBER_COLUMNS, ROW_NO, SHEETS, Sheet
from herdlake.session import report_frame
from herdlake.sources import files, xlsx
from herdlake.sources.workspace import intermediate_folder, materialize

cloudpickle.register_pickle_by_value(xlsx)

DATA_SHEET = "Data"
EVEN_SCAN_BYTES_PER_CORE = 512 << 20
ZIPPED_BYTES_PER_TASK = 16 << 20
# Discriminator for decoded rows: a sheet kind or "receipts". Also the partition column on write.
DESTINATION = "destination"
POSITION_COLUMNS = ["file_id", "sheet_row"]
POSITION_DDL = "file_id bigint, sheet_row int"
SHEET_COLUMNS = list(dict.fromkeys(name for sheet in SHEETS for name in sheet.columns))

_HEADERS = {
    sheet.kind: {
        ("GROUP" if name == "geo_group" else name.upper()): name
        for name in sheet.columns
    }
    for sheet in SHEETS
}
_TEXT_DDL = ", ".join(
    [
        POSITION_DDL,
        *(
            f"{name} string"
            for name in ("sheet_kind", "file_path", "rejection", *SHEET_COLUMNS)
        ),
    ]
)


def workbooks_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load all ``.xlsx`` files (case-insensitive), assigning IDs in path order.

    The sheet kind is inferred from the file name, e.g. ``cases`` for ``reported-cases-data.xlsx``.
    """
    listing_df = _numbered_listing(spark, folder)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.option("pathGlobFilter", "*.[xX][lL][sS][xX]")
    scanned_df = reader.load(str(folder)).select("path", "content")

    # Spark's scan skips empty files and hidden files (names starting with "_" or "."). Hidden
    # files are read from copies named after their file IDs.
    staging_dir = intermediate_folder(spark)
    for file in (
        listing_df.where("length > 0")
        .join(scanned_df, "path", "left_anti")
        .toLocalIterator()
    ):
        files.copy(spark, file.path, files.child(staging_dir, f"{file.file_id}.xlsx"))
    id_expr = r"bigint(regexp_extract(path, r'(\d+)\.xlsx$', 1)) AS file_id"
    hidden_df = (
        reader.load(staging_dir)
        .selectExpr(id_expr, "content")
        .join(listing_df, "file_id")
    )
    empty_files_df = listing_df.where("length = 0").withColumn("content", F.lit(b""))

    kinds = "|".join(sheet.kind for sheet in SHEETS)
    return union_by_name(
        [scanned_df.join(listing_df, "path"), hidden_df, empty_files_df]
    ).select(
        "file_id",
        F.col("path").alias("file_path"),
        F.regexp_extract(F.lower("path"), f"({kinds})[^/]*$", 1).alias("sheet_kind"),
        "content",
    )


def _numbered_listing(spark: SparkSession, folder: str) -> DataFrame:
    xlsx_files = (
        file for file in files.walk(spark, folder) if file[0].lower().endswith(".xlsx")
    )
    sorted_df = report_frame(spark, xlsx_files, "path string, length bigint").orderBy(
        "path"
    )
    indexed_df = materialize(
        sorted_df.withColumn(ROW_NO, F.monotonically_increasing_id())
    )
    return materialize(number_rows(indexed_df, "file_id"))


def decode(
    workbooks_df: DataFrame,
    sheet_name: str = DATA_SHEET,
    input_bytes: int | None = None,
) -> DataFrame:
    """Decode a batch or stream of workbooks into typed sheet rows plus one status row per file.

    Use ``sheet_rows`` and ``file_statuses`` to separate the two. An invalid file does not fail the
    job: it produces no sheet rows, and its status row has a ``rejection`` reason. For a stream,
    ``input_bytes`` is the maximum micro-batch size, if known.
    """
    # Decoding costs far more than shuffling the compressed bytes, so repartition the files unless
    # the input is likely large enough for Spark's size-based splits to balance the load.
    cores = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if not workbooks_df.isStreaming:
        input_bytes = scanned_bytes(workbooks_df)
    if input_bytes is not None and input_bytes < cores * EVEN_SCAN_BYTES_PER_CORE:
        num_partitions = max(cores, input_bytes // ZIPPED_BYTES_PER_TASK)
        workbooks_df = workbooks_df.repartition(num_partitions, "file_id")
    schema = StructType.fromDDL(_TEXT_DDL)
    decoder = partial(
        xlsx.decode_batches,
        schema=to_arrow_schema(schema),
        headers=_HEADERS,
        sheet_name=sheet_name,
    )
    casts = {name: parse_number(name) for name in NUMBER_COLUMNS}
    destination = F.expr("IF(sheet_row IS NULL, 'receipts', sheet_kind)")
    return workbooks_df.mapInArrow(decoder, schema).withColumns(
        {**casts, DESTINATION: destination}
    )


def sheet_rows(decoded_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the rows of one sheet kind, with their position and data columns."""
    return decoded_df.where(F.col(DESTINATION) == sheet.kind).select(
        *POSITION_COLUMNS, *sheet.columns
    )


def file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one status row per file; ``rejection`` is null if the file was read successfully."""
    columns = ["file_id", "file_path", "sheet_kind", "rejection"]
    return decoded_df.where(F.col(DESTINATION) == "receipts").select(columns)


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    return file_statuses(decoded_df).where("rejection IS NOT NULL")
