"""CSV readers and writers for the loader's statement files and for exported reports."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerloom.functions.arithmetic import REPORT_DECIMAL_PLACES
from ledgerloom.model import STATEMENT_TYPES
from ledgerloom.sources.files import Files

log = logging.getLogger(__name__)

# Standard CSV, with Spark's whitespace trimming disabled so that strings round-trip unchanged.
LOSSLESS_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

REPORT_NULL = "NULL"


def statement_folders(output_dir: str) -> dict[str, str]:
    """Return the CSV partition directory for each statement type."""
    return {
        name: f"{output_dir}/statements/statement_type={name}"
        for name in STATEMENT_TYPES
    }


def write_statements(df: DataFrame, output_dir: str) -> None:
    """Write CSV partitioned by `statement_type` in a single pass, with nulls as empty fields."""
    writer = df.write.options(**LOSSLESS_CSV, partitionOverwriteMode="static")
    writer.partitionBy("statement_type").csv(
        f"{output_dir}/statements", mode="overwrite"
    )


def read_statements(
    spark: SparkSession, output_dir: str, schema: str | StructType
) -> DataFrame:
    """Read all statement partitions into one DataFrame. `schema` includes `statement_type`.

    Missing partitions are skipped with a warning.
    """
    fs = Files(spark, output_dir)
    for statement_type, path in statement_folders(output_dir).items():
        if not fs.exists(path):
            log.warning("skipping %s: nothing at %s", statement_type, path)
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_CSV)
        .csv(f"{output_dir}/statements")
    )


def _format_report_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        value = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
    elif isinstance(field.dataType, DoubleType):
        value = value.cast(f"decimal(38,{REPORT_DECIMAL_PLACES})")
    return F.coalesce(value.cast("string"), F.lit(REPORT_NULL))


def export_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Export a report as CSV with quoted strings and unquoted numbers and NULLs, in row order.

    Spark's CSV writer quotes either every field or only those that need it, so the lines are built
    as text. Each task writes one file, with the header prepended to its first row. An empty report
    produces a header-only file.
    """
    header = ",".join(f'"{column}"' for column in report.columns) + "\n"
    partition_row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    line = F.concat(
        F.when(partition_row_index == 0, header).otherwise(""),
        F.concat_ws(",", *map(_format_report_field, report.schema)),
    )
    writer = report.select(line).write.option("maxRecordsPerFile", 0).mode("overwrite")
    path = f"{output_dir}/reports/{name}"
    fs = Files(report.sparkSession, output_dir)
    writer.text(path)
    if not fs.size(path):
        header_df = report.sparkSession.range(1, numPartitions=1).select(
            F.lit(header.rstrip())
        )
        header_df.write.mode("overwrite").text(path)


def read_report(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an exported report.

    Spark also parses a quoted "NULL" as null. Reports never contain null strings, so nulls in
    string columns are restored to the literal "NULL".
    """
    reader = spark.read.schema(schema).options(**LOSSLESS_CSV, nullValue=REPORT_NULL)
    return reader.csv(f"{output_dir}/reports/{name}").fillna(REPORT_NULL)
