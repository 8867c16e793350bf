"""File I/O for landed documents: one file per company as downloaded, or bundles for bulk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import SCHEMAS

DOCUMENT_SUFFIX = "_companyfacts.json"

_BUNDLE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # By default the reader rejects payloads longer than 20 million characters.
    "maxStringLen": 2**31 - 1,
}


def read_company_files(spark: SparkSession, download_dir: str) -> DataFrame:
    """A download folder's `<ticker>_companyfacts.json` files as landings, text unchanged."""
    df = spark.read.format("binaryFile").load(
        download_dir, pathGlobFilter=f"*{DOCUMENT_SUFFIX}"
    )
    utc_expr = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return df.select(
        F.xxhash64("path", "modificationTime").alias("landing_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.expr(utc_expr).alias("landed_at"),
        F.col("content").cast("string").alias("payload"),
    )


def write_bundles(landings: DataFrame, output_dir: str) -> None:
    """Write landings as JSON Lines files.

    With one file per company, file listing would be the slowest step of every downstream job.
    """
    df = landings.select("landing_id", "file_name", "landed_at", "payload")
    df.write.options(**_BUNDLE_OPTIONS).json(
        f"{output_dir}/document_files", mode="overwrite"
    )


def read_bundles(spark: SparkSession, output_dir: str) -> DataFrame:
    reader = spark.read.options(**_BUNDLE_OPTIONS, mode="FAILFAST")
    return reader.json(f"{output_dir}/document_files", SCHEMAS["raw_documents"])
