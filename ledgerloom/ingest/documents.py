"""Select each company's latest document, validate it and extract its datapoints."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.roster import get_roster_companies
from ledgerloom.model import MONEY_TYPE
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.operators.narrowing import filter_by_ids
from ledgerloom.operators.selection import last_per_group
from ledgerloom.sources.document_files import DOCUMENT_SUFFIX
from ledgerloom.sources.outputs import write_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import new_scratch_path

PARSED = "parsed"
CORRUPT = "corrupt"
ABSENT = "absent"

LANDING_ORDER = ["landed_at", "landing_id"]
DATAPOINT_FIELDS = ["period_start", "period_end", "val", "accn", "fy", "form", "filed"]

_DATAPOINT_SCHEMA = (
    f"struct<start: string, end: string, val: {MONEY_TYPE}, accn: string, fy: int, form: string, "
    "filed: string>"
)
# Taxonomies, tags and units are open-ended, so they are map keys rather than struct fields.
FACTS_SCHEMA = (
    f"map<string, map<string, struct<units: map<string, array<{_DATAPOINT_SCHEMA}>>>>>"
)

_PERIOD_NAMES = {"start": "period_start", "end": "period_end"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_ticker(landings: DataFrame) -> DataFrame:
    """Filter landings to company documents and derive `ticker` from the file name."""
    file_name = F.col("file_name")
    ticker = F.left(file_name, F.length(file_name) - len(DOCUMENT_SUFFIX))
    return landings.where(file_name.endswith(DOCUMENT_SUFFIX)).withColumn(
        "ticker", ticker
    )


def get_latest_landings(landings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return `ticker`, `landed_at` and `landing_id` for each company's latest landing."""
    latest = last_per_group(
        with_ticker(landings), ["ticker"], LANDING_ORDER, LANDING_ORDER
    )
    # An inner join is not pushed below the aggregate, so it sees only one row per ticker.
    return latest.join(companies.select("ticker"), "ticker")


def get_latest_documents(landings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest document, with no fallback to an older one if it is corrupt.

    Landings are selected from metadata alone, then the payloads are filtered without a shuffle.
    """
    return with_ticker(
        filter_by_ids(
            landings, get_latest_landings(landings, companies).select("landing_id")
        )
    )


def _parse_payloads(documents: DataFrame, **field_types: str) -> DataFrame:
    """Parse each `payload`, adding `status` and the top-level fields in `field_types`.

    `from_json` stops after the first value and ignores trailing content. To detect that, the
    payload is wrapped in an array and followed by a sentinel, which the parser reaches only if the
    payload is exactly one complete value. The sentinel is random, so no payload can contain it.
    """
    fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in {**field_types, "_seal": "string"}.items()
    )
    sentinel = secrets.token_hex()
    wrapped = F.concat(F.lit("["), "payload", F.lit(f', {{"_seal": "{sentinel}"}}]'))
    parsed = F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
    document = F.get("_parsed", 0)
    has_sentinel = F.get("_parsed", 1)["_seal"] == sentinel
    is_valid = (F.size("_parsed") == 2) & document.isNotNull() & has_sentinel
    return with_columns_once(documents, {"_parsed": parsed}).select(
        *documents.columns,
        F.when(is_valid, PARSED).otherwise(CORRUPT).alias("status"),
        *[F.when(is_valid, document[name]).alias(name) for name in field_types],
    )


def with_status(documents: DataFrame) -> DataFrame:
    """Add `status`: `parsed` if the payload is one complete JSON object, else `corrupt`."""
    return _parse_payloads(documents)


def with_facts(documents: DataFrame) -> DataFrame:
    """Replace `payload` with `status` and `facts`. `facts` is null for corrupt payloads."""
    return _parse_payloads(documents, facts=FACTS_SCHEMA).drop("payload")


def with_series(
    documents: DataFrame, taxonomy: str, tag_units: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace `payload` with `status` and `series`, the datapoints for each pair in `tag_units`.

    The distinct (tag, unit) pairs become fields of the parse schema, so the parser skips everything
    else without materializing it. A series missing from a document is null.
    """
    units_by_tag: dict[str, list[str]] = {}
    for tag, unit in tag_units:
        units_by_tag.setdefault(tag, []).append(unit)

    def build_schema(format_name: Callable[[int, str], str]) -> str:
        def build_struct(dtypes: Mapping[str, str]) -> str:
            fields = (
                f"{format_name(i, name)}: {dtypes[name]}"
                for i, name in enumerate(dtypes)
            )
            return f"struct<{', '.join(fields)}>"

        def build_concept(units: Sequence[str]) -> str:
            return build_struct(
                {
                    "units": build_struct(
                        dict.fromkeys(units, f"array<{_DATAPOINT_SCHEMA}>")
                    )
                }
            )

        return build_struct(
            {
                taxonomy: build_struct(
                    {tag: build_concept(units) for tag, units in units_by_tag.items()}
                )
            }
        )

    # Spark resolves field names case-insensitively but `USD` is not `usd`, so select by position.
    named_schema = build_schema(lambda _, name: "`" + name.replace("`", "``") + "`")
    positional_facts = F.col("facts").cast(build_schema(lambda index, _: f"_{index}"))
    tag_indices = {tag: index for index, tag in enumerate(units_by_tag)}
    paths = (
        f"facts._0._{tag_indices[tag]}._0._{units_by_tag[tag].index(unit)}"
        for tag, unit in tag_units
    )
    series = F.expr(f"array({', '.join(paths)})").cast(
        f"array<array<{_DATAPOINT_SCHEMA}>>"
    )
    parsed = (
        _parse_payloads(documents, facts=named_schema)
        .drop("payload")
        .withColumn("facts", positional_facts)
    )
    return with_columns_once(parsed, {"series": series}).drop("facts")


def flatten_facts(parsed: DataFrame) -> DataFrame:
    """Explode `facts` into one row per datapoint, with its zero-based array index as `pos`."""
    passthrough_columns = [name for name in parsed.columns if name != "facts"]
    path_columns = [*passthrough_columns, "taxonomy", "tag", "unit"]
    return (
        parsed.select(
            *passthrough_columns, F.explode_outer("facts").alias("taxonomy", "tags")
        )
        .select(
            *passthrough_columns,
            "taxonomy",
            F.explode_outer("tags").alias("tag", "concept"),
        )
        .select(
            *path_columns[:-1], F.explode_outer("concept.units").alias("unit", "points")
        )
        .select(*path_columns, F.posexplode("points").alias("pos", "point"))
        .select(*path_columns, "pos", "point.*")
        .withColumnsRenamed(_PERIOD_NAMES)
    )


def run_flatten_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each roster company's latest document into a table of datapoints."""
    tables = InputTables(spark, data_dir)
    documents = get_latest_documents(
        tables.landings, get_roster_companies(tables.roster)
    )
    datapoints = flatten_facts(with_facts(documents).select("ticker", "facts"))
    return write_table(
        datapoints, output_dir or new_scratch_path(spark, "flatten"), "datapoints"
    )
