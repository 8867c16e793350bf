"""Builders for small test inputs. All companies, figures and documents are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.tag_map import LineItem, TagMap

TAG_MAP = TagMap(
    (
        LineItem(
            "total_revenue",
            "income_statement",
            ("Sales", "Turnover", "Revenues"),
            "Revenue",
        ),
        LineItem("cost_of_revenue", "income_statement", ("Costs",)),
        LineItem("gross_profit", "income_statement", ("Gross",)),
        LineItem("research_and_development_expense", "income_statement", ("Research",)),
        LineItem("sga_expense", "income_statement", ("Overhead",)),
        LineItem("operating_income", "income_statement", ("Operating",)),
        LineItem("net_income", "income_statement", ("Net", "Operating", "Net"), ""),
        LineItem("total_assets", "balance_sheet", ("Assets", "Resources")),
        LineItem("total_liabilities", "balance_sheet", ("Liabilities",)),
        LineItem("current_liabilities", "balance_sheet", ("Current",)),
        LineItem("operating_cash_flow", "cash_flow_statement", ("CashIn",)),
        LineItem("capital_expenditures", "cash_flow_statement", ("Capex",)),
    )
)


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_datapoint(point_id: int, val: object, **overrides: object) -> dict:
    """Build a datapoint that defaults to 2020 sales from an annual filing."""
    return {
        "point_id": point_id,
        "ticker": "AAA",
        "taxonomy": "us-gaap",
        "tag": "Sales",
        "unit": "USD",
        "period_start": "2020-01-01",
        "period_end": "2020-12-31",
        "val": money(val),
        "accn": "a-1",
        "fy": 2020,
        "fp": "FY",
        "form": "10-K",
        "filed": "2021-02-15",
        "received_at": datetime(2021, 2, 15, 12),
        **overrides,
    }


def document(datapoints: Iterable[dict], indent: int | None = None) -> str:
    facts = {}
    for point in datapoints:
        concept = facts.setdefault(point["taxonomy"], {}).setdefault(
            point["tag"], {"units": {}}
        )
        fact = {name: point[name] for name in ("accn", "fy", "form", "filed")}
        fact |= {"start": point["period_start"], "end": point["period_end"]}
        if point["val"] is not None:
            fact["val"] = float(point["val"])
        concept["units"].setdefault(point["unit"], []).append(fact)
    return json.dumps({"entityName": "Made Up Inc.", "facts": facts}, indent=indent)


def landing(
    landing_id: int, ticker: str, payload: str | None, year: int = 2024
) -> dict:
    return {
        "landing_id": landing_id,
        "file_name": f"{ticker}_companyfacts.json",
        "landed_at": datetime(year, 6, 1),
        "payload": payload,
    }


def entry(entry_id: int, ticker: str | None, **overrides: object) -> dict:
    defaults = {"name": f"{ticker} Inc.", "cik": entry_id, "subsector": "Chips"}
    return {"entry_id": entry_id, "ticker": ticker, **defaults, **overrides}


def company(ticker: str, subsector: str = "Chips") -> dict:
    return {"ticker": ticker, "company_name": f"{ticker} Inc.", "subsector": subsector}


def statement(ticker: str, year: int, **values: object) -> list[dict]:
    """Build one fact row per keyword argument. None marks a missing value."""
    return [
        {
            "ticker": ticker,
            "fiscal_year": year,
            "line_item": line_item,
            "value": money(value),
            "source_tag": "MISSING" if value is None else "Tag",
        }
        for line_item, value in values.items()
    ]


def line(row_id: int, value: str | None, **overrides: object) -> dict:
    """Build a statement file row that defaults to 2023 revenue."""
    return {
        "row_id": row_id,
        "statement_type": "income_statement",
        "ticker": "AAA",
        "fiscal_year": "2023",
        "line_item": "total_revenue",
        "value": value,
        "source_tag": "Tag",
        **overrides,
    }


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the input tables as Parquet. The tag map defaults to `TAG_MAP`, the rest to empty."""
    tag_map_rows = [
        {
            "line_item": item.name,
            "statement_type": item.statement_type,
            "display_name": item.display_name,
            "tags": item.tags,
        }
        for item in TAG_MAP
    ]
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = {"tag_map": tag_map_rows, **tables}.get(name, [])
        table = _to_arrow_table(name, rows).drop(["unit"] if name == "tag_map" else [])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def read_json(directory: str) -> list[dict]:
    """Read all records from a directory of JSON Lines files."""
    texts = [path.read_text() for path in sorted(Path(directory).glob("*.json"))]
    return [json.loads(record) for text in texts for record in text.splitlines()]
