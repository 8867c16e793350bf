"""Tests for the normalization rules, using hand-computed expected values."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.audits.resolution import compute_tag_map_backfill
from ledgerloom.ingest.documents import with_status, with_ticker
from ledgerloom.ingest.landing import (
    get_raw_table,
    run_extraction_summary,
    run_land_raw_documents,
)
from ledgerloom.ingest.roster import run_validate_roster
from ledgerloom.model import FiscalYears
from ledgerloom.normalize.batch import run_normalize_financials
from ledgerloom.normalize.fallbacks import STANDARD_FALLBACKS, Fallback
from ledgerloom.normalize.feed import fallback_lineage
from ledgerloom.normalize.incremental import (
    normalize_changes,
    normalized_table,
    run_incremental_normalization,
)
from ledgerloom.normalize.resolution import resolve_annual
from ledgerloom.normalize.statements import normalize_documents, explode_statement_facts
from ledgerloom.sources.document_files import read_bundles, write_bundles
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import STANDARD_TAG_MAP, LineItem, TagMap
from tests.building import (
    TAG_MAP,
    company,
    make_datapoint,
    document,
    entry,
    make_dataframe,
    landing,
    read_json,
    collect_sorted_rows,
    write_inputs,
)
from tests.hostile import CORRUPT_PAYLOADS, EMPTY_PAYLOADS

PRIOR_YEAR_PERIOD = {"period_start": "2019-01-01", "period_end": "2019-12-31"}
BALANCE_SHEET_FIELDS = {"tag": "Assets", "period_start": None}

# Each case holds its datapoints as (value, field overrides) pairs and the expected resolved value.
RESOLUTION_CASES = {
    "other forms": ([(1, {"form": "10-Q"}), (2, {"form": "10-K/A"})], None),
    "other unit": ([(1, {"unit": "USD/shares"})], None),
    "329 days": ([(1, {"period_end": "2020-11-25"})], None),
    "330 days": ([(1, {"period_end": "2020-11-26"})], 1),
    "380 days": ([(1, {"period_end": "2021-1-15"})], 1),
    "381 days": ([(1, {"period_end": "2021-1-16"})], None),
    "shorter and older": (
        [(90, PRIOR_YEAR_PERIOD), (30, {"period_start": "2020-10-01"}), (100, {})],
        100,
    ),
    "refiled": ([(105, {"filed": "2021-06-01"}), (100, {})], 100),
    "no filing date": ([(1, {"filed": None}), (2, {})], 2),
    "full tie": ([(7, {}), (8, {})], 7),
    "second tag": ([(1, {"period_start": "2020-10-01"}), (2, {"tag": "Revenues"})], 2),
    "preferred but older": ([(2, {"tag": "Revenues"}), (1, PRIOR_YEAR_PERIOD)], 1),
    "winner without a value": ([(None, {}), (2, {})], None),
    "closing balance": (
        [
            (40, {**BALANCE_SHEET_FIELDS, "period_end": "2019-12-31"}),
            (50, BALANCE_SHEET_FIELDS),
        ],
        50,
    ),
    "undated balance": ([(9, {**BALANCE_SHEET_FIELDS, "period_end": "soon"})], 9),
}


def make_filing_datapoints(**values_by_tag):
    indexed_values = enumerate(values_by_tag.items())
    return [
        make_datapoint(n, value, tag=tag, accn=tag)
        for n, (tag, value) in indexed_values
    ]


def normalize(spark, points_by_ticker):
    raw_rows = [
        landing(1, ticker, document(points))
        for ticker, points in points_by_ticker.items()
    ]
    documents = with_ticker(make_dataframe(spark, "raw_documents", raw_rows))
    return explode_statement_facts(normalize_documents(documents, TAG_MAP))


def test_feed_and_documents_resolve_to_same_values(spark):
    points = {
        name: [
            make_datapoint(n, val, ticker=name, **overrides)
            for n, (val, overrides) in enumerate(case)
        ]
        for name, (case, _) in RESOLUTION_CASES.items()
    }
    expected = {name: value for name, (_, value) in RESOLUTION_CASES.items() if value}
    from_feed = resolve_annual(
        make_dataframe(spark, "datapoints", sum(points.values(), [])), TAG_MAP
    )
    assert dict(collect_sorted_rows(from_feed, "ticker", "value")) == expected
    assert (
        dict(collect_sorted_rows(normalize(spark, points).dropna(), "ticker", "value"))
        == expected
    )


def test_fallbacks_chain_and_fill_only_missing_values_with_complete_inputs(spark):
    filings = {
        "chained": make_filing_datapoints(Sales=100, Costs=60, Research=10, Overhead=5),
        "input missing": make_filing_datapoints(Sales=100, Costs=60, Research=10),
        "reported zero": make_filing_datapoints(Sales=100, Costs=60, Gross=0),
        "with helper": make_filing_datapoints(Current=30, LiabilitiesNoncurrent=70),
        "old helper": [
            *make_filing_datapoints(Current=30),
            make_datapoint(9, 70, tag="LiabilitiesNoncurrent", fy=2011),
        ],
    }
    computed = normalize(spark, filings).where("source_tag LIKE 'COMPUTED%'")
    assert collect_sorted_rows(computed, "ticker", "line_item", "value") == [
        ("chained", "gross_profit", 40),
        ("chained", "operating_income", 25),
        ("input missing", "gross_profit", 40),
        ("with helper", "total_liabilities", 100),
    ]


def test_custom_fallback_rule_is_applied(spark):
    custom_rule = Fallback("cost_of_revenue", ("total_revenue",), ("gross_profit",))
    feed = make_dataframe(
        spark, "datapoints", make_filing_datapoints(Sales=100, Gross=30)
    )
    lineage = fallback_lineage(feed, TAG_MAP, [*STANDARD_FALLBACKS, custom_rule])
    assert collect_sorted_rows(lineage, "value", "source_tag", "accession_number") == [
        (70, "COMPUTED: total_revenue - gross_profit", "Sales")
    ]


def test_tag_map_backfill_reports_inserts_updates_and_deletes(spark):
    new_tag_map = TagMap(
        (
            LineItem("total_revenue", "income_statement", ("Revenues", "Sales")),
            LineItem("eps", "income_statement", ("Eps",), unit="USD/shares"),
            *TAG_MAP.where(lambda item: item.name == "gross_profit"),
        )
    )
    points = make_filing_datapoints(Sales=1, Revenues=2, Costs=3, Gross=4)
    points.append(make_datapoint(9, 5, tag="Eps", unit="USD/shares"))
    changes = compute_tag_map_backfill(
        make_dataframe(spark, "datapoints", points), TAG_MAP, new_tag_map
    )
    assert collect_sorted_rows(changes, "line_item", "old_value", "new_value") == [
        ("cost_of_revenue", 3, None),
        ("eps", None, 5),
        ("total_revenue", 1, 2),
    ]


def test_payload_must_be_single_complete_json_object(spark):
    payloads = [*CORRUPT_PAYLOADS, '{"a": NaN}', '{"a": 1,}', *EMPTY_PAYLOADS]
    # Synthetic payloads that try to spoof the parser's end-of-input sentinel.
    payloads += [
        '{}, {"_end": true}] junk',
        '{}, {"_seal": ""}] junk',
        '{}, {"_seal": null}]',
    ]
    raw_df = make_dataframe(
        spark, "raw_documents", [landing(1, "AAA", payload) for payload in payloads]
    )
    valid_df = with_status(raw_df).where("status = 'parsed'")
    assert {payload for (payload,) in collect_sorted_rows(valid_df, "payload")} == set(
        EMPTY_PAYLOADS
    )


def test_large_document_round_trips_through_bundles(spark, out):
    raw_df = make_dataframe(spark, "raw_documents", [landing(1, "AAA", None)])
    large_df = raw_df.withColumn("payload", F.repeat(F.lit('é\r\n"x'), 5_000_000))
    write_bundles(large_df, out)
    checksum = F.sha2("payload", 256)
    assert (
        read_bundles(spark, out).select(checksum).collect()
        == large_df.select(checksum).collect()
    )


@pytest.fixture
def inputs(spark, tmp_path):
    tickers = ["GOOD", "EMPTY", "BROKEN", "ABSENT", None]
    raw_rows = [
        landing(
            1,
            "GOOD",
            document(make_filing_datapoints(Sales=100, Costs=60), indent=2),
            year=2025,
        ),
        landing(2, "GOOD", document(make_filing_datapoints(Sales=1))),
        landing(3, "EMPTY", "{}"),
        landing(4, "BROKEN", document(make_filing_datapoints(Sales=5))),
        # Intentionally truncated JSON.
        landing(5, "BROKEN", '{"facts": {', year=2025),
        landing(6, "STRAY", "{}"),
    ]
    roster = [entry(n, ticker) for n, ticker in enumerate(tickers)]
    return write_inputs(tmp_path / "in", {"roster": roster, "raw_documents": raw_rows})


def test_landing_quarantines_invalid_records_and_is_idempotent(spark, inputs, out):
    first_run = collect_sorted_rows(run_land_raw_documents(spark, inputs, out))
    assert collect_sorted_rows(run_land_raw_documents(spark, inputs, out)) == first_run
    assert collect_sorted_rows(get_raw_table(spark, out).read(), "landing_id") == [
        (1,),
        (3,),
    ]
    corrupt = spark.read.parquet(f"{out}/quarantine/corrupt_documents")
    assert collect_sorted_rows(corrupt, "landing_id") == [(5,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine/incomplete_entries"), "entry_id"
    ) == [(4,)]


def test_ingestion_summary_is_written_with_timing(spark, inputs, out):
    run_extraction_summary(spark, inputs, out)
    [summary] = read_json(f"{out}/extraction_summary")
    assert summary["succeeded"] == ["EMPTY", "GOOD"]
    assert [failure["error"] for failure in summary["failed"]] == ["absent", "corrupt"]
    assert datetime.fromisoformat(summary["run_started_at"]).tzname() == "UTC"
    assert summary["elapsed_seconds"] > 0


def test_rerun_overwrites_statements_and_summary(spark, inputs, out):
    run_normalize_financials(spark, inputs, out)
    facts = run_normalize_financials(spark, inputs, out, FiscalYears(2020, 2020))
    [summary] = read_json(f"{out}/normalization_summary")
    assert facts.count() == summary["total_values_attempted"] == 2 * len(TAG_MAP.names)
    assert summary["companies_skipped_count"] == 2
    skipped = collect_sorted_rows(
        spark.read.parquet(f"{out}/skipped_companies"), "ticker", "status"
    )
    assert skipped == [("ABSENT", "absent"), ("BROKEN", "corrupt")]
    files = Path(summary["output_files"]["income_statement"]).glob("*.csv")
    lines = {line for path in files for line in path.read_text().splitlines()}
    assert not any(",2019," in line for line in lines)
    assert lines >= {
        "ticker,fiscal_year,line_item,value,source_tag",
        "GOOD,2020,gross_profit,40.0000,COMPUTED: total_revenue - cost_of_revenue",
        "EMPTY,2020,total_revenue,,MISSING",
    }


def test_normalization_requires_only_roster_csv_and_raw_directory(spark, out, tmp_path):
    input_dir = tmp_path / "downloads"
    (input_dir / "raw").mkdir(parents=True)
    (input_dir / "roster.csv").write_text(
        'entry_id,ticker,name,cik,subsector\n1,A B,"A, Co",7,Chips'
    )
    (input_dir / "raw/A B_companyfacts.json").write_text(
        document(make_filing_datapoints(Revenues=100), indent=2)
    )
    (input_dir / "raw/notes.json").write_text("{}")
    facts = run_normalize_financials(spark, str(input_dir), out).dropna()
    assert collect_sorted_rows(facts, "ticker", "line_item", "value") == [
        ("A B", "total_revenue", 100)
    ]


def test_standard_tag_map_matches_sample_tables(spark, tiny_dir):
    sample = {
        replace(item, display_name=None)
        for item in InputTables(spark, tiny_dir).tag_map
    }
    assert set(TagMap(tuple(sample)).with_standard_names()) == set(STANDARD_TAG_MAP)
    assert all(item.display_name for item in STANDARD_TAG_MAP)


def test_incremental_runs_process_only_changed_documents(spark, inputs, out):
    changes = run_incremental_normalization(spark, inputs, out)
    assert set(collect_sorted_rows(changes, "ticker", "action")) == {
        ("GOOD", "updated"),
        ("BROKEN", "deleted"),
    }
    assert run_incremental_normalization(spark, inputs, out).isEmpty()

    late_arrivals = [
        landing(7, "BROKEN", "{}", year=2023),
        landing(8, "EMPTY", "{}", year=2026),
    ]
    companies = make_dataframe(
        spark, "dim_company", map(company, ["GOOD", "EMPTY", "BROKEN"])
    )
    table = normalized_table(spark, out)
    written = normalize_changes(
        table, make_dataframe(spark, "raw_documents", late_arrivals), companies, TAG_MAP
    )
    assert collect_sorted_rows(written, "landing_id") == [(8,)]
    assert set(
        collect_sorted_rows(explode_statement_facts(table.read()), "ticker")
    ) == {("GOOD",), ("EMPTY",)}


def test_empty_roster_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no entries"):
        run_validate_roster(spark, write_inputs(tmp_path, {}))


def test_tags_and_units_are_case_sensitive_and_allow_special_characters(spark):
    tag_unit_pairs = [
        ("Sales", "USD"),
        ("sales", "USD"),
        ("Sales", "usd"),
        ("a`b.c d", "USD/shares"),
    ]
    items = [
        LineItem(f"item{n}", "income_statement", (tag,), unit=unit)
        for n, (tag, unit) in enumerate(tag_unit_pairs)
    ]
    points = [
        make_datapoint(n, n, tag=tag, unit=unit)
        for n, (tag, unit) in enumerate(tag_unit_pairs)
    ]
    documents = with_ticker(
        make_dataframe(spark, "raw_documents", [landing(1, "AAA", document(points))])
    )
    facts = explode_statement_facts(
        normalize_documents(documents, TagMap(tuple(items)))
    ).dropna()
    assert collect_sorted_rows(facts, "line_item", "value") == [
        (f"item{n}", n) for n in range(4)
    ]


@pytest.mark.parametrize(
    ("tags_by_item", "expected"),
    [
        (
            {"a": ("Sales", "Other", "Sales"), "b": ("Other", "Sales"), "c": ()},
            [1, 2, None],
        ),
        ({"a": ("Unused", "Other")}, [2]),
        ({"a": ()}, [None]),
        ({}, []),
    ],
    ids=["shared and repeated tags", "an absent tag", "no tags", "no items"],
)
def test_normalization_handles_edge_case_tag_maps(spark, tags_by_item, expected):
    items = (
        LineItem(name, "income_statement", tags) for name, tags in tags_by_item.items()
    )
    payload = document([make_datapoint(1, 1), make_datapoint(2, 2, tag="Other")])
    documents = with_ticker(
        make_dataframe(spark, "raw_documents", [landing(1, "AAA", payload)])
    )
    [row] = normalize_documents(documents, TagMap(tuple(items)), fallbacks=()).collect()
    assert [fact.value for fact in row.facts if fact.fiscal_year == 2020] == expected
