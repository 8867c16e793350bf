"""End-to-end tests for the staged pipeline and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerloom.cli import main


def test_stage_fails_when_upstream_outputs_are_missing(spark, tiny_dir, out):
    with pytest.raises(RuntimeError, match="land, normalize"):
        main(["build", tiny_dir, "--output-dir", out, "--only", "load"])


def test_cli_passes_options_to_job(spark, tiny_dir, out):
    main(["densify_grid", tiny_dir, "--years", "2020-2021", "--save", out])
    assert {row.fiscal_year for row in spark.read.parquet(out).collect()} == {
        2020,
        2021,
    }


def test_cli_can_query_views(spark, tiny_dir, capsys):
    main(
        [
            "sql",
            tiny_dir,
            "SELECT count(*) > 0 AS has_rows FROM semantic_company_year_metrics",
        ]
    )
    assert "true" in capsys.readouterr().out


def test_reversed_year_range_is_usage_error(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["normalize_financials", tiny_dir, "--years", "2023-2019"])
    assert "after the last" in capsys.readouterr().err
