"""Streaming tests for late data, duplicate delivery and failures before a batch is committed."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.normalize.incremental import normalized_table
from ledgerloom.normalize.statements import explode_statement_facts
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.streaming import alerts, documents, figures, intake, overdue
from ledgerloom.streaming.replay import BATCH_BYTES_SETTING, replay
from ledgerloom.streaming.sinks import PartitionedBatchLog, for_each_batch
from ledgerloom.streaming.statements import StreamingFactLoader
from tests.building import (
    TAG_MAP,
    company,
    make_datapoint,
    document,
    make_dataframe,
    landing,
    line,
    collect_sorted_rows,
    statement,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job on one micro-batch. With `crash`, fail between write and commit, then restart."""
    input_dir = str(tmp_path / "inbox")
    pending_failures = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failures(writer, handler):
        def process_batch(batch_df, batch_id):
            handler(batch_df, batch_id)
            if pending_failures:
                raise pending_failures.pop()

        return original_foreach_batch(writer, process_batch)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failures)

    def deliver_batch(job, table_name, rows, crash=False):
        make_dataframe(spark, table_name, rows).write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir)
        writer = job(stream_df).trigger(availableNow=True)
        if crash:
            pending_failures.append(OSError("stopped"))
            with pytest.raises(StreamingQueryException, match="stopped"):
                writer.start().awaitTermination()
        writer.start().awaitTermination()

    return deliver_batch


def test_interrupted_replay_delivers_each_row_exactly_once(spark, out):
    batches = {}
    pending_failures = [OSError("stopped")]

    def record_batch(batch_df, batch_id):
        if batch_id == 1 and pending_failures:
            raise pending_failures.pop()
        batches[batch_id] = [row.id for row in batch_df.collect()]

    source_df = spark.range(10, numPartitions=1)
    job = partial(for_each_batch, handler=record_batch, output_dir=out)
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(source_df, job, out)
    replay(source_df, job, out)
    assert len(batches) >= 3
    assert sorted(sum(batches.values(), [])) == list(range(10))


def test_second_replay_delivers_only_new_rows_at_configured_batch_size(spark, out):
    batches = []
    job = partial(
        for_each_batch,
        handler=lambda df, _: batches.append(collect_sorted_rows(df)),
        output_dir=out,
    )
    replay(spark.range(0), job, out)
    replay(spark.range(2, numPartitions=1), job, out)
    batches.clear()
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        replay(spark.range(6), job, out)
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert sorted(sum(batches, [])) == [(2,), (3,), (4,), (5,)]
    assert max(map(len, batches)) <= 2


def corrupt_files(base_dir, partition_pattern):
    """Corrupt the Parquet files in matching partitions so any batch that reads them fails."""
    files = list(Path(base_dir).glob(f"**/{partition_pattern}/**/*.parquet"))
    assert files
    for file in files:
        file.write_text("spoiled")


@pytest.mark.parametrize(
    "writer",
    [
        intake.ingest_datapoints,
        intake.monitor_activity,
        alerts.maintain_restatement_alerts,
    ],
)
def test_batch_prunes_unrelated_history_partitions(deliver, out, writer):
    job = partial(writer, output_dir=out)
    history = [
        make_datapoint(
            year,
            1,
            period_start=None,
            period_end=f"{year}-3-31",
            received_at=datetime(year, 6, 9),
        )
        for year in range(2010, 2021)
    ]
    deliver(job, "datapoints", history)
    corrupt_files(out, "shelf=201*")
    deliver(job, "datapoints", [history[-1], {**history[-1], "point_id": 1}])


def test_statement_row_refreshes_only_its_peer_group(spark, deliver, out, monkeypatch):
    companies_df = make_dataframe(
        spark, "dim_company", [company("AAA"), company("BBB"), company("CCC", "Robots")]
    )
    initial_facts = [
        fact
        for ticker in ("AAA", "BBB", "CCC")
        for year in (2022, 2023)
        for fact in statement(ticker, year, total_revenue=100, gross_profit=50)
    ]
    loader = StreamingFactLoader(companies_df, TAG_MAP, out)
    loader.start_from(make_dataframe(spark, "fact_financials", initial_facts))
    corrupt_files(out, "fiscal_year=2022")
    merge_results = {}

    def spy_merge(table, df, original_merge=ParquetTable.merge):
        return merge_results.setdefault(table, original_merge(table, df))

    monkeypatch.setattr(ParquetTable, "merge", spy_merge)
    deliver(loader.writer, "statement_rows", [line(1, "200")])
    assert collect_sorted_rows(merge_results[loader.margins], "ticker") == [("AAA",)]
    assert collect_sorted_rows(merge_results[loader.medians]) == [
        ("Chips", 2023, 0.375, None, 2)
    ]


def timestamp_on_day(day):
    return datetime(2021, 2, day, 23, 30)


def test_each_datapoint_is_stored_exactly_once(spark, deliver, out):
    job = partial(intake.ingest_datapoints, output_dir=out)
    first_batch = [make_datapoint(1, 1), make_datapoint(1, 1), make_datapoint(2, None)]
    deliver(job, "datapoints", first_batch)
    second_batch = [
        *first_batch,
        make_datapoint(3, 1),
        make_datapoint(4, 1, period_start="x"),
    ]
    deliver(job, "datapoints", second_batch, crash=True)
    assert collect_sorted_rows(
        intake.clean_datapoint_log(spark, out).read(), "point_id"
    ) == [(1,), (3,)]
    quarantined_df = intake.quarantined_datapoint_log(spark, out).read()
    assert collect_sorted_rows(quarantined_df, "point_id", "status") == [
        (2, "no_value"),
        (4, "bad_start"),
    ]


def test_ingestion_shuffles_once_per_write(deliver, out, monkeypatch):
    plans = []

    def spy_write(
        writer, path, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        if path.startswith(out):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    job = partial(intake.ingest_datapoints, output_dir=out)
    for point_id in (1, 2):
        deliver(
            job, "datapoints", [make_datapoint(point_id, 1), make_datapoint(9, None)]
        )
    assert [plan.count("Exchange") for plan in plans] == [1] * 4


def test_ingestion_scans_batch_at_most_three_times(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")
    rows = [make_datapoint(n, n % 5 or None) for n in range(20)]
    make_dataframe(spark, "datapoints", rows).coalesce(1).write.parquet(input_dir)
    stream_df = spark.readStream.schema(SCHEMAS["datapoints"]).parquet(input_dir)
    query = intake.ingest_datapoints(stream_df, out).trigger(availableNow=True).start()
    query.awaitTermination()
    # numInputRows counts a row again every time the batch is scanned.
    assert (
        0
        < sum(progress.numInputRows for progress in query.recentProgress)
        <= 3 * len(rows)
    )
    assert intake.clean_datapoint_log(spark, out).read().count() == 16
    assert intake.quarantined_datapoint_log(spark, out).read().count() == 4


def test_ingestion_handles_empty_batches_invalid_rows_and_nulls(spark, deliver, out):
    job = partial(intake.ingest_datapoints, output_dir=out)
    invalid_rows = [
        make_datapoint(1, None),
        make_datapoint(1, None),
        make_datapoint(2, 1, period_end=None),
    ]
    edge_cases = [
        make_datapoint(1, 1),
        make_datapoint(3, 1, ticker=None),
        make_datapoint(4, 1, received_at=None),
    ]
    for rows in ([], invalid_rows, [*invalid_rows, *edge_cases]):
        deliver(job, "datapoints", rows)
    assert collect_sorted_rows(
        intake.clean_datapoint_log(spark, out).read(), "point_id"
    ) == [(1,), (3,), (4,)]
    quarantined_df = intake.quarantined_datapoint_log(spark, out).read()
    assert collect_sorted_rows(quarantined_df, "point_id", "status") == [
        (1, "no_value"),
        (2, "bad_end"),
    ]


def test_late_rows_are_counted_in_their_event_time_week(spark, deliver, out):
    job = partial(intake.monitor_activity, output_dir=out)
    first_batch = [
        make_datapoint(1, 1, received_at=timestamp_on_day(21)),
        make_datapoint(2, 1, received_at=timestamp_on_day(23)),
    ]
    deliver(job, "datapoints", first_batch)
    late_row = make_datapoint(3, 1, received_at=timestamp_on_day(15), accn="b")
    deliver(job, "datapoints", [*first_batch, late_row], crash=True)
    weeks = intake.weekly_activity(spark, out).read().orderBy("week_start").collect()
    assert [(row.week_start.day, *row[2:]) for row in weeks] == [
        (15, 2, 2, 1, 0),
        (22, 1, 1, 1, 1),
    ]


def test_only_higher_ranked_candidate_replaces_annual_value(spark, deliver, out):
    job = partial(figures.maintain_annual_values, tag_map=TAG_MAP, output_dir=out)
    deliver(
        job,
        "datapoints",
        [make_datapoint(1, 10, tag="Revenues"), make_datapoint(2, 5, tag="Costs")],
    )
    deliver(
        job,
        "datapoints",
        [make_datapoint(3, 20), make_datapoint(4, 6, tag="Costs")],
        crash=True,
    )
    annual_df = figures.annual_values(spark, out).read()
    assert collect_sorted_rows(annual_df, "line_item", "value") == [
        ("cost_of_revenue", 5),
        ("total_revenue", 20),
    ]


def test_margin_is_emitted_once_revenue_and_net_income_arrive(spark, deliver, out):
    job = partial(figures.maintain_filing_margins, tag_map=TAG_MAP, output_dir=out)
    deliver(job, "datapoints", [make_datapoint(1, 200)])
    assert figures.filing_margins(spark, out).read().isEmpty()
    deliver(job, "datapoints", [make_datapoint(2, 50, tag="Net")], crash=True)
    assert collect_sorted_rows(
        figures.filing_margins(spark, out).read(), "net_margin"
    ) == [(0.25,)]


def test_late_row_can_retract_alert(spark, deliver, out):
    job = partial(alerts.maintain_restatement_alerts, output_dir=out)
    alerts_table = alerts.restatement_alerts(spark, out)
    first_batch = [
        make_datapoint(1, 10, received_at=timestamp_on_day(1)),
        make_datapoint(3, 20, received_at=timestamp_on_day(9)),
    ]
    deliver(job, "datapoints", first_batch)
    assert collect_sorted_rows(
        alerts_table.read(), "point_id", "previous_point_id"
    ) == [(3, 1)]
    deliver(
        job,
        "datapoints",
        [*first_batch, make_datapoint(2, 20, received_at=timestamp_on_day(5))],
        crash=True,
    )
    assert collect_sorted_rows(
        alerts_table.read(), "point_id", "previous_point_id"
    ) == [(2, 1)]


@pytest.mark.parametrize(("rows_per_task", "orderings"), [(1_000, 1), (10, 2)])
def test_only_long_series_are_repartitioned_by_hour(
    spark, deliver, out, monkeypatch, rows_per_task, orderings
):
    plans = []

    def spy_merge(table, df, remove_if, original_merge=ParquetTable.merge):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_merge(table, df, remove_if)

    monkeypatch.setattr(ParquetTable, "merge", spy_merge)
    monkeypatch.setattr(alerts, "ROWS_PER_TASK", rows_per_task)
    long_series = [
        make_datapoint(day, day // 10, received_at=timestamp_on_day(day))
        for day in range(1, 25)
    ]
    short_series = [
        make_datapoint(100 + day, day, ticker="BBB", received_at=timestamp_on_day(day))
        for day in (1, 2)
    ]
    job = partial(alerts.maintain_restatement_alerts, output_dir=out)
    for start in (0, 1):
        deliver(job, "datapoints", [*long_series, *short_series][start::2])
    alerts_df = alerts.restatement_alerts(spark, out).read()
    assert collect_sorted_rows(alerts_df, "point_id", "previous_point_id") == [
        (10, 9),
        (102, 101),
        (20, 19),
    ]
    assert plans[-1].count("Window [lag(_ending") == orderings
    assert plans[-1].count("Exchange hashpartitioning(_stretch") == orderings - 1


def test_alerts_do_not_reread_current_batch_from_history(
    spark, deliver, out, monkeypatch
):
    job = partial(alerts.maintain_restatement_alerts, output_dir=out)
    deliver(job, "datapoints", [make_datapoint(1, 10)])
    plans = []

    def append_and_corrupt(
        log, df, batch_id, *args, original_append=PartitionedBatchLog.append, **kwargs
    ):
        original_append(log, df, batch_id, *args, **kwargs)
        corrupt_files(out, f"batch={batch_id}")

    def spy_merge(table, df, remove_if, original_merge=ParquetTable.merge):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_merge(table, df, remove_if)

    monkeypatch.setattr(PartitionedBatchLog, "append", append_and_corrupt)
    monkeypatch.setattr(ParquetTable, "merge", spy_merge)
    deliver(job, "datapoints", [make_datapoint(2, 20)], crash=True)
    alerts_df = alerts.restatement_alerts(spark, out).read()
    assert collect_sorted_rows(alerts_df, "point_id", "previous_point_id") == [(2, 1)]
    # Expect one shuffle each for the historical rows, the batch's series and the batch itself.
    assert [plan.count("Exchange") for plan in plans] == [3, 3]


def test_duplicate_and_incomplete_datapoints_do_not_trigger_alerts(spark, deliver, out):
    job = partial(alerts.maintain_restatement_alerts, output_dir=out)
    null_key_rows = [
        make_datapoint(n, n, **{["ticker", "tag"][n % 2]: None}) for n in range(10, 16)
    ]
    deliver(
        job,
        "datapoints",
        [make_datapoint(3, None), make_datapoint(4, 4, period_end=None)],
    )
    deliver(
        job,
        "datapoints",
        [make_datapoint(1, 10), make_datapoint(1, 10), *null_key_rows[:4]],
    )
    deliver(
        job,
        "datapoints",
        [
            make_datapoint(1, 10),
            make_datapoint(2, 20),
            make_datapoint(2, 20),
            *null_key_rows,
        ],
    )
    alerts_df = alerts.restatement_alerts(spark, out).read()
    assert collect_sorted_rows(alerts_df, "point_id", "previous_point_id") == [(2, 1)]


def test_older_document_does_not_overwrite_newer_corrupt_document(spark, deliver, out):
    companies_df = make_dataframe(
        spark, "dim_company", [company("AAA"), company("BBB")]
    )
    job = partial(
        documents.normalize_landings,
        companies=companies_df,
        tag_map=TAG_MAP,
        output_dir=out,
    )
    valid_doc = document([make_datapoint(1, 10)])
    deliver(
        job,
        "raw_documents",
        [landing(1, "AAA", valid_doc, 2022), landing(2, "BBB", valid_doc, 2022)],
    )
    deliver(job, "raw_documents", [landing(3, "AAA", "[]", 2025)], crash=True)
    deliver(job, "raw_documents", [landing(4, "AAA", valid_doc, 2024)])
    facts_df = explode_statement_facts(normalized_table(spark, out).read())
    assert collect_sorted_rows(facts_df.dropna(), "ticker", "value") == [("BBB", 10)]
    assert collect_sorted_rows(
        documents.corrupt_documents(spark, out).read(), "landing_id"
    ) == [(3,)]


def test_documents_are_deduplicated_within_batch(spark, deliver, out):
    companies_df = make_dataframe(spark, "dim_company", [company("AAA")])
    job = partial(
        documents.normalize_landings,
        companies=companies_df,
        tag_map=TAG_MAP,
        output_dir=out,
    )
    deliver(
        job,
        "raw_documents",
        [landing(1, "AAA", document([make_datapoint(1, 10)]), 2022)] * 2,
    )
    assert collect_sorted_rows(
        normalized_table(spark, out).read(), "ticker", "landing_id"
    ) == [("AAA", 1)]


def test_upsert_keeps_highest_valid_row_id_regardless_of_arrival_order(
    spark, deliver, out
):
    companies_df = make_dataframe(
        spark, "dim_company", [company("AAA"), company("BBB", "Robots")]
    )
    initial_facts = statement(
        "AAA", 2023, total_revenue=100, gross_profit=50
    ) + statement("BBB", 2020, x=1)
    loader = StreamingFactLoader(companies_df, TAG_MAP, out)
    loader.start_from(make_dataframe(spark, "fact_financials", initial_facts))
    deliver(
        loader.writer, "statement_rows", [line(9, "200"), line(10, "n/a")], crash=True
    )
    deliver(loader.writer, "statement_rows", [line(1, "500")])
    medians = collect_sorted_rows(
        loader.medians.read(), "subsector", "median_gross_margin"
    )
    assert medians == [("Chips", 0.25), ("Robots", None)]
    assert collect_sorted_rows(loader.rejected.read(), "row_id", "reason") == [
        (10, "value: number")
    ]


def test_margins_and_medians_do_not_rescan_stored_tables(
    spark, deliver, out, monkeypatch
):
    loader = StreamingFactLoader(
        make_dataframe(spark, "dim_company", [company("AAA")]), TAG_MAP, out
    )
    loader.start_from(
        make_dataframe(
            spark, "fact_financials", statement("AAA", 2023, gross_profit=50)
        )
    )
    input_files = {}

    def spy_merge(table, df, original_merge=ParquetTable.merge):
        input_files[table] = df.inputFiles()
        return original_merge(table, df)

    monkeypatch.setattr(ParquetTable, "merge", spy_merge)
    deliver(loader.writer, "statement_rows", [line(1, "200")])
    assert input_files[loader.margins] == input_files[loader.medians] == []
    assert collect_sorted_rows(loader.medians.read()) == [
        ("Chips", 2023, 0.25, None, 1)
    ]


def test_medians_handle_null_duplicate_superseded_and_rejected_rows(
    spark, deliver, out
):
    companies_df = make_dataframe(
        spark, "dim_company", [company("AAA"), company("BBB")]
    )
    initial_facts = statement(
        "AAA", 2023, total_revenue=100, gross_profit=50, net_income=10
    )
    loader = StreamingFactLoader(companies_df, TAG_MAP, out)
    loader.start_from(make_dataframe(spark, "fact_financials", initial_facts * 2))
    asset_fields = {"ticker": "BBB", "line_item": "total_assets"}
    first_batch = [
        line(5, "200"),
        line(6, None, line_item="net_income"),
        line(7, "3", **asset_fields),
    ]
    superseded_rows = [
        line(5, "400"),
        line(1, "9", line_item="net_income"),
        line(2, "4", **asset_fields),
    ]
    for rows in (first_batch * 2, superseded_rows, [line(8, "1", ticker=None)]):
        deliver(loader.writer, "statement_rows", rows)
        assert collect_sorted_rows(loader.medians.read()) == [
            ("Chips", 2023, 0.25, None, 2)
        ]
    assert collect_sorted_rows(
        loader.facts.read().where("ticker = 'BBB'"), "value", "row_id"
    ) == [(3, 7)]


def test_overdue_filing_opens_alert_and_late_rows_close_or_retract_it(
    spark, deliver, out
):
    job = partial(overdue.watch_for_overdue_filers, output_dir=out)
    alerts_table = overdue.overdue_alerts_table(spark, out)

    def deliver_and_get_alerts(*filings, crash=False):
        rows = [
            make_datapoint(1, 1, ticker=ticker, accn=accn, received_at=datetime(*ymd))
            for ticker, accn, *ymd in filings
        ]
        deliver(job, "datapoints", rows, crash)
        return collect_sorted_rows(
            alerts_table.read(), "ticker", "days_overdue", "status"
        )

    assert deliver_and_get_alerts(("A", "1", 2021, 1, 1), ("B", "1", 2021, 1, 1)) == []
    assert deliver_and_get_alerts(("C", None, 2022, 1, 17)) == [
        ("A", 1, "open"),
        ("B", 1, "open"),
    ]
    resolving_filings = [
        ("A", "2", 2022, 1, 20),
        ("B", "2", 2022, 1, 25),
        ("B", "2", 2022, 1, 16),
    ]
    assert deliver_and_get_alerts(*resolving_filings, crash=True) == [
        ("A", 4, "closed")
    ]
