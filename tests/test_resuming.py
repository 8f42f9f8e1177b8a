"""Test restart recovery and idempotency of incremental tables and streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

import pytest

from netcensus.analytics.incremental import CountSeries, CurrentDump, NetworkHistory
from netcensus.functions.columns import create_small_dataframe
from netcensus.plans import ingest, streams
from netcensus.plans.inputs import InputTables
from netcensus.sources import files
from netcensus.streaming import reports
from netcensus.streaming.alerts import MoveAlerts, NewNetworkAlerts
from tests.support.plans import scanned_rows, shuffled_rows
from tests.support.tables import (
    assert_tables_equal,
    query_definition,
    collect_sorted_rows,
)

UNORDERED_STREAMS = [
    streams.stream_georeference,
    streams.stream_daily_vendor_counts,
    streams.stream_live_commune_counts,
]
STREAMS = [*UNORDERED_STREAMS, streams.stream_new_networks, streams.stream_move_alerts]


@contextmanager
def stopped_at(module, function: str, call: int):
    """Inject a failure just before the `call`th call to `function` and expect the enclosed job to raise it."""
    original = getattr(module, function)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise InterruptedError("stopped here")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped here"
    ):
        patch.setattr(module, function, fail_on_nth_call)
        yield


def run_job_with_sightings(spark, job, *sightings: tuple[int, str, str]) -> None:
    """Append synthetic reports to the job's input directory and process all available data.

    Each sighting is an (update_id, bssid, lat) tuple. The ID is also used as the Unix timestamp.
    """
    rows = [
        (
            update_id,
            update_id,
            bssid,
            lat,
            "0",
            None,
            None,
            datetime.fromtimestamp(update_id, UTC),
        )
        for update_id, bssid, lat in sightings
    ]
    input_dir = f"{job.folder}/inbox"
    create_small_dataframe(spark, rows, reports.REPORT_SCHEMA).write.mode(
        "append"
    ).parquet(input_dir)
    reports.run_available_now(job.writer(reports.read_reports(spark, input_dir)))


def test_stores_late_report_once_and_drops_duplicates(spark, tmp_path):
    job = MoveAlerts(spark, str(tmp_path))
    bssid = "020000000001"
    first = (1, bssid, "0")
    late = (2, bssid, "50")
    third = (3, bssid, "0")
    for batch in ([first, third], [late, first], [late, third]):
        run_job_with_sightings(spark, job, *batch)
    assert collect_sorted_rows(job.read()) == []
    assert collect_sorted_rows(job.read_late().select("update_id", "lat")) == [
        (2, 50.0)
    ]


def test_small_batch_avoids_full_state_scan(spark, town_dir, tmp_path):
    dump_df = spark.range(500_000).selectExpr("format_string('%012X', id) AS bssid")
    job = NewNetworkAlerts(
        spark, str(tmp_path), dump_df, InputTables(spark, town_dir).vendors()
    )
    run_job_with_sightings(spark, job, (1, "FFFFFF000001", "0"))
    with scanned_rows(spark) as row_counts:
        run_job_with_sightings(
            spark, job, *[(2, bssid, "0") for bssid in ("000000000ABC", "FFFFFF000002")]
        )
    assert 0 < sum(row_counts) < 20_000
    assert collect_sorted_rows(job.read().select("bssid")) == [
        ("FFFFFF000001",),
        ("FFFFFF000002",),
    ]


def test_only_new_reports_are_pending_unless_history_changes(spark, tmp_path):
    def process_pending(*update_ids: int) -> list[int]:
        archive_df = create_small_dataframe(
            spark, [(update_id,) for update_id in update_ids], "update_id bigint"
        )
        timestamped_df = archive_df.selectExpr(
            "*", "timestamp_seconds(update_id) AS received"
        )
        processed_ids = []
        for period_dir, period_df in reports.split_pending_periods(
            timestamped_df, str(tmp_path), 2
        ):
            processed_ids += [
                update_id for update_id, _ in collect_sorted_rows(period_df)
            ]
            files.mark_finished(spark, period_dir)
        return processed_ids

    assert process_pending(1, 3, 5) == [1, 3, 5]
    assert process_pending(1, 3, 5) == []
    assert process_pending(1, 3, 5, 7) == [7]
    assert process_pending(1, 2, 3, 5, 7) == [1, 2, 3, 5, 7]
    assert process_pending(1, 2, 3, 5, 7) == []


def test_preserves_configured_state_store_provider(spark, tmp_path, configure):
    provider = reports.ROCKSDB_PROVIDER.replace("RocksDB", "HDFSBacked")
    configure({reports.STATE_STORE_PROVIDER_CONF: provider})
    reports.deduplicate_stream(
        reports.read_reports(spark, str(tmp_path)), ["update_id"]
    )
    assert spark.conf.get(reports.STATE_STORE_PROVIDER_CONF) == provider


def test_upsert_is_order_independent_and_idempotent(spark, town_dir, tmp_path):
    inputs = InputTables(spark, town_dir)
    current_dump = CurrentDump(spark, str(tmp_path))
    current_dump.start_from(inputs.dump(2019))
    for bucket in (2, 0, 1, 2):
        current_dump.merge(
            inputs.table("wifi_updates").where(f"pmod(update_id, 3) = {bucket}")
        )
    assert_tables_equal(
        current_dump.read(), query_definition(town_dir, "upsert_dump_updates")
    )


def test_upserts_large_batch_without_shuffling_stored_dump(
    spark, as_if_large, tmp_path
):
    def make_sightings(ids_df, updated: int):
        null_columns = [
            f"string(NULL) AS {name}" for name in ("bssid", "lat", "lon", "data")
        ]
        return ids_df.selectExpr(
            "id", *null_columns, f"'{updated}' AS updated", "id AS update_id"
        )

    current_dump = CurrentDump(spark, str(tmp_path))
    current_dump.start_from(make_sightings(spark.range(100_000), 5))
    with shuffled_rows(spark) as row_counts:
        current_dump.merge(make_sightings(spark.range(99_900, 100_100), 7))
        current_dump.merge(make_sightings(spark.range(99_800, 100_200), 3))
        result_pdf = current_dump.read().toPandas()
    assert result_pdf.id.is_unique
    assert result_pdf.updated.value_counts().to_dict() == {
        "5": 99_900,
        "7": 200,
        "3": 100,
    }
    assert 0 < sum(row_counts) < 10_000


def test_merging_latest_year_is_idempotent(spark, town_dir, tmp_path):
    ingest.network_history_merge(spark, town_dir, output_dir=str(tmp_path))
    history = NetworkHistory(spark, f"{tmp_path}/history")
    history.merge(InputTables(spark, town_dir).networks(2019), 2019)
    assert_tables_equal(
        history.read(), query_definition(town_dir, "network_history_merge")
    )


def test_dumps_can_be_added_incrementally_and_out_of_order(spark, town_dir, tmp_path):
    inputs = InputTables(spark, town_dir)
    series = CountSeries(spark, str(tmp_path))
    lines_df = inputs.table("dump_lines")
    atlas = inputs.atlas()
    for date in ("2020-08-28", "2020-02-28", "2020-01-28", "2020-03-28"):
        assert series.add(lines_df.where(lines_df.file_name.contains(date)), atlas) == [
            date
        ]
    assert series.add(lines_df, atlas) == [
        f"2020-0{month}-28" for month in (4, 5, 6, 7)
    ]
    assert series.add(lines_df, atlas) == []
    assert_tables_equal(
        series.changes(), query_definition(town_dir, "monthly_dump_changes")
    )
