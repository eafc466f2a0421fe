"""Each stream is interrupted right after a table commit, forcing it to replay that micro-batch on restart."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from larder.session import create_local_df
from larder.sources.tables import Table, UnsafeAppend
from larder.streaming import finance, marketing, personnel
from larder.streaming.arrivals import FileStreamSource, append_idempotently
from tests.support import collect_sorted


@pytest.fixture
def run_with_a_stop(spark, lake, tmp_path, monkeypatch, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = FileStreamSource(str(tmp_path / "arrivals"), files_per_batch=1)
    original_commit = Table._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError

    def run(start_stream, schema, first_batch, second_batch):
        create_local_df(spark, first_batch, schema).coalesce(1).write.parquet(
            source.folder
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_commit", commit_then_fail)
            start_stream(lake, source).awaitTermination()
        create_local_df(spark, second_batch, schema).coalesce(1).write.mode(
            "append"
        ).parquet(source.folder)
        start_stream(lake, source).awaitTermination()

    return run


def make_contact_row(interaction_id, lead_id, event_time, interaction_type="Email"):
    return (interaction_id, lead_id, 7, interaction_type, "App", event_time, "text")


def test_interactions_are_written_exactly_once(lake, run_with_a_stop):
    first_batch = [make_contact_row(1, 1, "2025-01-01 10:00:00")] * 2 + [
        make_contact_row(2, 1, "unreadable")
    ]
    second_batch = [
        first_batch[0],
        make_contact_row(3, 1, "2020-01-01 10:00:00", "Reserva feita"),
    ]
    run_with_a_stop(
        marketing.interactions_to_silver,
        marketing.INTERACTION_SCHEMA,
        first_batch,
        second_batch,
    )
    silver_df = lake.table("mkt", "silver", "interacao").read()
    assert collect_sorted(silver_df.select("id_interacao", "tipo")) == [
        (1, "email"),
        (3, "reserva"),
    ]


def test_late_interaction_updates_hourly_aggregate_without_double_counting_leads(
    lake, run_with_a_stop
):
    event_times = ["2024-01-01 10:00:00", "2024-01-09 10:00:00", "2025-06-01 08:00:00"]
    first_batch = [
        make_contact_row(i, 1, event_time) for i, event_time in enumerate(event_times)
    ]
    late_rows = [
        make_contact_row(4, 1, "01/01/2024 10:59:59", " RESERVA "),
        make_contact_row(5, None, "2024-01-01 10:30:00", None),
    ]
    second_batch = [first_batch[0], *late_rows]
    run_with_a_stop(
        marketing.campaign_hours,
        marketing.INTERACTION_SCHEMA,
        first_batch,
        second_batch,
    )
    assert collect_sorted(lake.table("mkt", "gold", marketing.HOURLY_TABLE).read()) == [
        (7, datetime(2024, 1, 1, 10), 3, 1, 1),
        (7, datetime(2024, 1, 9, 10), 1, 1, 0),
        (7, datetime(2025, 6, 1, 8), 1, 1, 0),
    ]
    latest = lake.table("mkt", "gold", marketing.HOURLY_TABLE).version()
    assert [
        folder[-10:] for folder in latest.folders if int(folder[1:9]) == latest.number
    ] == ["2024-01-01"]


def test_streaming_append_rejects_table_written_by_batch_job(spark, lake):
    table = lake.table("mkt", "silver", "interacao")
    table.write(spark.range(2))
    with pytest.raises(UnsafeAppend, match="batch job"):
        append_idempotently(table, spark.range(2), 0)


def test_late_cash_entry_is_counted_once_on_its_event_date(lake, run_with_a_stop):
    event_date = date(2024, 1, 1)

    def make_entry_row(
        entry_id, direction, amount, booked_at, entry_type="Conta receber"
    ):
        return (
            entry_id,
            event_date,
            direction,
            entry_type,
            None,
            amount,
            None,
            None,
            booked_at,
        )

    first_batch = [
        make_entry_row(1, "entrada", 10, datetime(2024, 1, 1, 23)),
        make_entry_row(2, "entrada", 99, None, entry_type=None),
    ]
    second_batch = [
        first_batch[0],
        make_entry_row(3, None, 4, datetime(2026, 1, 1)),
        make_entry_row(4, "saida", None, None, entry_type="outro"),
    ]
    run_with_a_stop(
        finance.cash_days, finance.CASH_BOOK_SCHEMA, first_batch, second_batch
    )
    daily_df = lake.table("fin", "gold", finance.DAILY_TABLE).read()
    assert collect_sorted(daily_df) == [
        (event_date, "1_receita", 2, 14, 6, 1),
        (event_date, "9_outros", 1, 0, 0, 0),
    ]


def test_failure_between_sink_writes_does_not_drop_or_duplicate_absences(
    spark, lake, run_with_a_stop
):
    def make_absence_row(absence_id, employee_id, table="ausencia"):
        return (
            absence_id,
            table,
            employee_id,
            None,
            "falta",
            "pendente",
            "2024-01-01",
            None,
            "2024-01-02",
            "03/01/2024",
        )

    def start_stream(lake, source):
        return personnel.route_absences(lake, source, employees=spark.range(1, 2))

    first_batch = [
        make_absence_row(1, 1),
        make_absence_row(2, 9),
        make_absence_row(3, 1, "other"),
    ]
    second_batch = [make_absence_row(1, 1), make_absence_row(None, 1)]
    run_with_a_stop(start_stream, personnel.ABSENCE_SCHEMA, first_batch, second_batch)
    assert collect_sorted(
        lake.table("rh", "silver", "ausencia").read().select("id", "dias_ausencia")
    ) == [(1, 2), (1, 2)]
    assert collect_sorted(
        lake.table("rh", "quarantine", "ausencia").read().select("id", "motivo_erro")
    ) == [
        (None, "id obrigatorio"),
        (2, "colaborador_id nao encontrado"),
    ]
