"""Tests for build costs: file scans, executor caching and per-row storage."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.governance.contracts import Contract
from larder.marketing import gold
from larder.marketing import jobs as marketing
from larder.plans.domain import Plan
from larder.plans.steps import DetailGold, Silver, Validated
from larder.session import create_local_df, materialize
from larder.sources.tables import Table
from tests.support import collect_sorted, count_file_scans


def make_plan_with_fact(spark, lake, first_id):
    contract = Contract("fact", {"id": "bigint"}, non_negative=["id"])
    steps = [
        Silver("events", lambda: spark.range(first_id, 2)),
        DetailGold(contract, lambda df: df, "silver.events"),
    ]
    return Plan(lake, "rh", steps)


@pytest.mark.parametrize(
    ("runs", "is_cached"),
    [
        ([["silver.events"], ["gold.fact"]], False),
        ([["silver.events", "gold.fact"]], False),
        ([["gold.fact"]], True),
    ],
)
def test_detail_gold_is_cached_only_if_inputs_are_not_stored(
    spark, lake, monkeypatch, runs, is_cached
):
    cached_flags, original_write = [], Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df: cached_flags.append(df.is_cached)
        or original_write(table, df),
    )
    plan = make_plan_with_fact(spark, lake, 0)
    for step_keys in runs:
        plan.run(step_keys)
    assert cached_flags[-1] == is_cached
    assert collect_sorted(lake.table("rh", "gold", "fact").read()) == [(0,), (1,)]


def test_uncached_gold_table_is_validated_before_write(spark, lake):
    results = make_plan_with_fact(spark, lake, -1).run(["silver.events", "gold.fact"])
    assert (
        results["gold.fact"].status == "refused"
        and not Path(lake.path("rh", "gold", "fact")).exists()
    )


def test_quarantine_is_written_after_silver_populates_cache(spark, lake, monkeypatch):
    silver = lake.table("rh", "silver", "events")
    exists_flags = []
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df: exists_flags.append(silver.exists())
        or original_write(table, df),
    )
    step = Validated(
        "events",
        lambda: spark.range(3).selectExpr(
            "id", "if(id = 0, 'zero', NULL) AS motivo_erro"
        ),
    )
    result = Plan(lake, "rh", [step]).run([step.key])[step.key]
    assert exists_flags == [False, True] and result.counts == {
        "silver": 2,
        "quarantine": 1,
    }


def test_ingestion_timestamp_is_stored_as_int64(spark, lake):
    make_plan_with_fact(spark, lake, 0).run(["silver.events"])
    files = Path(lake.path("rh", "silver", "events")).rglob("*.parquet")
    columns = [column for file in files for column in pq.ParquetFile(file).schema]
    assert {
        column.physical_type for column in columns if column.name == "data_ingestao"
    } == {"INT64"}


def test_funnel_and_profile_share_one_scan_of_contacts(spark, lake, exports):
    plan = marketing.plan(spark, exports, lake.root)
    plan.run(
        ["silver.lead", "silver.interacao", "silver.cliente", "silver.cliente_segmento"]
    )
    funnel, profile = plan.view(
        f"gold.{marketing.FUNNEL}", f"gold.{marketing.CLIENT_PROFILE}"
    )
    assert not any(
        "/silver/interacao/" in file
        for file in [*funnel.inputFiles(), *profile.inputFiles()]
    )
    assert (count_file_scans(funnel), count_file_scans(profile)) == (2, 3)


@pytest.mark.parametrize("is_summed_up", [False, True])
def test_raw_and_preaggregated_contacts_agree_on_null_and_duplicate_ids(
    spark, is_summed_up
):
    day = date(2025, 1, 1)
    earlier_ts = datetime(2025, 1, 2)
    later_ts = datetime(2025, 1, 3)
    leads = create_local_df(
        spark,
        [
            *[(1, 7, "convertido", day, "site")] * 2,
            (2, 8, "perdido", day, None),
            (None, 7, "novo", None, None),
        ],
        "id_lead long, id_cliente long, status string, data_entrada date, fonte string",
    )
    contacts = create_local_df(
        spark,
        [
            (1, 1, 20, later_ts),
            *[(2, 1, 10, earlier_ts)] * 2,
            (3, None, 30, earlier_ts),
            (4, 9, None, None),
        ],
        "id_interacao long, id_lead long, id_campanha long, data_hora timestamp_ntz",
    )
    if is_summed_up:
        leads = materialize(gold.with_contacts(leads, contacts), "leads")
        contacts = None
    empty_string_exprs = [
        f"'' AS {name}" for name in ("nome", "email", "telefone", "cidade", "origem")
    ]
    clients = spark.range(7, 9).selectExpr(
        "id AS id_cliente", *empty_string_exprs, "DATE '2025-01-05' AS data_cadastro"
    )
    assert collect_sorted(gold.build_conversion_funnel(leads, contacts, clients)) == [
        (None, gold.NO_TRAFFIC_SOURCE, 0, 1, 0, 0, None, 100, 0),
        (day, gold.NO_TRAFFIC_SOURCE, 0, 1, 1, 0, 4, 33.33, 0),
        (day, "site", 10, 2, 0, 2, 4, 66.67, 100),
    ]
    empty_segments = create_local_df(spark, [], "id_cliente long, nome_segmento string")
    profile = gold.build_client_profile(clients, empty_segments, leads, contacts)
    assert collect_sorted(profile.select("id_cliente", "total_interacoes")) == [
        (7, 6),
        (8, 0),
    ]
    assert gold.build_conversion_funnel(leads.limit(0), contacts, clients).isEmpty()
