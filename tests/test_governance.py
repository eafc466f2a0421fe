"""Data governance tests. All personal data in this module is synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.governance.contracts import (
    Contract,
    check_contract,
    parse_contracts,
    publish,
)
from larder.governance.privacy import ALREADY_MASKED, MASKS, mask_for_group
from larder.governance.service_levels import audit_product, check_service_levels
from larder.governance.usage import accesses_by_table, usage_by_day_and_sku
from larder.operators.joins import lookup
from larder.plans.company import list_products
from larder.session import create_local_df
from tests.support import collect_sorted

CONTRACT = parse_contracts("""
name: people
columns: {id: integer, pay: "decimal(5, 2)", email: varchar, card: string, note: string}
key: [id]
non_negative: [pay, absent]
personal_data: {email: email, card: masked}
privileged_groups: [admin]
completeness: {email: 75}
freshness: hourly
""")["people"]
SCHEMA = "id int, pay decimal(5,2), email string, card string, note string"


@pytest.fixture
def people(spark):
    return create_local_df(
        spark,
        [(1, 5, "abcd@x.test", "1***2", None), (2, None, "e@x.test", None, "ok")],
        SCHEMA,
    )


@pytest.fixture
def table(lake):
    return lake.table("rh", "gold", "people")


def get_failed_checks(report):
    return collect_sorted(report.filter("NOT passed").drop("passed"))


def test_contract_defines_schema_types_and_nullability():
    assert (
        CONTRACT.schema.simpleString()
        == "struct<id:int,pay:decimal(5,2),email:string,card:string,note:string>"
    )
    assert [column.name for column in CONTRACT.schema if not column.nullable] == ["id"]


@pytest.mark.parametrize(
    "mistake",
    [{"key": ["other"]}, {"freshness": "sometimes"}, {"personal_data": {"x": "name"}}],
)
def test_invalid_contract_raises_value_error(mistake):
    with pytest.raises(ValueError, match="contract things"):
        Contract("things", {"id": "int"}, **mistake)


def test_all_declared_products_have_a_key_a_description_and_known_masks():
    assert len(list_products()) == 31
    for _, contract in list_products():
        assert contract.key and contract.description
        assert set(contract.non_negative) <= set(contract.columns)
        assert set(contract.personal_data.values()) <= {*MASKS, ALREADY_MASKED}


def test_check_contract_reports_all_violations(people):
    invalid_df = people.selectExpr(
        "nullif(id, 1) AS id", "-1D AS pay", "email", "card", "0 AS spare"
    )
    assert get_failed_checks(check_contract(invalid_df, CONTRACT)) == [
        ("extra_column", "spare", 1),
        ("missing_column", "note", 1),
        ("negative", "pay", 2),
        ("null_key", "id", 1),
        ("wrong_type", "pay", 1),
    ]


@pytest.mark.parametrize(
    ("check", "spoil"),
    [
        ("extra_column", lambda df: df.withColumn("spare", F.lit(0))),
        ("null_key", lambda df: df.withColumn("id", F.expr("nullif(id, 1)"))),
        ("negative", lambda df: df.withColumn("pay", -F.col("pay"))),
        ("empty", lambda df: df.limit(0)),
    ],
)
def test_rejected_publish_leaves_existing_table_unchanged(people, table, check, spoil):
    assert not publish(people, CONTRACT, table).refused_for
    files_before = set(Path(table.path).rglob("*"))
    rejected_df, violations = publish(spoil(people), CONTRACT, table)
    assert [violation.check_name for violation in violations] == [check]
    assert collect_sorted(rejected_df) == collect_sorted(spoil(people))
    assert set(Path(table.path).rglob("*")) == files_before
    assert collect_sorted(table.read()) == collect_sorted(people)


def test_audit_detects_violations_not_checked_on_publish(spark, people, table):
    now = datetime.now(UTC)
    assert get_failed_checks(audit_product(table, CONTRACT, now)) == [
        ("unpublished", "*", 1)
    ]
    table.write(people)
    assert get_failed_checks(audit_product(table, CONTRACT, now)) == []
    table.append(
        create_local_df(spark, [(2, 0, None, "1234", "write to abcd@x.test")], SCHEMA)
    )
    assert get_failed_checks(
        audit_product(table, CONTRACT, now + timedelta(hours=2))
    ) == [
        ("duplicate_key", "id", 1),
        ("incomplete", "email", 1),
        ("stale", "*", 1),
        ("undeclared_personal_data", "note", 1),
        ("unmasked", "card", 1),
    ]


def test_pii_is_masked_only_for_unprivileged_groups(people):
    assert collect_sorted(mask_for_group(people, CONTRACT, "admin")) == collect_sorted(
        people
    )
    masked_df = mask_for_group(people, CONTRACT, "analyst")
    assert collect_sorted(masked_df.select("email", "card")) == [
        ("ab****@x.test", "1***2"),
        ("e@x.test", None),
    ]


def test_service_level_checks_at_threshold_boundaries(spark):
    now = datetime(2026, 1, 1, 6)
    rows = [(1, now - timedelta(hours=1)), (None, now + timedelta(seconds=1))]
    events_df = create_local_df(spark, rows, "id int, t timestamp_ntz")

    def get_sla_metrics(df, as_of):
        return tuple(
            check_service_levels(df, {"p": "id"}, F.col("t"), "hourly", as_of).first()
        )[1:]

    assert get_sla_metrics(events_df, now) == (
        2,
        50.0,
        False,
        now - timedelta(hours=1),
        True,
    )
    assert get_sla_metrics(events_df.dropna(), now + timedelta(seconds=1)) == (
        1,
        100.0,
        True,
        now - timedelta(hours=1),
        False,
    )
    assert get_sla_metrics(events_df.limit(0), now) == (0, None, False, None, False)


def test_usage_reports_cover_the_last_thirty_days(spark):
    window_start = date(2024, 1, 16)
    before_window = date(2024, 1, 15)
    as_of = date(2024, 2, 15)
    tables = ["fin.gold.a", "fin.gold.b", "fin.gold.b", "fin.tmp.c", "mkt.gold.a"]
    access_rows = [
        (before_window, "fin.gold.a"),
        *[(window_start, name) for name in tables],
    ]
    access_log_df = create_local_df(
        spark, access_rows, "event_date date, tabela string"
    )
    assert accesses_by_table(access_log_df, "fin", as_of).collect() == [
        ("fin.gold.b", "3_gold", 2, 3),
        ("fin.gold.a", "3_gold", 1, 3),
        ("fin.tmp.c", "9_outros", 1, 1),
    ]
    billing_rows = [
        (before_window, "a", 1.0),
        (window_start, "a", 2.0),
        (window_start, "a", -0.5),
        (window_start, None, None),
    ]
    billing_df = create_local_df(
        spark, billing_rows, "usage_date date, sku_name string, usage_quantity double"
    )
    assert collect_sorted(usage_by_day_and_sku(billing_df, as_of)) == [
        (window_start, None, None),
        (window_start, "a", 1.5),
    ]


@pytest.mark.parametrize(
    ("rows", "failed"),
    [
        ([(1, -1), (1, -1), (2, None)], ["negative"]),
        ([(None, None)], ["null_key"]),
        ([], ["empty"]),
    ],
)
def test_publish_validation_prunes_unused_lookup_joins(spark, lake, rows, failed):
    contract = Contract(
        "fact", {"id": "bigint", "days": "bigint", "site": "bigint"}, ["id"], ["days"]
    )
    failing_lookup_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('looked up'), id) AS id", "id AS site"
    )
    fact_df = lookup(
        create_local_df(spark, rows, "id long, days long"),
        failing_lookup_df,
        {"id": "id"},
        "site",
    )
    _, violations = publish(
        fact_df, contract, lake.table("rh", "gold", "fact"), cache=False
    )
    assert [violation.check_name for violation in violations] == failed
