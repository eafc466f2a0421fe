import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from larder.functions.numbers import parse_integer
from larder.operators.calendar import (
    Span,
    generate_calendar_days,
    explode_months,
    aggregate_monthly_totals,
)
from larder.operators.cleaning import (
    AS_IS,
    clean,
    clean_or_drop,
    normalize_null_markers,
)
from larder.operators.grouping import (
    first_per_key,
    with_group_total,
    with_preceding_max,
)
from larder.operators.history import merge_versions
from larder.operators.joins import drill_across, lookup, split_by_keys
from larder.operators.key_audit import (
    UniqueKey,
    Relationship,
    audit_keys,
    audit_relationships,
)
from larder.operators.validation import (
    Check,
    ForeignKey,
    Unique,
    flag_duplicates,
    if_present,
    implies,
    one_of,
    required,
    validate,
)
from larder.session import create_local_df, materialize
from tests.support import collect_sorted


def test_cleaning_nulls_or_drops_unparseable_values(spark):
    df = create_local_df(spark, [(1, "5"), (2, "x"), (None, "7")], "id int, n string")
    cleaners = {"id": AS_IS, "n": parse_integer}
    assert collect_sorted(clean(df, cleaners)) == [(None, 7), (1, 5), (2, None)]
    assert collect_sorted(clean_or_drop(df, cleaners, required=["n"])) == [
        (None, 7),
        (1, 5),
    ]
    assert collect_sorted(clean_or_drop(df, cleaners)) == [(1, 5)]


def test_null_markers_are_normalized_in_all_string_columns(spark):
    df = create_local_df(spark, [(1, " N/A", " a ")], "id int, x string, y string")
    assert collect_sorted(normalize_null_markers(df)) == [(1, None, "a")]


def test_validate_lists_all_violations_in_rule_order(spark):
    df = create_local_df(
        spark,
        [
            (1, "a", 5, 10),
            (2, "b", None, None),
            (2, "a", -1, 11),
            (None, None, None, 10),
            (None, "c", 0, 10),
        ],
        "id int, kind string, n int, parent int",
    )
    rules = [
        required("no id", "id"),
        Unique("twice", ("id",)),
        one_of("kind", "kind", ["a", "b"]),
        if_present("negative", "n", "n >= 0"),
        implies("b needs n", "kind = 'b'", "n IS NOT NULL"),
        ForeignKey("orphan", "parent", "parents", optional=True),
    ]
    parents = {"parents": create_local_df(spark, [(10,), (None,)], "id int")}
    assert collect_sorted(
        validate(df, rules, parents).select("id", "kind", "motivo_erro")
    ) == [
        (None, None, "no id | twice | kind | b needs n"),
        (None, "c", "no id | twice | kind"),
        (1, "a", None),
        (2, "a", "twice | negative | orphan"),
        (2, "b", "twice | b needs n"),
    ]


def test_null_violates_check_and_required_foreign_key(spark):
    df = create_local_df(spark, [(None,)], "id int")
    rules = [Check("small", "id < 5"), ForeignKey("orphan", "id", "parents")]
    assert validate(df, rules, {"parents": df}).first().motivo_erro == "small | orphan"


def test_lookup_supports_multiple_self_joins(spark):
    staff_df = create_local_df(
        spark,
        [(1, "a", None, 2), (2, "b", 1, 9)],
        "id int, name string, boss int, deputy int",
    )
    joined_df = lookup(
        lookup(staff_df, staff_df, {"boss": "id"}, boss_name="name"),
        staff_df,
        {"deputy": "id"},
        deputy_name="name",
    )
    assert collect_sorted(joined_df) == [
        (1, "a", None, 2, None, "b"),
        (2, "b", 1, 9, "a", None),
    ]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flag_duplicates(df, ["key"], "twice"),
        lambda df: with_group_total(df, ["key"], "id", "total"),
        lambda df: split_by_keys(df, df.select("key").distinct())[0],
        lambda df: lookup(
            df, flag_duplicates(df, ["id"], "twice"), {"key": "id"}, "twice"
        ),
    ],
    ids=["duplicates", "group total", "split", "parent joined by its own key"],
)
def test_hot_key_triggers_aqe_skew_join(spark, settings, operator, hot_key):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", key_expr, "md5(string(id)) AS payload"
    )
    result_df = operator(skewed_df)
    assert len(result_df.collect()) == 30_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_drill_across_groups_null_keys_into_one_row(spark):
    left_df = create_local_df(
        spark, [(None, 1), ("a", 2), ("a", 3)], "key string, x int"
    )
    right_df = create_local_df(spark, [(None, 4), ("b", 5)], "key string, y int")
    assert collect_sorted(drill_across([left_df, right_df], ["key"])) == [
        (None, 1, 4),
        ("a", 5, 0),
        ("b", 0, 5),
    ]


def test_first_per_key_returns_whole_row_with_nulls_last(spark):
    df = create_local_df(
        spark,
        [(1, None, 1), (1, "b", 2), (1, "B", 3), (2, None, 4)],
        "id int, name string, n int",
    )
    assert collect_sorted(first_per_key(df, ["id"], ["name"])) == [
        (1, "B", 3),
        (2, None, 4),
    ]


def test_preceding_max_propagates_across_blocks(spark):
    values = random.Random(1).sample(range(100), 23)
    df = create_local_df(
        spark,
        [(0, *pair) for pair in enumerate(values)],
        "key int, position int, value int",
    )
    result_df = with_preceding_max(df, "key", "position", "value", "best", block_size=4)
    assert collect_sorted(result_df.select("position", "best")) == [
        (n, max(values[:n], default=None)) for n in range(23)
    ]


def test_calendars_are_empty_for_null_or_reversed_date_ranges(spark):
    spans_df = create_local_df(
        spark,
        [(date(2026, 1, 1), date(2025, 12, 31)), (None, None)],
        "first date, last date",
    )
    assert spans_df.select(explode_months("first", "last")).count() == 0
    assert (
        generate_calendar_days(
            spans_df.filter("first IS NULL"), F.min("first"), F.max("first")
        ).count()
        == 0
    )


def test_monthly_totals_match_naive_span_expansion(spark):
    rng = random.Random(2)
    spans = []
    for _ in range(40):
        start = date(2015, 1, 1) + timedelta(rng.randrange(3000))
        end = start + timedelta(rng.randrange(-60, 200))
        spans.append((rng.choice(["a", None]), start, end, rng.randrange(9)))
    expected = Counter()
    for key, start, end, amount in spans:
        for month in range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        ):
            expected[f"{month // 12}-{month % 12 + 1:02d}", key] += amount
    df = create_local_df(
        spark,
        [*spans, ("a", date(2020, 1, 1), None, 1)],
        "key string, a date, b date, n int",
    )
    result_df = aggregate_monthly_totals(df, ["key"], [Span("a", "b", {"total": "n"})])
    assert {(month, key): total for month, key, total in result_df.collect()} == dict(
        expected
    )


def test_merge_versions_handles_out_of_order_and_replayed_batches(spark):
    dates = [date(2024, 1, n) for n in (1, 5, 9)]
    changes = [
        (1, 1, dates[0], "cook", 10),
        (1, 2, dates[2], None, 30),
        (1, 4, dates[1], "chef", None),
        (1, 3, dates[1], "waiter", 20),
    ]
    history_df = None
    for batch in (
        changes[:2],
        [changes[2], (2, 5, dates[0], None, None)],
        changes[3:],
        changes[:2],
    ):
        batch_df = create_local_df(
            spark, batch, "person int, id int, valid_from date, job string, pay int"
        )
        history_df = materialize(
            merge_versions(history_df, batch_df, "person", "id", ["job", "pay"]),
            "history",
        )
    assert collect_sorted(history_df.drop("set_by")) == [
        (1, dates[0], date(2024, 1, 4), False, "cook", 10),
        (1, dates[1], date(2024, 1, 8), False, "chef", 20),
        (1, dates[2], None, True, "chef", 30),
        (2, dates[0], None, True, None, None),
    ]


def test_key_audits_handle_nulls_and_empty_tables(spark):
    child_df = create_local_df(
        spark, [(None, 1), (None, 9), (3, 9), (4, None)], "id int, parent int"
    )
    tables = {
        "child": child_df,
        "parent": create_local_df(spark, [(1,), (1,), (None,)], "id int"),
        "empty": child_df.limit(0),
    }
    key_audit_df = audit_keys(
        tables,
        [
            UniqueKey("child", ("id",)),
            UniqueKey("child", ("id", "parent")),
            UniqueKey("empty", ("id",)),
        ],
    )
    assert collect_sorted(key_audit_df) == [
        ("child", "id", 4, 1, 2),
        ("child", "id,parent", 4, 0, 0),
        ("empty", "id", 0, 0, 0),
    ]
    fk_audit_df = audit_relationships(
        tables,
        [
            Relationship("child", "parent", "parent", "id"),
            Relationship("child", "parent", "empty", "id"),
        ],
    )
    assert collect_sorted(fk_audit_df) == [
        ("child", "parent", "empty", 4, 2, 3),
        ("child", "parent", "parent", 4, 1, 2),
    ]
