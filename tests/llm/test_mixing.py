from collections import Counter, defaultdict

import pytest

from larder.llm import jobs
from larder.llm.mixing import plan_mix, weights_by_name
from tests.llm.samples import documents, get_query_plan, generate_text, runs_python
from tests.support import data_dir, collect_sorted

ROWS = [
    *[(doc_id, generate_text(doc_id, 5 + doc_id % 40), "web") for doc_id in range(300)],
    *[(doc_id, generate_text(doc_id, 30), "books") for doc_id in range(300, 360)],
    (400, generate_text(400, 20_000), "long"),
    (401, " few\twords \n", None),
    (401, " few\twords \n", None),
    (None, "no id", None),
    (402, None, "web"),
    (403, "", "silent"),
    (404, "not in the recipe", "other"),
]
WEIGHTS = {"web": 2, "books": 1, "long": 3, "silent": 1, None: 1}


def compute_redistributed_targets(sizes, weights):
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights.get(source, 0) for source in sizes if source not in capped_sources
        )
        targets = {
            name: (
                3 * size
                if name in capped_sources
                else remaining_budget * weights.get(name, 0) / uncapped_weight
            )
            for name, size in sizes.items()
        }
        sources_over_cap = {
            source for source in sizes if targets[source] > 3 * sizes[source]
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


def assert_meets_targets(report, get_weights):
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(sizes, get_weights(sizes))
    for row in report:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        assert row.taken <= 3 * row.size
        assert (
            not row.size
            or abs(row.taken / row.size - row.target / row.source_size) <= 1
        )


def test_mix_meets_word_count_targets_and_output_matches_plan(spark, capsys):
    docs_df = documents(spark, ROWS, ", source string")
    mix = plan_mix(docs_df, weights_by_name(WEIGHTS), shards=4, block_words=64)
    report = mix.report().collect()
    mixed_df = mix.apply(docs_df)
    assert len(report) == len(ROWS)
    assert_meets_targets(report, lambda _: WEIGHTS)

    word_counts = Counter()
    text_by_id = {doc_id: text for doc_id, text, _ in ROWS}
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row.words == "own words"
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in report), Counter()
    )
    assert mixed_df.columns == docs_df.columns and not runs_python(
        get_query_plan(mixed_df, capsys)
    )

    shard_counts = defaultdict(Counter)
    for row in report:
        shard_counts[row.source].update(row.shards)
    assert all(
        0.15 < count / shard_counts["web"].total() < 0.35
        for count in shard_counts["web"].values()
    )
    repartitioned_mix = plan_mix(
        docs_df.repartition(5), weights_by_name(WEIGHTS), shards=4, block_words=64
    )
    assert sorted(map(str, repartitioned_mix.report().collect())) == sorted(
        map(str, report)
    )


def test_whole_documents_mode_never_truncates(spark):
    docs_df = documents(spark, ROWS[:360], ", source string")
    report = (
        plan_mix(
            docs_df, weights_by_name(WEIGHTS), share=0.5, whole_documents=True, shards=1
        )
        .report()
        .collect()
    )
    assert all(row.taken == row.copies * row.size for row in report)
    for source in ("web", "books"):
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 23


def test_counts_and_samples_all_copies_of_heavily_duplicated_row(spark):
    rows = [(1, "ka lo", "web")] * 9000 + [
        (doc_id, "mi nu", "books") for doc_id in range(3000)
    ]
    docs_df = documents(spark, rows, ", source string")
    mix = plan_mix(docs_df, weights_by_name({"web": 1, "books": 1}), shards=2)
    report = mix.report().collect()
    assert len(report) == 12_000
    assert_meets_targets(report, lambda _: {"web": 1, "books": 1})
    assert collect_sorted(mix.apply(docs_df).groupBy("text").count()) == [
        ("ka lo", 6000),
        ("mi nu", 6000),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [], ", source string")
    mix = plan_mix(docs_df, jobs.source_weights(), shards=2)
    assert collect_sorted(mix.report()) == collect_sorted(mix.apply(docs_df)) == []


def test_mix_report_assigns_source_weights_round_robin(spark):
    report = jobs.mix_report(spark, data_dir("sf0.001")).collect()
    assert_meets_targets(
        report,
        lambda sizes: {
            source: index % 3 + 1 for index, source in enumerate(sorted(sizes))
        },
    )
