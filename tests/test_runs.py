from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pytest

from larder.__main__ import main
from larder.finance import duckdb_sql as finance_sql
from larder.finance import jobs as finance
from larder.finance.incremental import IncrementalIncomeStatement
from larder.governance.catalogue import PERSONAL_DATA_TAGS, column_catalogue_table
from larder.marketing import duckdb_sql as marketing_sql
from larder.marketing import jobs as marketing
from larder.personnel import duckdb_sql as personnel_sql
from larder.personnel import jobs as personnel
from larder.personnel.quality import build_quality_report
from larder.plans import company
from larder.plans.domain import Plan, StepFailed
from larder.plans.steps import Silver
from larder.sources.jdbc import create_embedded_database
from larder.sources.lake import AUDIT_COLUMNS, Lake, read_export
from tests.spoiling import copy_exports
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture(scope="module")
def published(spark, exports, tmp_path_factory):
    """Publish all three domains and return the lake and its audit report."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("published")))
    return lake, company.publish_and_audit(spark, exports, lake.root)


@pytest.fixture
def plan_with_a_broken_step(spark, lake):
    steps = [
        Silver("good", lambda: spark.range(3)),
        Silver("broken", lambda: spark.read.parquet(f"{lake.root}/missing")),
        Silver("after_good", lambda df: df.limit(2), "silver.good"),
        Silver("after_broken", lambda df: df, "silver.broken"),
    ]
    return Plan(lake, "fin", steps)


def test_step_failure_includes_table_name(plan_with_a_broken_step):
    with pytest.raises(StepFailed, match="fin.silver.broken"):
        plan_with_a_broken_step.produce("silver.after_broken")


def test_keep_going_skips_only_steps_downstream_of_failure(plan_with_a_broken_step):
    plan_with_a_broken_step.run(plan_with_a_broken_step.keys("silver"), keep_going=True)
    assert collect_sorted(plan_with_a_broken_step.report().drop("camada")) == [
        ("after_broken", "skipped", 0),
        ("after_good", "ok", 2),
        ("broken", "failed", 0),
        ("good", "ok", 3),
    ]


def test_run_logs_row_counts_and_restores_session_config(
    spark, plan_with_a_broken_step, settings, caplog
):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "true"})
    spark.conf.unset(config_key)
    with caplog.at_level("INFO", logger="larder"):
        plan_with_a_broken_step.produce("silver.good")
    assert "stored 3 rows" in caplog.text
    assert spark.conf.get(config_key, None) is None


def test_all_published_products_satisfy_their_contracts(published):
    _, audit_df = published
    assert audit_df.select("dominio", "tabela").distinct().count() == 31
    assert collect_sorted(audit_df.filter("NOT passed")) == []


def test_stored_tables_include_lineage_columns_and_exclude_raw_tax_ids(published):
    lake, _ = published

    def get_columns(*name_parts):
        return set(lake.table(*name_parts).read().columns)

    assert {"hash_linha", "data_ingestao", "fonte_origem", "camada"} <= get_columns(
        "rh", "bronze", "colaborador"
    )
    assert {"data_processamento", "tabela_origem", "camada"} <= get_columns(
        "rh", "silver", "colaborador"
    )
    assert {"motivo_erro", "data_quarentena"} <= get_columns(
        "rh", "quarantine", "colaborador"
    )
    assert "data_ingestao" in get_columns("mkt", "silver", "lead") & get_columns(
        "fin", "silver", "funcionarios"
    )
    assert not {"cpf", "email"} & (
        get_columns("rh", "gold", "dim_colaborador")
        | get_columns("fin", "silver", "funcionarios")
    )


def test_fact_foreign_keys_exist_in_dimensions(published):
    lake, _ = published
    absences_df = lake.table("rh", "gold", "fato_ausencia").read()
    dimension_by_role = {
        "aprovador": "colaborador",
        "cargo": "cargo",
        "departamento": "departamento",
        "data_fim": "data",
    }
    for role, name in dimension_by_role.items():
        fact_keys_df = absences_df.select(f"{role}_sk").dropna()
        assert not fact_keys_df.isEmpty()
        assert fact_keys_df.subtract(
            lake.table("rh", "gold", f"dim_{name}").read().select(f"{name}_sk")
        ).isEmpty()


@pytest.mark.parametrize(
    ("jobs", "product", "sql"),
    [
        (marketing, "gold.dim_perfil_cliente_segmento", marketing_sql.CLIENT_PROFILE),
        (personnel, "gold.gold_painel_rh_executivo", personnel_sql.EXECUTIVE_PANEL),
    ],
    ids=["mkt", "rh"],
)
def test_product_can_be_rebuilt_from_stored_silver_tables(
    spark, published, exports, jobs, product, sql
):
    lake, _ = published
    assert_matches_sql(
        jobs.plan(spark, "no exports", lake.root).start_from("silver").produce(product),
        exports,
        sql,
    )


def test_jdbc_source_can_replace_file_exports(spark, lake, published, exports):
    database = create_embedded_database(spark)
    plan = marketing.plan(spark, "no exports", lake.root)
    for key in plan.keys("bronze"):
        layer, name = key.split(".")
        bronze_df = published[0].table("mkt", layer, name).read().drop(*AUDIT_COLUMNS)
        database.overwrite(
            bronze_df.drop("nome") if name == "cliente_segmento" else bronze_df, name
        )
    profile_df = plan.start_from_database(database).produce(
        "gold.dim_perfil_cliente_segmento"
    )
    assert_matches_sql(profile_df, exports, marketing_sql.CLIENT_PROFILE)

    config_path = Path(lake.root, "source.toml")
    config_path.write_text(f'url = "{database.url}"\nconnections = 2')
    main(
        [
            "marketing",
            "daily_run",
            "--database",
            str(config_path),
            "--lake-dir",
            lake.root,
        ]
    )
    assert_matches_sql(
        spark.table("mkt_gold.fato_funil_conversao"),
        exports,
        marketing_sql.CONVERSION_FUNNEL,
    )


def test_catalogue_includes_product_stats_and_column_descriptions(spark, published):
    lake, _ = published
    products = {
        row.tabela: row
        for row in company.catalogue_products(spark, lake.root).collect()
    }
    profile = products["dim_perfil_cliente_segmento"]
    assert len(products) == 31 and all(
        row.published and row.registros and row.owner for row in products.values()
    )
    assert profile.registros == lake.table("mkt", "gold", profile.tabela).read().count()
    assert (profile.pii_columns, profile.pii_values) == (
        ["nome", "email", "telefone"],
        3 * profile.registros,
    )
    assert [name for name, row in products.items() if row.version != "1.0.0"] == [
        "fato_dre_mensal"
    ]
    assert sum(row.classification == "confidential" for row in products.values()) == 15
    columns = column_catalogue_table(lake).read().collect()
    assert [row.coluna for row in columns if not row.description] == []
    assert [row.tags for row in columns if row.tags] == [PERSONAL_DATA_TAGS] * 11


def test_catalogue_dimensions_preserve_all_silver_attributes(published):
    lake, _ = published
    for source in ("unidade_restaurante", "cargo", "turno", "treinamento"):
        silver_df = lake.table("rh", "silver", source).read().drop("id", *AUDIT_COLUMNS)
        dimension_df = lake.table(
            "rh", "gold", f"dim_{source.partition('_')[0]}"
        ).read()
        assert collect_sorted(dimension_df.to(silver_df.schema)) == collect_sorted(
            silver_df
        )


def test_invalid_batch_is_rejected_and_previous_income_statement_is_preserved(
    spark, lake, exports, tmp_path
):
    def negate_amounts(name, table):
        if name != "fin_fluxo_caixa":
            return table
        return table.set_column(
            table.column_names.index("valor"), "valor", pc.negate(table["valor"])
        )

    first_report = collect_sorted(finance.daily_run(spark, exports, lake.root))
    second_report = collect_sorted(
        finance.daily_run(
            spark, copy_exports(exports, tmp_path / "bad", negate_amounts), lake.root
        )
    )
    expected_statuses = {
        "fato_movimento_caixa": "refused",
        "fato_dre_mensal": "skipped",
    }
    assert second_report == [
        (layer, name, expected_statuses.get(name, "ok"), row_count)
        for layer, name, _, row_count in first_report
    ]
    assert_matches_sql(
        lake.table("fin", "gold", "fato_dre_mensal").read(),
        exports,
        finance_sql.INCOME_STATEMENT,
    )


@pytest.mark.parametrize(
    ("jobs", "sql"),
    [(finance, finance_sql), (personnel, personnel_sql)],
    ids=["fin", "rh"],
)
def test_daily_run_handles_empty_exports(spark, empty_exports, jobs, sql):
    assert_matches_sql(
        jobs.daily_run(spark, empty_exports), empty_exports, sql.DAILY_RUN_REPORT
    )


def test_personnel_run_reuses_row_counts_from_quality_report(spark, lake, exports):
    report_df = personnel.daily_run(spark, exports, lake.root)
    assert all("/rh/gold/" in file for file in report_df.inputFiles())
    assert_matches_sql(report_df, exports, personnel_sql.DAILY_RUN_REPORT)


def test_quality_report_treats_missing_tables_as_empty(lake):
    check_counts_df = (
        build_quality_report(lake).groupBy("tipo_checagem", "quantidade").count()
    )
    assert collect_sorted(check_counts_df) == [
        ("contagem_registros", 0, 36),
        ("duplicados", 0, 14),
        ("fk_invalidas", 0, 18),
        ("nulos_obrigatorios", 0, 68),
    ]


def test_overlapping_and_retried_incremental_loads_match_full_rebuild(
    spark, lake, spoiled_exports, monkeypatch
):
    entries_df = read_export(spark, spoiled_exports, "fin_fluxo_caixa")
    incremental = IncrementalIncomeStatement(lake)
    incremental.apply(entries_df.filter("id_fluxo % 3 <> 0"))

    def interrupt_upsert(changes, keys):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental.statement, "upsert", interrupt_upsert)
        incremental.apply(entries_df.filter("id_fluxo % 3 <> 1"))
    incremental.apply(entries_df.filter("id_fluxo % 3 <> 1"))

    assert incremental.apply(entries_df.limit(0)) == []
    assert_matches_sql(
        incremental.statement.read(), spoiled_exports, finance_sql.INCOME_STATEMENT
    )


def test_cli_fails_on_incomplete_run(spark, lake, tmp_path):
    with pytest.raises(SystemExit, match="not every table"):
        main(
            [
                "marketing",
                "daily_run",
                "--source-dir",
                str(tmp_path / "nothing"),
                "--lake-dir",
                lake.root,
            ]
        )


def test_cli_passes_options_to_job(spark, lake, exports, capsys):
    as_of = date(2024, 6, 30).isoformat()
    main(
        [
            "personnel",
            "vacancy_fact",
            "--source-dir",
            exports,
            "--lake-dir",
            lake.root,
            "--as-of",
            as_of,
        ]
    )
    assert "dias_aberta" in capsys.readouterr().out
    # The table is rejected because open vacancies with an opening date after as_of would have a negative age.
    assert not lake.table("rh", "gold", "fato_recrutamento_vaga").exists()
    main(
        ["personnel", "vacancy_fact", "--source-dir", exports, "--lake-dir", lake.root]
    )
    assert lake.table("rh", "gold", "fato_recrutamento_vaga").exists()
