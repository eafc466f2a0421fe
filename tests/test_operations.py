"""Tests for operational guarantees: contract enforcement, PII erasure, row counts, and scan and shuffle limits."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from larder.__main__ import main
from larder.finance import jobs as finance
from larder.marketing import jobs as marketing
from larder.personnel import jobs as personnel
from larder.personnel.assignments import get_assignment_history, merge_moves
from larder.session import create_local_df
from larder.sources.jdbc import create_embedded_database
from larder.sources.lake import read_export
from larder.sources.tables import Table
from tests.spoiling import copy_exports
from tests.support import collect_sorted


def test_rejected_product_leaves_serving_table_unchanged(spark, exports, tmp_path):
    def negate_clicks(name, table):
        if name != "mkt_midia":
            return table
        return table.set_column(
            table.column_names.index("cliques"), "cliques", pc.negate(table["cliques"])
        )

    database = create_embedded_database(spark)
    invalid_exports = copy_exports(exports, tmp_path / "bad", negate_clicks)
    database.overwrite(
        spark.range(3).toDF("total_interacoes"), f"gold.{marketing.SCORECARD}"
    )
    report = {
        row.tabela: row[1:]
        for row in marketing.serve_products(
            spark, invalid_exports, database=database
        ).collect()
    }
    assert report.pop(marketing.SCORECARD) == ("refused", 3, 3)
    assert all(
        status == "ok" and row_count > 0 for status, row_count, _ in report.values()
    )


def test_unpublished_products_create_no_serving_table(spark, lake):
    database = create_embedded_database(spark)
    assert {row[1:] for row in marketing.export_products(lake, database).collect()} == {
        ("refused", 0, 0)
    }
    assert not database.has_table(spark, f"gold.{marketing.FUNNEL}")


def test_interrupted_erasure_completes_on_rerun(spark, lake, exports, monkeypatch):
    for _ in range(2):
        marketing.plan(spark, exports, lake.root).run(
            ["bronze.lead", "bronze.interacao", "silver.cliente"]
        )
    to_erase_df = read_export(spark, exports, "mkt_lead").filter("id_cliente % 2 = 0")
    erased_ids = {
        "id_cliente": {row.id_cliente for row in to_erase_df.collect()},
        "id_lead": {row.id_lead for row in to_erase_df.collect()},
    }
    original_purge = Table.purge

    def interrupt_client_purge(table, keys):
        if table.path.endswith("cliente"):
            raise InterruptedError
        return original_purge(table, keys)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "purge", interrupt_client_purge)
        marketing.erase_clients(spark, lake.root, to_erase_df)
    rerun_report = marketing.erase_clients(spark, lake.root, to_erase_df).collect()
    assert len(rerun_report) == 21 and [
        row[:2] for row in rerun_report if row.erased
    ] == [("silver", "cliente")]
    for file in Path(lake.root).rglob("*.parquet"):
        stored_data = pq.read_table(file).to_pydict()
        assert all(
            ids.isdisjoint(stored_data.get(column, []))
            for column, ids in erased_ids.items()
        )


def test_kpi_job_leaves_no_pii_in_checkpoint_dir(spark, exports):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    personnel.monthly_absenteeism(spark, exports)
    columns = {
        name
        for file in set(checkpoint_dir.rglob("*.parquet")) - files_before
        for name in pq.read_schema(file).names
    }
    assert "data_admissao" in columns and not columns & {
        "nome",
        "cpf",
        "email",
        "telefone",
        "data_nascimento",
    }


def test_csv_ingestion_leaves_no_raw_lines_in_checkpoint_dir(spark, lake, tmp_path):
    # The employee and tax ID are synthetic.
    lines = [
        "id,nome,cpf,cargo,salario,admissao,status",
        "1,Ana,11122233344,chef,10,2024-01-01,ativo",
        "2,cut short",
    ]
    (tmp_path / "03_funcionarios.csv").write_text("\n".join(lines))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    tables = ["bronze.funcionarios", "quarantine.linhas_malformadas"]
    staff, malformed = map(
        finance.plan(spark, None, lake.root, csv_dir=str(tmp_path)).run(tables).get,
        tables,
    )
    assert collect_sorted(staff.rows.select("linha", "cpf")) == [(2, "11122233344")]
    assert collect_sorted(malformed.rows.select("linha")) == [(3,)]
    (staff_view_df,) = finance.plan(spark, None, lake.root, csv_dir=str(tmp_path)).view(
        tables[0]
    )
    assert collect_sorted(staff_view_df.select("linha", "cpf")) == [(2, "11122233344")]
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_string_ids_are_cast_or_quarantined_and_counted_without_logging(
    spark, lake, tmp_path
):
    raw_ids = [" +1 ", "", "N/A", "9" * 20, "2.0", "3", "3"]
    lines = [
        "id,nome_unidade,tipo_unidade,cidade,estado,status",
        *[f'{raw_id},"A,\nB",delivery,X,SP,ativa' for raw_id in raw_ids],
    ]
    (tmp_path / "01_unidade_restaurante.csv").write_text("\n".join(lines))
    tables = [
        "bronze.unidade_restaurante",
        "silver.unidade_restaurante",
        "gold.dim_unidade",
    ]
    bronze, silver, gold = map(
        personnel.plan(spark, None, lake.root, csv_dir=str(tmp_path)).run(tables).get,
        tables,
    )
    assert {**bronze.counts, **silver.counts} == {
        "bronze": 7,
        "silver": 1,
        "quarantine": 6,
    }
    assert collect_sorted(silver.all_rows.select("id", "motivo_erro").distinct()) == [
        (None, "id obrigatorio | id duplicado"),
        (1, None),
        (3, "id duplicado"),
    ]
    assert collect_sorted(gold.rows.select("unidade_id", "nome_unidade")) == [
        (1, "A, B")
    ]


def test_personnel_cli_requires_as_of_and_fails_on_rejected_product(
    spark, lake, exports, capsys
):
    command = [
        "personnel",
        "daily_run",
        "--source-dir",
        exports,
        "--lake-dir",
        lake.root,
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert "--as-of" in capsys.readouterr().err
    with pytest.raises(SystemExit, match=r"fato_recrutamento_vaga \(refused\)"):
        main([*command, "--as-of", "2024-06-30"])


def test_raw_csv_lines_are_scanned_once(spark, lake, exports, capsys, monkeypatch):
    finance.cash_reconciliation(spark, exports).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)

    input_files, original_write = [], Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df: input_files.extend(df.inputFiles())
        or original_write(table, df),
    )
    finance.csv_to_bronze(spark, exports, lake.root)
    assert input_files and not any(
        "fin_csv" in file or Path(file.removeprefix("file://")).exists()
        for file in input_files
    )


@pytest.fixture
def panel_plan(spark, lake, exports, settings, capsys):
    def get_physical_plan(broadcast_threshold):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
                "spark.sql.maxPlanStringLength": "9m",
            }
        )
        (panel_df,) = personnel.plan(spark, exports, lake.root).view(
            "gold.gold_painel_rh_executivo"
        )
        panel_df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_executive_panel_avoids_shuffle_joins_for_small_key_sets(panel_plan):
    plan = panel_plan("10m")
    assert "SortMergeJoin" not in plan and plan.count(" Exchange") <= 4


def test_executive_panel_limits_scans_and_shuffles_with_auto_broadcast_disabled(
    panel_plan,
):
    plan = panel_plan("-1")
    assert 0 < plan.count("FileScan") <= 16 and plan.count("Exchange") <= 28


def test_merge_moves_rewrites_only_affected_partitions(spark, lake):
    def make_moves_df(*rows):
        schema = (
            "id long, colaborador_id long, data_movimentacao date, salario_novo decimal(10,2), data_efetivacao date, "
            "tipo_movimentacao string, cargo_novo_id long, departamento_destino_id long"
        )
        return create_local_df(spark, rows, schema)

    history = get_assignment_history(lake)
    merge_moves(
        history,
        make_moves_df(
            (1, 7, date(2020, 1, 1), Decimal(1)), (2, 7, date(2021, 1, 1), Decimal(2))
        ),
    )
    merged_df = merge_moves(history, make_moves_df((3, 7, date(2025, 6, 1))))
    assert sorted(history.version().folders) == [
        "v00000000/part=2020-Q4",
        "v00000001/part=2025-Q2",
        "v00000001/part=current",
    ]
    assert collect_sorted(merged_df.select("valid_to", "salario")) == [
        (None, 2),
        (date(2020, 12, 31), 1),
        (date(2025, 5, 31), 2),
    ]
