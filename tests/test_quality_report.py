"""Tests for the personnel quality report: violations detected in stored tables and file scan counts."""

import pytest

from larder.operators.key_audit import Relationship, audit_relationships
from larder.personnel.quality import build_quality_report
from larder.personnel.source_tables import DEPARTMENTS, MOVES
from larder.session import create_local_df, materialize
from tests.support import collect_sorted, count_file_scans


@pytest.fixture
def faulty_lake(spark, lake):
    def write_table(table, layer, schema, rows):
        df = create_local_df(spark, rows, schema)
        default_exprs = [
            f"1L AS {name}" for name in table.columns if name not in df.columns
        ]
        lake.table("rh", layer, table.name).write(df.selectExpr("*", *default_exprs))

    # Deliberately invalid data: validation would reject the null and duplicate IDs and unknown department 9.
    moves = [(1, 5, 9), (1, 5, 9), (None, None, 5), (2, 9, None)]
    write_table(
        MOVES,
        "silver",
        "id long, departamento_origem_id long, departamento_destino_id long",
        moves,
    )
    write_table(
        MOVES, "quarantine", "motivo_erro string", [("a",), ("a",), ("a | b",), (None,)]
    )
    write_table(DEPARTMENTS, "bronze", "id long", [(5,)] * 3)
    write_table(DEPARTMENTS, "silver", "id long", [(5,), (5,)])
    write_table(DEPARTMENTS, "quarantine", "motivo_erro string", [])
    return lake


def test_counts_nulls_duplicates_and_orphans_per_table_and_column(faulty_lake):
    report_rows = collect_sorted(
        build_quality_report(faulty_lake).drop("data_validacao")
    )
    assert [row for row in report_rows if row[3] or row[0] == "motivos_quarentena"] == [
        ("contagem_registros", DEPARTMENTS.name, "bronze", 3),
        ("contagem_registros", DEPARTMENTS.name, "silver", 2),
        ("contagem_registros", MOVES.name, "quarantine", 4),
        ("contagem_registros", MOVES.name, "silver", 4),
        ("duplicados", DEPARTMENTS.name, "id", 1),
        ("duplicados", MOVES.name, "id", 1),
        ("fk_invalidas", DEPARTMENTS.name, "unidade_id->unidade_restaurante", 2),
        ("fk_invalidas", MOVES.name, "cargo_anterior_id->cargo", 4),
        ("fk_invalidas", MOVES.name, "cargo_novo_id->cargo", 4),
        ("fk_invalidas", MOVES.name, "colaborador_id->colaborador", 4),
        ("fk_invalidas", MOVES.name, "departamento_destino_id->departamento", 2),
        ("fk_invalidas", MOVES.name, "departamento_origem_id->departamento", 1),
        ("motivos_quarentena", MOVES.name, None, 1),
        ("motivos_quarentena", MOVES.name, "a", 2),
        ("motivos_quarentena", MOVES.name, "a | b", 1),
        ("nulos_obrigatorios", MOVES.name, "id", 1),
    ]


def test_scans_silver_tables_three_times_and_other_tables_once(faulty_lake):
    assert count_file_scans(build_quality_report(faulty_lake)) == 2 * 3 + 3


def test_relationship_audit_scans_self_referencing_table_once(spark):
    staff_rows = [(1, 2, None), (1, 2, None), (2, 7, 1), (None, 7, 7), (3, None, 8)]
    tables = {
        "staff": materialize(
            create_local_df(spark, staff_rows, "id long, boss int, coach long"), "staff"
        )
    }
    audit_df = audit_relationships(
        tables,
        [Relationship("staff", column, "staff", "id") for column in ("boss", "coach")],
    )
    assert collect_sorted(audit_df.drop("tabela", "parent")) == [
        ("boss", 5, 1, 2),
        ("coach", 5, 2, 2),
    ]
    assert count_file_scans(audit_df) == 1
