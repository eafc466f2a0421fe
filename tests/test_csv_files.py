import csv
import io
import itertools

from larder.finance import jobs
from larder.functions.delimited import (
    sanitize_column_names,
    split_record,
    table_name_from_path,
)
from larder.sources.csv_files import ingest_csv_folder, read_lines
from tests.support import evaluate, collect_sorted


def parse_csv_line_strict(line):
    """Return the line's CSV fields, or None if no valid quoting of them reproduces the line exactly."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if '"' in field or "," in field else [field])
        for field in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_split_record_follows_csv_standard_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    assert evaluate(spark, split_record("v"), lines) == [
        parse_csv_line_strict(line) for line in lines
    ]


def test_split_record_handles_long_fields_and_many_quotes(spark):
    fields = ["x" * 200_000, '"' * 50_000, " 🍕, ", *[""] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    assert evaluate(spark, split_record("v"), [buffer.getvalue()]) == [fields]


def test_table_name_from_path(spark):
    paths = ["lote_1/09_contas_receber.csv", "contas.csv", "a/1_2_b.csv.csv"]
    assert evaluate(spark, table_name_from_path("v"), paths) == [
        "contas_receber",
        "contas",
        "2_b.csv",
    ]


def test_sanitize_column_names_uses_first_available_suffix(spark):
    headers = [["a", "a_1", "a", "a_1", "A"], ["", "", "2a via", "nº 🍕"]]
    assert evaluate(spark, sanitize_column_names("v"), headers, "array<string>") == [
        ["a", "a_1", "a_2", "a_1_1", "A"],
        ["col_", "col__1", "col_2a_via", "n___"],
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "t.csv").write_text(
            "".join(f"{name},{n}\n" for n in range(1, 301))
        )
    actual = collect_sorted(read_lines(spark, str(tmp_path)).select("linha", "texto"))
    assert actual == [(n, f"{name},{n}") for n in range(1, 301) for name in "ab"]


def test_arbitrary_csv_files_are_ingested_as_string_columns(lake, tmp_path):
    header = "1st,valor (R$),valor [R$]\n"
    files = {
        "a/01_t.csv": header + " 007,NULL,\n",
        "b/t.csv": header + '"a,""b""\nc",,1.0\n',
        "a/02_other_t.csv": "x\n1\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    bronze_tables = ingest_csv_folder(lake, "rh", str(tmp_path / "in"))
    values_df = bronze_tables["t"].select("col_1st", "valor__R__", "valor__R___1")
    assert collect_sorted(values_df) == [(" 007", "NULL", ""), ('a,"b"\nc', "", "1.0")]
    assert collect_sorted(bronze_tables["other_t"].select("x", "camada")) == [
        ("1", "bronze")
    ]


def test_csv_to_bronze_loads_files_and_quarantines_malformed_lines(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    # The truncated, blank and extra-field lines are deliberately malformed.
    (landing_dir / "01_categorias_despesa.csv").write_text(
        'any,header\n1,"Luz, gás",fixa,\n2,"Alu\n\n3,a,b,c,d\n'
    )
    (landing_dir / "08_contas_pagar.csv").write_text("1,2,x,3.5,,,NULL,pago\n")
    (landing_dir / "99_unknown.csv").write_text("a\nb\n")

    jobs.csv_to_bronze(spark, "unused", lake.root, csv_dir=str(landing_dir))

    categories = lake.table("fin", "bronze", "categorias_despesa").read()
    assert collect_sorted(
        categories.select("linha", "nome", "descricao", "camada")
    ) == [(2, "Luz, gás", "", "bronze")]
    assert categories.first().fonte_origem.endswith("01_categorias_despesa.csv")
    payables = lake.table("fin", "bronze", "contas_pagar").read()
    assert collect_sorted(payables.select("linha", "data_pagamento")) == [(1, "NULL")]
    assert collect_sorted(
        lake.table("fin", "quarantine", "linhas_malformadas")
        .read()
        .select("tabela", "linha", "texto")
    ) == [
        ("categorias_despesa", 3, '2,"Alu'),
        ("categorias_despesa", 4, ""),
        ("categorias_despesa", 5, "3,a,b,c,d"),
        ("unknown", 2, "b"),
    ]
