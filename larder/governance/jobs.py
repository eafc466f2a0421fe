"""Read-only audits of the raw exports in ``source_dir``, before any cleaning."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.temporal import parse_timestamp
from larder.governance.contracts import check_contract, packaged_contracts
from larder.governance.service_levels import check_service_levels
from larder.operators.joins import union_all
from larder.operators.key_audit import (
    UniqueKey,
    Relationship,
    audit_keys,
    audit_relationships,
)
from larder.operators.profiling import profile_columns, profile_formats
from larder.session import run_concurrently
from larder.sources.lake import read_export

PROFILED_EXPORTS = ("mkt_lead", "mkt_interacao", "fin_fluxo_caixa", "rh_colaborador")
DATE_COLUMNS = {
    "mkt_lead": "data_entrada",
    "rh_colaborador": "data_admissao",
    "mkt_interacao": "data_hora",
}
KEYS = (
    UniqueKey("mkt_interacao", ("id_interacao",)),
    UniqueKey("rh_colaborador", ("id",)),
    UniqueKey("rh_candidatura", ("vaga_id", "candidato_id")),
)
FOREIGN_KEYS = (
    Relationship("mkt_interacao", "id_lead", "mkt_lead", "id_lead"),
    Relationship("mkt_interacao", "id_campanha", "mkt_campanha", "id_campanha"),
    Relationship("mkt_lead", "id_cliente", "mkt_cliente", "id_cliente"),
    Relationship("rh_colaborador", "gerente_id", "rh_colaborador", "id"),
    Relationship("rh_candidatura", "vaga_id", "rh_vaga", "id"),
)


def _read_exports(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    unique_names = list(dict.fromkeys(names))
    return dict(
        zip(
            unique_names,
            run_concurrently(
                spark, partial(read_export, spark, source_dir), unique_names
            ),
        )
    )


def table_profile(
    spark: SparkSession, source_dir: str, exports: Iterable[str] = PROFILED_EXPORTS
) -> DataFrame:
    """Report the data type, null count and null placeholder count of each raw export column."""
    return union_all(
        profile_columns(df, name)
        for name, df in _read_exports(spark, source_dir, exports).items()
    )


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values by format in the main date and timestamp columns, including unparseable values."""
    exports = _read_exports(spark, source_dir, DATE_COLUMNS)
    return union_all(
        profile_formats(exports[name], column, f"{name}.{column}")
        for name, column in DATE_COLUMNS.items()
    )


def raw_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys and orphaned foreign keys in the raw exports."""
    names = [
        *(key.table for key in KEYS),
        *(name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent)),
    ]
    exports = _read_exports(spark, source_dir, names)
    findings = {
        "duplicate": audit_keys(exports, KEYS),
        "orphan": audit_relationships(exports, FOREIGN_KEYS),
    }
    return union_all(
        df.selectExpr(
            f"'{kind}' AS kind",
            "tabela || '.' || colunas AS name",
            "checked_rows",
            "bad_keys",
            "bad_rows",
        )
        for kind, df in findings.items()
    )


def cash_book_contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the cash book export against its data contract, returning one row per check."""
    contract = packaged_contracts(__package__, "intake.yaml")["fin_fluxo_caixa"]
    return check_contract(read_export(spark, source_dir, contract.name), contract)


def service_level_report(
    spark: SparkSession, source_dir: str, at: datetime = datetime(2026, 1, 1, 6)
) -> DataFrame:
    """Report completeness and freshness of the cash book and interaction log as of wall-clock time ``at``."""
    cash_df, interactions_df = _read_exports(
        spark, source_dir, ["fin_fluxo_caixa", "mkt_interacao"]
    ).values()
    cash_products = {"cash_ids": "id_fluxo", "cash_dates": "data_movimento"}
    return check_service_levels(
        cash_df, cash_products, F.col("criado_em"), "daily", at
    ).unionByName(
        check_service_levels(
            interactions_df,
            {"interactions": "id_campanha"},
            parse_timestamp("data_hora"),
            "hourly",
            at,
        )
    )
