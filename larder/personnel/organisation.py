"""Traversal and rollups for reporting hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.hierarchy import aggregate_descendants, find_roots
from larder.session import materialize


def resolve_reporting_chains(raw_employees: DataFrame) -> DataFrame:
    """Return the root, depth and status of the reporting chain for each employee with a unique id.

    A chain is ``complete`` if its root has no manager, ``broken`` if the root references a manager
    who does not exist, and a ``cycle`` if it has no root.
    """
    nodes = (
        raw_employees.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("gerente_id").alias("parent"), F.count("*").alias("copies"))
        .filter("copies = 1")
        .drop("copies")
    )
    chain_status = (
        F.when(F.isnull("top_id"), "cycle")
        .when(F.isnull("missing_parent"), "complete")
        .otherwise("broken")
    )
    with_roots = find_roots(materialize(nodes, "people"))
    return with_roots.select(
        "id", "top_id", F.col("depth").cast("int"), chain_status.alias("chain")
    )


def aggregate_team_totals(employees: DataFrame) -> DataFrame:
    """Compute team size, depth, active headcount and payroll over each manager's direct and indirect reports."""
    employee_measures = employees.selectExpr(
        "id",
        "gerente_id AS parent",
        "1L AS team_size",
        "if(status = 'desligado', 0L, 1L) AS active_members",
        "cast(if(status = 'desligado', 0, zeroifnull(salario_atual)) AS decimal(28,2)) AS active_payroll",
    )
    nodes = materialize(employee_measures, "people")
    team_totals = aggregate_descendants(
        nodes, ["team_size", "active_members", "active_payroll"]
    ).filter("levels > 0")
    direct_report_counts = nodes.groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("direct_reports")
    )
    return team_totals.join(direct_report_counts, "id").selectExpr(
        "id AS gerente_id",
        "direct_reports",
        "team_size",
        "int(levels) AS levels",
        "active_members",
        "cast(active_payroll AS decimal(28,2)) AS active_payroll",
    )
