"""Check that every job expressible in SQL returns the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.finance import duckdb_sql as finance_sql
from larder.finance import jobs as finance
from larder.governance import duckdb_sql as governance_sql
from larder.governance import jobs as governance
from larder.marketing import duckdb_sql as marketing_sql
from larder.marketing import jobs as marketing
from larder.personnel import duckdb_sql as personnel_sql
from larder.personnel import jobs as personnel
from larder.plans import company
from larder.plans import duckdb_sql as company_sql
from tests.support import assert_matches_sql

STATEMENTS = {
    company.monthly_overview: company_sql.MONTHLY_OVERVIEW,
    finance.csv_to_bronze: finance_sql.CSV_RECORDS,
    finance.safe_header_names: finance_sql.SAFE_HEADER_NAMES,
    finance.silver_cash_flow: finance_sql.CASH_FLOW,
    finance.silver_suppliers: finance_sql.SUPPLIERS,
    finance.silver_staff: finance_sql.STAFF,
    finance.silver_payroll: finance_sql.PAYROLL,
    finance.silver_purchases: finance_sql.PURCHASES,
    finance.silver_expenses: finance_sql.EXPENSES,
    finance.silver_accounts: finance_sql.ACCOUNTS,
    finance.formatted_tax_ids: finance_sql.FORMATTED_TAX_IDS,
    finance.category_dimension: finance_sql.CATEGORY_DIMENSION,
    finance.supplier_dimension: finance_sql.SUPPLIER_DIMENSION,
    finance.calendar_dimension: finance_sql.CALENDAR_DIMENSION,
    finance.cash_fact: finance_sql.CASH_FACT,
    finance.income_statement: finance_sql.INCOME_STATEMENT,
    finance.daily_run: finance_sql.DAILY_RUN_REPORT,
    finance.cash_reconciliation: finance_sql.RECONCILIATION,
    finance.daily_cash_balance: finance_sql.DAILY_BALANCE,
    finance.supplier_spend: finance_sql.SUPPLIER_SPEND,
    finance.open_accounts_ageing: finance_sql.OPEN_ACCOUNTS_AGEING,
    governance.table_profile: governance_sql.TABLE_PROFILE,
    governance.cash_book_contract_report: governance_sql.CASH_BOOK_CONTRACT_REPORT,
    governance.service_level_report: governance_sql.SERVICE_LEVEL_REPORT,
    governance.raw_key_audit: governance_sql.RAW_KEY_AUDIT,
    governance.date_format_profile: governance_sql.DATE_FORMAT_PROFILE,
    marketing.serve_products: marketing_sql.SERVED_TOTALS,
    marketing.daily_run: marketing_sql.DAILY_RUN_REPORT,
    marketing.silver_clients: marketing_sql.CLIENTS,
    marketing.silver_memberships: marketing_sql.MEMBERSHIPS,
    marketing.silver_segments: marketing_sql.SEGMENTS,
    marketing.silver_leads: marketing_sql.LEADS,
    marketing.silver_interactions: marketing_sql.INTERACTIONS,
    marketing.silver_campaigns: marketing_sql.CAMPAIGNS,
    marketing.silver_ads: marketing_sql.ADS,
    marketing.silver_mailings: marketing_sql.MAILINGS,
    marketing.silver_posts: marketing_sql.POSTS,
    marketing.campaign_performance: marketing_sql.CAMPAIGN_PERFORMANCE,
    marketing.conversion_funnel: marketing_sql.CONVERSION_FUNNEL,
    marketing.client_profile: marketing_sql.CLIENT_PROFILE,
    marketing.clients_by_reader_group: marketing_sql.CLIENTS_BY_READER_GROUP,
    marketing.source_constraint_audit: marketing_sql.CONSTRAINT_VIOLATIONS,
    marketing.null_policy_comparison: marketing_sql.NULL_POLICY_ROW_COUNTS,
    marketing.code_list_audit: marketing_sql.CODE_LIST_VIOLATIONS,
    personnel.mandatory_training_gaps: personnel_sql.TRAINING_GAPS,
    personnel.ingest_exports: personnel_sql.ROW_HASHES,
    personnel.cleaned_values: personnel_sql.CLEANED_VALUES,
    personnel.flags_and_times: personnel_sql.FLAGS_AND_TIMES,
    personnel.silver_sites: personnel_sql.SITES,
    personnel.silver_jobs: personnel_sql.JOBS,
    personnel.silver_shifts_and_courses: personnel_sql.SHIFTS_AND_COURSES,
    personnel.silver_employees: personnel_sql.EMPLOYEES,
    personnel.silver_absences: personnel_sql.ABSENCES,
    personnel.silver_moves: personnel_sql.MOVES,
    personnel.silver_attendance: personnel_sql.ATTENDANCE,
    personnel.silver_vacancies: personnel_sql.VACANCIES,
    personnel.silver_candidates: personnel_sql.CANDIDATES,
    personnel.silver_applications: personnel_sql.APPLICATIONS,
    personnel.quality_report: personnel_sql.QUALITY_REPORT,
    personnel.quarantine_reasons: personnel_sql.QUARANTINE_REASONS,
    personnel.business_rule_violations: personnel_sql.BUSINESS_RULE_VIOLATIONS,
    personnel.shared_identities: personnel_sql.DUPLICATE_IDENTIFIERS,
    personnel.calendar_dimension: personnel_sql.CALENDAR_DIMENSION,
    personnel.catalogue_dimensions: personnel_sql.CATALOGUE_DIMENSIONS,
    personnel.department_dimension: personnel_sql.DEPARTMENT_DIMENSION,
    personnel.employee_dimension: personnel_sql.EMPLOYEE_DIMENSION,
    personnel.candidate_dimension: personnel_sql.CANDIDATE_DIMENSION,
    personnel.vacancy_dimension: personnel_sql.VACANCY_DIMENSION,
    personnel.staff_monthly_fact: personnel_sql.STAFF_MONTHLY_FACT,
    personnel.absence_fact: personnel_sql.ABSENCE_FACT,
    personnel.move_fact: personnel_sql.MOVE_FACT,
    personnel.attendance_fact: personnel_sql.ATTENDANCE_FACT,
    personnel.application_fact: personnel_sql.APPLICATION_FACT,
    personnel.vacancy_fact: personnel_sql.VACANCY_FACT,
    personnel.monthly_headcount: personnel_sql.MONTHLY_HEADCOUNT,
    personnel.monthly_turnover: personnel_sql.MONTHLY_TURNOVER,
    personnel.monthly_absenteeism: personnel_sql.MONTHLY_ABSENTEEISM,
    personnel.training_compliance: personnel_sql.TRAINING_COMPLIANCE,
    personnel.recruitment_funnel: personnel_sql.RECRUITMENT_FUNNEL,
    personnel.monthly_staff_cost: personnel_sql.MONTHLY_STAFF_COST,
    personnel.executive_panel: personnel_sql.EXECUTIVE_PANEL,
    personnel.daily_run: personnel_sql.DAILY_RUN_REPORT,
    personnel.reporting_chain: personnel_sql.REPORTING_CHAIN,
    personnel.team_rollup: personnel_sql.TEAM_ROLLUP,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, spoiled_exports):
    """Yield a comparison future per selected job. Jobs run concurrently since each uses one core on small data."""

    def compare(job):
        assert_matches_sql(
            job(spark, spoiled_exports), spoiled_exports, STATEMENTS[job]
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", STATEMENTS, ids=lambda job: f"{job.__module__.split('.')[1]}.{job.__name__}"
)
def test_job_matches_reference_sql_on_dirty_data(comparisons, job):
    comparisons[job].result()
