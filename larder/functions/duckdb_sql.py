"""Reference implementation of the cleaning rules in DuckDB SQL.

Each package defines its jobs' expected output in a ``duckdb_sql`` module built from these helpers.
The queries favour readability, share no code with the jobs, and serve as the test oracle.
No job imports them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

DATE_PATTERNS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "dd-MM-yyyy": (r"\d\d-\d\d-\d{4}", "%d-%m-%Y"),
    "dd/MM/yyyy": (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
}
ALL_DATE_PATTERNS = {**DATE_PATTERNS, "yyyy/MM/dd": (r"\d{4}/\d\d/\d\d", "%Y/%m/%d")}
TIMESTAMP_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "dd/MM/yyyy HH:mm:ss": (r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "%d/%m/%Y %H:%M:%S"),
    "yyyy-MM-dd'T'HH:mm:ss": (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    "yyyy-MM-dd HH:mm:ss.SSS": (
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
        "%Y-%m-%d %H:%M:%S.%g",
    ),
}
NULL_MARKERS_SQL = "('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???')"


def statement(definitions: Mapping[str, str], query: str) -> str:
    """Prefix the query with the CTEs it references, either directly or through later CTEs."""
    text, ctes = query, []
    for name, body in reversed(list(definitions.items())):
        if re.search(rf"\b{name}\b", text):
            ctes.insert(0, f"{name} AS MATERIALIZED ({body})")
            text = f"{text} {body}"
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})" if ctes else query


def parse_with_patterns(text: str, patterns: Mapping[str, tuple[str, str]]) -> str:
    branches = " ".join(
        f"WHEN regexp_full_match({text}, '{regex}') THEN try_strptime({text}, '{fmt}')"
        for regex, fmt in patterns.values()
    )
    return f"(CASE WHEN contains({text}, '0000') THEN NULL {branches} END)"


def to_date(text: str, patterns: Mapping[str, tuple[str, str]] = DATE_PATTERNS) -> str:
    return f"{parse_with_patterns(text, patterns)}::DATE"


def to_timestamp(text: str) -> str:
    return parse_with_patterns(trim(text), TIMESTAMP_PATTERNS)


def month(value: str) -> str:
    return f"strftime({value}, '%Y-%m')"


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def slug(text: str, null_words: str = "'n/a', 'na', '--', '???'") -> str:
    slug_expr = f"translate(lower({trim(text)}), 'áàãâäéèêëíìîïóòõôöúùûüç ', 'aaaaaeeeeiiiiooooouuuuc_')"
    return f"(CASE WHEN {slug_expr} NOT IN ({null_words}) THEN {slug_expr} END)"


def digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def integer(text: str, data_type: str = "INTEGER") -> str:
    cleaned = f"regexp_replace({text}, '[^0-9-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+') THEN TRY_CAST({cleaned} AS {data_type}) END)"


def money(text: str, precision: int = 18) -> str:
    cleaned = f"replace(regexp_replace({text}, '[^0-9.,-]', '', 'g'), ',', '.')"
    return f"(CASE WHEN regexp_matches({cleaned}, '[0-9]') THEN TRY_CAST({cleaned} AS DECIMAL({precision},2)) END)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two amounts, rounding half away from zero using integer arithmetic."""
    num_cents = f"(({numerator}) * 100)::HUGEINT"
    denom_cents = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    scaled_quotient = f"(2 * {10**scale} * abs({num_cents}) + abs({denom_cents})) // (2 * abs({denom_cents}))"
    return f"(sign({num_cents}) * sign({denom_cents}) * ({scaled_quotient}))::DOUBLE / {10**scale}"
