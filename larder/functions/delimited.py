"""Strict CSV line parsing and header name sanitisation.

Spark's CSV reader silently repairs malformed quoting. These expressions follow RFC 4180 instead, so
a line truncated inside a quoted field is detected rather than loaded with shifted values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf'\G"?((?<="){_QUOTED_TEXT}|[^",]*+)"?,'


def split_record(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    text = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    unescaped = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD), unescaped
    )


def table_name_from_path(path: ColumnOrName) -> Column:
    """The table a delivered file belongs to: ``'lote_3/09_contas_receber.csv'`` gives ``'contas_receber'``."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"^\d+_|\.csv\z", "")


def sanitize_column_names(names: ColumnOrName) -> Column:
    """Convert an array of header names to valid identifiers, suffixing duplicates with ``_1``, ``_2`` and so on."""

    def append_unique_name(acc: Column, raw_name: Column) -> Column:
        name = F.regexp_replace(
            F.regexp_replace(raw_name, "[^A-Za-z0-9_]", "_"), "^(?![A-Za-z_])", "col_"
        )
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(acc)),
            lambda n: F.concat_ws("_", name, n.cast("string")),
        )
        first_unused = F.get(F.array_except(candidates, acc), 0)
        return F.array_append(
            acc, F.when(F.array_contains(acc, name), first_unused).otherwise(name)
        )

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)
