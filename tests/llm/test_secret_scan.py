"""All credentials in these tests are fake."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq

from larder.llm import jobs
from tests.llm.samples import documents
from tests.support import data_dir, collect_sorted

HEX = "0123456789abcdef" * 2
ACCESS = "AKIAMADEUPFORTEST"
ROWS = [
    (None, "Bearer " + "x" * 20),
    (1, f"😀 Token = '{HEX}' {ACCESS}"),
    (2, "password: short AKIA123 " + HEX[:31]),
    (3, None),
    (4, ""),
    (5, "x " * 400_000 + "APIKEY:madeup-value"),
    (6, "secret=token=madeup-value"),
    (6, "secret=token=madeup-value"),
]


def test_secret_report_spans_full_assignments_meeting_min_value_length(spark, tmp_path):
    # Fake credentials with their expected match counts and spans.
    cases = [
        ("é passwd: 12345678", (1, 0, 0), "assign:2:18"),
        ("password = 1234567", (0, 0, 0), ""),
        (f'"api_key": "{ACCESS}"', (1, 1, 0), "assign:1:29,access:12:29"),
        (f"{HEX} TOKEN={HEX}", (1, 0, 2), "hex:0:32,assign:33:71,hex:39:71"),
    ]
    docs_table = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, *_ in cases]}
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert collect_sorted(jobs.secret_report(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
