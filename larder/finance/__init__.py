"""Finance pipelines, from the cash ledger and its source documents to the monthly income statement.

Unparseable values become null and their rows are kept, so that no amounts are lost.
"""
