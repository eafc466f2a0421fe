"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Document n-grams are looked up map-side,
and each hash match is verified by comparing the actual words. Only match positions are shuffled,
never the document text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import ascii_lower, bind, text_or_empty
from larder.llm.documents import with_row_key, row_key, exclude_keys
from larder.operators.joins import lookup, union_all
from larder.session import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
# Estimated broadcast overhead per row, per word and per item, excluding the string data.
_ROW_BYTES, _WORD_BYTES, _ITEM_BYTES = 160, 16, 16
MAX_BROADCAST_BYTES = 64 << 20


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``ngram`` with the ``items`` containing it. An item shorter than ``window`` is one n-gram."""
    items = benchmark.select("item_id", _extract_words())
    positions = items.select("*", F.posexplode_outer("words").alias("start", "word"))
    valid_starts = positions.filter(
        F.col("start") <= F.greatest(F.size("words") - window, F.lit(0))
    )
    ngram = F.slice("words", F.col("start") + 1, window).alias("ngram")
    return valid_starts.groupBy(ngram).agg(F.collect_set("item_id").alias("items"))


def _estimate_broadcast_bytes(ngrams: DataFrame) -> int:
    string_bytes = F.octet_length(
        F.concat_ws("", "ngram", F.col("items").cast("array<string>"))
    )
    row_bytes = (
        _ROW_BYTES
        + string_bytes
        + _WORD_BYTES * F.size("ngram")
        + _ITEM_BYTES * F.size("items")
    )
    return ngrams.agg(F.sum(row_bytes)).first()[0] or 0


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return one row per verified match, plus one row with a null ``span`` per row of ``docs``."""
    # The first word determines which n-gram lengths need hashing at a position, usually at most one.
    first_words = ngrams.select(
        F.xxhash64(F.col("ngram")[0]).alias("opener"), F.size("ngram").alias("length")
    ).distinct()
    hash_set = ngrams.groupBy(F.xxhash64("ngram").alias("hash")).agg(
        F.collect_list(F.struct("ngram", "items")).alias("bucket")
    )
    start, length = F.col("start"), F.col("length")
    doc_ngram = F.slice("words", start + 1, length)
    # The appended empty word is a sentinel: it starts no n-gram and produces the per-document row.
    is_sentinel = F.col("word") == ""
    candidates = (
        docs.select(row_key().alias("key"), _extract_words())
        .select(
            "*", F.posexplode_outer(F.array_append("words", "")).alias("start", "word")
        )
        .join(F.broadcast(first_words), F.xxhash64("word") == F.col("opener"), "left")
        .join(F.broadcast(hash_set), F.xxhash64(doc_ngram) == F.col("hash"), "left")
        .filter(F.col("hash").isNotNull() | is_sentinel)
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            "start",
            "word",
            doc_ngram.alias("seen"),
            "bucket",
        )
        .select("*", F.inline_outer("bucket"))
    )
    verified = candidates.filter((F.col("seen") == F.col("ngram")) | is_sentinel)
    span = F.struct(start.alias("start"), (start + F.size("ngram")).alias("end"))
    return verified.select(
        "key", "n_words", F.when(~is_sentinel, span).alias("span"), "items"
    )


def _scan_benchmark_chunks(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into chunks sized for the broadcast limit and return a materialized scan per chunk."""
    ngrams = materialize(_benchmark_ngrams(benchmark, window), "benchmark-windows")
    num_chunks = max(
        1, math.ceil(_estimate_broadcast_bytes(ngrams) / max_broadcast_bytes)
    )
    chunk_id = F.pmod(F.hash("ngram"), F.lit(num_chunks))
    return [
        materialize(_scan(docs, ngrams.filter(chunk_id == chunk)), "hits")
        for chunk in range(num_chunks)
    ]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, sorted by position."""

    def positions_to_spans(covered: Column) -> Column:
        firsts = F.filter(
            covered, lambda pos, index: ~F.get(covered, index - 1).eqNullSafe(pos - 1)
        )
        lasts = F.filter(
            covered, lambda pos, index: ~F.get(covered, index + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    return bind(F.sort_array(F.array_distinct(positions)), positions_to_spans)


def _hits_by_document(scans: list[DataFrame]) -> DataFrame:
    """Aggregate ``items`` and ``spans`` per matched ``key``. Both are sets, so duplicate rows have no effect."""
    hits = union_all(scans).filter(F.col("span").isNotNull())
    return hits.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
        _merge_spans(F.collect_set("span")).alias("spans"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The result contains
    ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``items``, the matched ``spans`` (word positions,
    end exclusive) and the document's ``key``.

    A benchmark estimated to exceed ``max_broadcast_bytes`` is hash-partitioned into chunks of about
    that size, and the corpus is scanned once per chunk. This does not affect the result.

    Null and empty texts have no words in either input, and long texts are not truncated. An item with a
    null id still matches but is omitted from ``items``. Duplicate rows are preserved, and a null ``doc_id``
    is treated like any other id. Empty ``docs`` yields no rows, an empty benchmark yields no matches, and
    extra columns are ignored.
    """
    scans = _scan_benchmark_chunks(docs, benchmark, window, max_broadcast_bytes)
    word_counts = scans[0].filter(F.col("span").isNull()).select("key", "n_words")
    report = lookup(
        word_counts, _hits_by_document(scans), {"key": "key"}, "items", "spans"
    )
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("items", "spans")}
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.end - span.start
    ).cast("long")
    return report.select(
        "key.doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans", "key"
    )


def _materialize_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int, *columns: str
) -> DataFrame:
    hits = _hits_by_document(
        _scan_benchmark_chunks(docs, benchmark, window, MAX_BROADCAST_BYTES)
    )
    return materialize(hits.select("key", *columns), "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, preserving all columns and duplicates."""
    return exclude_keys(docs, _materialize_contaminated(docs, benchmark, window))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and columns.

    All other text is unchanged, including nulls.
    """
    text, spans = F.col("row.text"), F.col("spans")

    def join_unmatched_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(tokens))
        unmatched = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(unmatched), "")

    tokens = F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0)
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^{_GAP}", 0), bind(tokens, join_unmatched_tokens)
    )
    with_spans = with_row_key(docs).join(
        _materialize_contaminated(docs, benchmark, window, "spans"), "key", "left"
    )
    cleaned_row = F.col("row").withField(
        "text", F.when(spans.isNull(), text).otherwise(cleaned_text)
    )
    return with_spans.select(cleaned_row.alias("row")).select("row.*")
