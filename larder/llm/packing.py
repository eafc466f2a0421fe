"""Packing tokenized documents into fixed-length training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own
partition in batches of bounded size, so there is no shuffle; shuffling is left to ``sharding``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    valid_utf8_text,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
)
from larder.llm.tokenizing import Encoder
from larder.llm.vocabulary import read_pieces

_SEQUENCE_SCHEMA = (
    "n_tokens int, doc_ids array<long>, input_rows array<long>, token_offsets array<long>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary"
)


def _smallest_uint_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


@dataclass(frozen=True)
class SequenceFormat:
    """Vocabulary ``pieces`` and sequence ``length``. The id after the last piece is both the EOS and padding token."""

    pieces: Sequence[bytes]
    length: int

    @classmethod
    def of(cls, vocabulary_path: str, length: int = 2048) -> SequenceFormat:
        return cls(read_pieces(vocabulary_path), length)

    @property
    def end_id(self) -> int:
        return len(self.pieces)

    @property
    def id_type(self) -> np.dtype:
        return _smallest_uint_dtype(self.end_id)

    @property
    def position_type(self) -> np.dtype:
        return _smallest_uint_dtype(self.length - 1)


class _OpenBins:
    """Open bins indexed by free space, with a range-maximum segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, free_space: int, bin_id: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for ``size`` and return its free space and id, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return free_space, bin_id

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of size 1 to ``capacity`` into bins and return each item's bin id and offset in that bin."""
    bin_ids = np.empty_like(sizes)
    starts = np.empty_like(sizes)
    open_bins = _OpenBins(capacity)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = open_bins.take_tightest(size) or (capacity, n_bins)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item], starts[item] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(free_space - size, bin_id)
    return bin_ids, starts


def _matrix_to_binary_rows(matrix: np.ndarray) -> pa.Array:
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return rows.cast(pa.binary())


def _pack(
    batch: pa.RecordBatch, encoder: Encoder, fmt: SequenceFormat
) -> pa.RecordBatch:
    tokens, doc_offsets = encoder.encode(batch["text"])
    segments_per_doc = -(-np.diff(doc_offsets) // fmt.length)
    doc_indices = np.repeat(np.arange(len(batch)), segments_per_doc)
    token_offsets = (
        concat_ranges(np.zeros_like(segments_per_doc), segments_per_doc) * fmt.length
    )
    src_starts = doc_offsets[doc_indices] + token_offsets
    sizes = np.diff(src_starts, append=len(tokens))
    bin_ids, starts = best_fit_decreasing(sizes, fmt.length)

    input_ids = np.full((bin_ids.max() + 1, fmt.length), fmt.end_id, fmt.id_type)
    position_ids = np.zeros(input_ids.shape, fmt.position_type)
    position_range = np.arange(fmt.length, dtype=fmt.position_type)
    for row, start, src_start, size in zip(
        bin_ids.tolist(), starts.tolist(), src_starts.tolist(), sizes.tolist()
    ):
        input_ids[row, start : start + size] = tokens[src_start : src_start + size]
        position_ids[row, start : start + size] = position_range[:size]

    order = np.lexsort((starts, bin_ids))
    bounds = lengths_to_offsets(np.bincount(bin_ids))
    ends = (starts + sizes)[order].astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": ends[bounds[1:] - 1],
            "doc_ids": pa.ListArray.from_arrays(
                bounds, batch["doc_id"].take(doc_indices[order])
            ),
            "input_rows": pa.ListArray.from_arrays(
                bounds, batch["input_row"].take(doc_indices[order])
            ),
            "token_offsets": pa.ListArray.from_arrays(bounds, token_offsets[order]),
            "cu_seqlens": pa.ListArray.from_arrays(
                bounds + np.arange(len(bounds)), np.insert(ends, bounds[:-1], 0)
            ),
            "input_ids": _matrix_to_binary_rows(input_ids),
            "position_ids": _matrix_to_binary_rows(position_ids),
        }
    )


def pack_documents(docs: DataFrame, fmt: SequenceFormat) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    ``input_ids`` and ``position_ids`` are little-endian binary arrays with the dtypes given by ``fmt``. Entries
    after the first ``n_tokens`` are padding; positions restart at 0 for each segment and are 0 in the padding.
    ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. For each segment, ``doc_ids`` holds its
    document id, ``input_rows`` a unique id of its input row, and ``token_offsets`` its offset in the document.

    A null or empty text becomes a segment containing only the EOS token, and special tokens in the text are
    encoded as ordinary text. Segments of equal length are placed in input order. Duplicate rows and null ids
    are packed like any others, empty input gives no sequences, and other columns are ignored.
    """

    def pack_partition(batches: Batches) -> Batches:
        encoder = Encoder(fmt.pieces, fmt.id_type)
        for batch in batches:
            yield _pack(batch, encoder, fmt)

    row_id = F.monotonically_increasing_id()
    texts = docs.select(
        F.col("doc_id").cast("long"), row_id.alias("input_row"), valid_utf8_text()
    )
    return map_text_batches(texts, pack_partition, _SEQUENCE_SCHEMA).select(
        row_id.alias("sequence_id"), "*"
    )


def write_packed(docs: DataFrame, fmt: SequenceFormat, path: str) -> DataFrame:
    """Atomically write the packed sequences to a new Parquet directory and read them back."""
    packed = pack_documents(docs, fmt)
    packed.write.options(
        compression="zstd", **{"parquet.enable.dictionary": "false"}
    ).parquet(path)
    return docs.sparkSession.read.schema(packed.schema).parquet(path)


def unpack_documents(packed: DataFrame, fmt: SequenceFormat) -> DataFrame:
    """Reconstruct each input row's ``doc_id`` and ``input_ids``, including the EOS token, from packed sequences."""
    bytes_per_id = fmt.id_type.itemsize
    index = F.col("index")
    start = F.get("cu_seqlens", index)
    end = F.get("cu_seqlens", index + 1)
    token_ids = F.substring(
        "input_ids", start * bytes_per_id + 1, (end - start) * bytes_per_id
    )
    segments = packed.select(
        "*", F.posexplode("input_rows").alias("index", "input_row")
    ).select(
        "input_row",
        F.get("doc_ids", index).alias("doc_id"),
        F.struct(F.get("token_offsets", index), token_ids.alias("ids")).alias(
            "segment"
        ),
    )
    sorted_segments = F.sort_array(F.collect_list("segment")).ids
    # Only strings can be concatenated in a single pass; the casts preserve the underlying bytes.
    input_ids = F.array_join(sorted_segments.cast("array<string>"), "").cast("binary")
    return (
        segments.groupBy("input_row", "doc_id")
        .agg(input_ids.alias("input_ids"))
        .drop("input_row")
    )
