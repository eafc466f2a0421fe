"""Utilities for processing Arrow text batches within a task using bounded memory.

Text is repetitive, so operators run expensive computations once per distinct word in a batch and
map the results back to each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.columns import text_or_empty

BATCH_BYTES = 6 << 20
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def valid_utf8_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting each batch to ``BATCH_BYTES`` of text or a single row.

    The text must be the last column. If the session has no Arrow batch size limit configured, it is set
    slightly below ``BATCH_BYTES``, because Spark's default allocates off-heap buffers of several hundred
    megabytes on executors.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        conf.set(_ARROW_MAX_BYTES_CONF, BATCH_BYTES * 7 // 8)

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slices_within_budget(
                pc.binary_length(batch.columns[-1]).to_numpy(), BATCH_BYTES
            ):
                yield batch[row_slice]

    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def annotate(
    docs_df: DataFrame,
    passthrough_cols: Iterable[Column | str],
    func: Callable[[pa.Array], Iterable],
    fields_ddl: str,
) -> DataFrame:
    """Return one row per document: ``passthrough_cols``, then the fields ``func`` computes from each text batch."""
    input_df = docs_df.select(*passthrough_cols, valid_utf8_text().alias("_text"))
    schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(fields_ddl).fields
    )
    names = schema.names

    def annotate_partition(batches: Batches) -> Batches:
        for batch in batches:
            *passthrough_arrays, texts = batch.columns
            yield pa.record_batch([*passthrough_arrays, *func(texts)], names=names)

    return map_text_batches(input_df, annotate_partition, schema)


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``budget``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the string offsets into it."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def wrap_strings(strings: pa.Array, prefix: str, suffix: str = "") -> pa.Array:
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, strings.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, strings, suffix_scalar, separator)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch: text ``i`` consists of ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces empty tokens.
        empty_indices = np.flatnonzero(ids == vocabulary.index("").as_py())
        return cls(
            vocabulary,
            np.delete(ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
