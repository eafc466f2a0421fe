from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import jobs
from larder.llm.packing import (
    SequenceFormat,
    best_fit_decreasing,
    pack_documents,
    unpack_documents,
    write_packed,
)
from larder.llm.tokenizing import SPLIT_PATTERN, Encoder
from larder.llm.vocabulary import vocabulary_file
from tests.llm.samples import documents, generate_text
from tests.support import data_dir


@pytest.fixture(scope="module")
def layout():
    return SequenceFormat.of(vocabulary_file(jobs.TRAINING_VOCABULARY), 64)


def decode_packed(packed_df, layout):
    doc_counts = Counter()
    for row in unpack_documents(packed_df, layout).collect():
        *token_ids, last_token_id = np.frombuffer(row.input_ids, layout.id_type)
        assert last_token_id == layout.end_id
        doc_counts[
            row.doc_id,
            b"".join(layout.pieces[token_id] for token_id in token_ids).decode(),
        ] += 1
    return doc_counts


def test_chunked_encoding_matches_tiktoken(layout):
    ranks = {piece: rank for rank, piece in enumerate(layout.pieces)}
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoder = Encoder(layout.pieces, layout.id_type)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text("ab s'|1.  \n\té  \u0085語😀", max_size=30), min_size=1, max_size=4
        )
    )
    def assert_matches_reference(texts):
        tokens, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:-1])
        ] == [
            [*reference_encoder.encode_ordinary(text), layout.end_id] for text in texts
        ]

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_segment_tree_matches_naive_best_fit(sizes):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        candidates = [capacity for capacity in remaining_capacities if capacity >= size]
        remaining_capacities.append(
            (
                remaining_capacities.pop(remaining_capacities.index(min(candidates)))
                if candidates
                else 16
            )
            - size
        )
    bins, starts = best_fit_decreasing(np.array(sizes), 16)
    assert sorted(16 - np.bincount(bins, sizes)) == sorted(remaining_capacities)
    assert len(
        {
            (bin_id, start + position)
            for bin_id, start, size in zip(bins, starts, sizes)
            for position in range(size)
        }
    ) == sum(sizes)


def test_edge_case_documents_round_trip_with_correct_boundaries(
    spark, layout, tmp_path
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, generate_text(4, 3000)),
        (4, generate_text(4, 3000)),
        (5, "語" * 20_000),
    ]
    rows += [(index, generate_text(index, index % 25)) for index in range(10, 200)]
    packed_df = write_packed(documents(spark, rows), layout, str(tmp_path / "packed"))
    assert decode_packed(packed_df, layout) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in packed_df.collect():
        lengths, padding = np.diff(row.cu_seqlens), 64 - row.n_tokens
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert all(offset % 64 == 0 for offset in row.token_offsets)
        assert (
            np.frombuffer(row.position_ids, "<u2").tolist()
            == [position for size in lengths for position in range(size)]
            + [0] * padding
        )
        assert (
            np.frombuffer(row.input_ids, "<u2")[row.n_tokens :].tolist()
            == [layout.end_id] * padding
        )


def test_handles_empty_table_and_null_text(spark, layout):
    assert pack_documents(documents(spark, []), layout).collect() == []
    assert decode_packed(
        pack_documents(documents(spark, [(1, None)]), layout), layout
    ) == {(1, ""): 1}


def test_packs_corpus_losslessly_with_minimal_padding(spark, layout):
    input_dir = data_dir("sf0.01")
    packed_df = jobs.packed_sequences(spark, input_dir)
    input_rows = pq.read_table(f"{input_dir}/documents.parquet").to_pylist()
    assert decode_packed(packed_df, layout) == Counter(
        (row["doc_id"], row["text"]) for row in input_rows
    )
    assert np.mean(packed_df.select("n_tokens").collect()) > 0.99 * 2048
