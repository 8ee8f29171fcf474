"""Tests that sequence packing preserves all tokens in order and chooses minimum-cost split points."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.compare import bag
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from washline.llm.jobs import VOCABULARY, pack_documents_job
from washline.llm.ordering import assign_ordered_shards
from washline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from washline.llm.tokenizing import TextEncoder, WordEncoder, encoder_for


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return tokenizers / VOCABULARY


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


def encode_with_eos(tokenizer, text):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def validate_and_sort_pieces(segments, max_seq_len):
    """Return segments in packed order, asserting that each sequence is contiguous and within ``max_seq_len``."""
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    for _, sequence_segments in groupby(
        sorted_segments, lambda segment: segment.sequence_id
    ):
        seq_len = 0
        for segment in sequence_segments:
            assert segment.offset == seq_len and segment.length > 0
            seq_len += segment.length
        assert seq_len <= max_seq_len
    return sorted_segments


def reassemble_documents(segments, max_seq_len):
    documents = defaultdict(list)
    for segment in validate_and_sort_pieces(segments, max_seq_len):
        assert segment.start == len(documents[segment.doc_id, segment["copy"]])
        documents[segment.doc_id, segment["copy"]] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    assert all(
        segment.doc_tokens == len(documents[segment.doc_id, segment["copy"]])
        for segment in segments
    )
    return Counter(
        (doc_id, tuple(token_ids)) for (doc_id, _), token_ids in documents.items()
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 12])),
        min_size=1,
        max_size=9,
    )
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 999
            for start, end in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for n_cuts in range(len(positions))
        for inner_cuts in combinations(positions[1:-1], n_cuts)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 10)
    ) == min(map(compute_cost, candidates))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("aZs'.,! \n\t1é\u0301\u00a0Σ"), min_size=1, max_size=4)
)
def test_word_encoder_matches_text_encoder_with_small_cache(tokenizer, texts):
    utf8_texts = [
        text.encode()
        for text in [*texts, "a<|endoftext|>. <|ENDOFTEXT|> <|endoftext|>"]
    ]
    word_encoder = WordEncoder(tokenizer, slot_bits=3)
    for _ in range(2):
        for actual, expected in zip(
            word_encoder.encode(utf8_texts), TextEncoder(tokenizer).encode(utf8_texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_packs_sample_losslessly_in_order_with_low_padding(
    spark, sample, sample_rows, tokenizer
):
    segments = validate_and_sort_pieces(
        pack_documents_job(spark, sample).collect(), 4096
    )
    token_ids = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text, _ in sample_rows
    }
    for doc_id, (actual_doc_id, doc_segments) in zip(
        sorted(token_ids),
        groupby(segments, lambda segment: segment.doc_id),
        strict=True,
    ):
        doc_offset = 0
        for segment in doc_segments:
            assert (actual_doc_id, segment.start, segment.doc_tokens) == (
                doc_id,
                doc_offset,
                len(token_ids[doc_id]),
            )
            doc_offset += segment.length
            assert segment.ids_crc32 == zlib.crc32(
                token_ids[doc_id][segment.start : doc_offset]
            )
        assert doc_offset == len(token_ids[doc_id])
    assert sum(map(len, token_ids.values())) > 0.99 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )


@pytest.mark.parametrize(
    "name, encoder", [(VOCABULARY, WordEncoder), ("byte_bpe_50k.json", TextEncoder)]
)
def test_edge_case_rows_round_trip_with_each_encoder(spark, tokenizers, name, encoder):
    vocab_path = tokenizers / name
    config = PackingConfig(window=100, block_bytes=500)
    assert isinstance(encoder_for(vocab_path.read_text(encoding="utf-8")), encoder)
    segments = pack_documents(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())),
        vocab_path,
        config,
    ).collect()
    tokenizer = Tokenizer.from_file(str(vocab_path))
    assert reassemble_documents(segments, 100) == Counter(
        (doc_id, encode_with_eos(tokenizer, text))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_splits_prefer_document_boundaries_then_sentence_boundaries(spark, vocabulary):
    docs = make_docs_df(
        spark, [(1, "a b c d e. f g h i j."), (2, "k l. m n o p"), (3, "q " * 11)]
    )
    segments_df = pack_documents(docs, vocabulary, PackingConfig(window=10, stride=10))
    actual = [
        (segment.sequence_id, segment.doc_id, segment.length)
        for segment in validate_and_sort_pieces(segments_df.collect(), 10)
    ]
    assert actual == [(0, 1, 6), (1, 1, 7), (2, 2, 8), (3, 3, 10), (4, 3, 2)]
    sequences = (
        assemble_sequences(segments_df, window=10, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(row.token_ids) // 4 for row in sequences] == [10, 10, 8, 10, 2]
    assert np.frombuffer(sequences[1].token_ids, "<u4")[-4:].tolist() == [2, 7, 7, 7]


def test_duplicate_documents_are_interleaved(spark, vocabulary):
    segments = pack_documents(
        make_docs_df(spark, [(1, "a"), (2, "b")] * 2), vocabulary
    ).collect()
    assert [segment.doc_id for segment in validate_and_sort_pieces(segments, 4096)] == [
        1,
        2,
        1,
        2,
    ]


def test_output_is_independent_of_partitioning(spark, vocabulary):
    docs = make_docs_df(spark, [(i, prose(i, i)) for i in range(60)])
    config = PackingConfig(block_bytes=2000)
    baseline_df, repartitioned_df = (
        pack_documents(df, vocabulary, config) for df in (docs, docs.repartition(7))
    )
    assert (
        bag(baseline_df) == bag(repartitioned_df)
        and baseline_df.select("sequence_id").distinct().count() > 5
    )


def make_skewed_rows():
    """Return rows where one third are exact duplicates and one third have distinct texts but a null ID."""
    rows = [(i, prose(i, 10)) for i in range(200)]
    return rows + [rows[100]] * 200 + [(None, prose(i, 10)) for i in range(200, 400)]


def test_skewed_ids_are_spread_across_partitions(spark):
    sharded_df = assign_ordered_shards(
        make_docs_df(spark, make_skewed_rows()), 1000
    ).withColumn("task", spark_partition_id())
    partition_sizes = [
        size for _, size in sharded_df.groupBy("task").sum("n_copies").collect()
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 100


def test_packs_skewed_ids_losslessly_in_order_with_sequential_copy_numbers(
    spark, vocabulary, tokenizer
):
    docs = make_docs_df(spark, make_skewed_rows())
    config = PackingConfig(window=100, block_bytes=1000)
    segments = validate_and_sort_pieces(
        pack_documents(docs, vocabulary, config).collect(), 100
    )
    assert reassemble_documents(segments, 100) == Counter(
        (doc_id, encode_with_eos(tokenizer, text))
        for doc_id, text in make_skewed_rows()
    )
    assert [
        doc_id for doc_id, _ in groupby(segment.doc_id for segment in segments)
    ] == [*range(200), None]
    for doc_id, n_rows in [(100, 201), (None, 200)]:
        assert {
            segment["copy"] for segment in segments if segment.doc_id == doc_id
        } == set(range(n_rows))
    assert (
        validate_and_sort_pieces(
            pack_documents(docs.repartition(7), vocabulary, config).collect(), 100
        )
        == segments
    )


def test_row_limit_splits_blocks_of_empty_texts(spark, vocabulary):
    segments_df = pack_documents(
        make_docs_df(spark, [(i, None) for i in range(25)]),
        vocabulary,
        PackingConfig(block_rows=10),
    )
    assert bag(segments_df, "sequence_id", "length") == {
        (0, 1): 10,
        (1, 1): 10,
        (2, 1): 5,
    }


def test_empty_input_returns_no_segments(spark, vocabulary):
    assert pack_documents(make_docs_df(spark, []), vocabulary).collect() == []
