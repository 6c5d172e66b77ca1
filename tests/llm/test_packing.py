"""Tests for tokenization, deficit round-robin scheduling and sequence packing."""

import json
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pisolake.llm import jobs, tokens
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.packing import (
    DeficitRoundRobin,
    assemble_sequences,
    build_scheduler_chain,
    pack_documents,
)
from pisolake.llm.tokens import Encoder, TokenizerFile
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
    prose,
)
from tests.samples import read_rows


def reference_token_ids(tokenizer_json, texts):
    encode = Tokenizer.from_str(tokenizer_json).encode
    return [encode(text or "", add_special_tokens=False).ids for text in texts]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", jobs.COUNTED_TOKENIZERS)
def test_word_cache_matches_reference_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(1)
    tokenizer_json = TokenizerFile(name).definition
    fragments = [*"   \n\xa0 \x1c.,'sAΣé1!́", "word", "'ll", "<|endoftext|>"]
    encoder = Encoder(tokenizer_json)
    for texts in (edge_case_texts(), [None], *([] for _ in range(8))):
        texts = texts or ["".join(rng.choices(fragments, k=12)) for _ in range(1000)]
        expected = reference_token_ids(tokenizer_json, texts)
        assert encode_texts(encoder, texts) == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(TokenizerFile("byte_bpe_50k.json").definition)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    texts = ["a b a. b", None]
    tokenizer_json = json.dumps(config)
    assert encode_texts(Encoder(tokenizer_json), texts) == reference_token_ids(
        tokenizer_json, texts
    )


def test_resumed_schedule_matches_sequential_simulation():
    sizes = [90, 700, 1000, 4000]
    weights = [2, 7, 3.5, 3.5]
    length = 37
    schedulers = [
        DeficitRoundRobin(splits, length)
        for splits in build_scheduler_chain(sizes, weights)
    ]
    remaining, deficits = sizes.copy(), [0] * 4
    for sequence in range(1, sum(sizes) // length + 2):
        capacity = length
        for queue, weight in enumerate(weights):
            deficits[queue] += (
                capacity * Fraction(weight) / Fraction(sum(weights[queue:]))
            )
            allocated = min(int(deficits[queue]), remaining[queue])
            deficits[queue], remaining[queue] = (
                deficits[queue] - allocated,
                remaining[queue] - allocated,
            )
            capacity -= allocated
            assert (
                schedulers[queue].state_after(sequence)[0]
                == sizes[queue] - remaining[queue]
            )
    assert not any(remaining)


def test_schedule_is_exact_for_trillions_of_tokens():
    sizes = [3 * 10**13, 10**13 + 1, 12_345]
    schedulers = [
        DeficitRoundRobin(splits, 2048)
        for splits in build_scheduler_chain(sizes, sizes)
    ]
    sequences = np.arange(10**10, 10**10 + 500)
    allocations = np.array(
        [np.diff(scheduler.state_after(sequences)[0]) for scheduler in schedulers]
    )
    assert (allocations.sum(axis=0) == 2048).all() and (
        abs(allocations[0] - 1536) <= 2
    ).all()


def test_rare_source_is_scheduled_at_evenly_spaced_sequences():
    sizes = [10**13, 10**6]
    sequences, offsets, _ = DeficitRoundRobin(
        build_scheduler_chain(sizes, sizes)[1], 2048
    ).turns(0, 5000)
    assert offsets.tolist() == list(range(5000))
    assert np.diff(sequences) == pytest.approx(10**7 / 2048, rel=0.01)


def assert_packing_is_lossless(pieces, rows, tokenizer, length):
    """Assert that each source's pieces, in sequence order, rebuild its documents contiguously."""
    sequence_lengths = Counter()
    streams = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            streams[piece.source].append((piece.doc_id, piece.doc_tokens, []))
        doc_id, _, ids = streams[piece.source][-1]
        assert (piece.doc_id, piece.start) == (doc_id, len(ids))
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and set(
        list(sequence_lengths.values())[:-1]
    ) <= {length}
    expected = reference_token_ids(tokenizer.definition, [row["text"] for row in rows])
    assert_same_rows(
        [packed_doc for stream in streams.values() for packed_doc in stream],
        [
            (row["doc_id"], len(ids) + 1, [*ids, 1])
            for row, ids in zip(rows, expected, strict=True)
        ],
    )


def make_mixed_source_rows():
    rng = random.Random(2)
    sources = rng.choices(["hot", "warm", "cold", None], [10, 4, 2, 1], k=400)
    return [
        make_document(n, prose(rng, n % 60), source=s) for n, s in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], make_documents(edge_case_texts()) + edge_case_rows()],
    ids=["empty", "odd"],
)
def test_round_trip(spark, tokenizer, rows):
    pieces = pack_documents(make_dataframe(spark, rows), tokenizer).collect()
    assert_packing_is_lossless(pieces, rows, tokenizer, 2048)


def test_sequences_follow_mixture_weights_until_a_source_is_exhausted(spark, tokenizer):
    rows = make_mixed_source_rows()
    weights = {"hot": 1, "warm": 3, "cold": 2}
    pieces = pack_documents(
        make_dataframe(spark, rows), tokenizer, weights, length=100
    ).collect()
    assert_packing_is_lossless(pieces, rows, tokenizer, 100)
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.source][piece.sequence_id] += piece.length
    num_mixed_sequences = min(map(max, token_counts.values()))
    assert num_mixed_sequences > 50
    for source, by_sequence in token_counts.items():
        cumulative_tokens = np.cumsum(
            [by_sequence[sequence] for sequence in range(num_mixed_sequences)]
        )
        assert (
            abs(
                cumulative_tokens
                - np.arange(1, num_mixed_sequences + 1)
                * 100
                * weights.get(source, 1)
                / 7
            ).max()
            < 3
        )


def test_result_is_independent_of_partitioning(spark, tokenizer, many_partitions):
    docs_df = make_dataframe(spark, make_mixed_source_rows())
    sliced_df = pack_documents(
        docs_df.repartition(5), tokenizer, length=64, slice_tokens=300
    )
    assert_same_rows(
        sliced_df,
        collect_rows(pack_documents(docs_df.coalesce(1), tokenizer, length=64)),
    )
    partition_ids = (
        sliced_df.filter("source = 'hot'").selectExpr("spark_partition_id()").collect()
    )
    assert max(Counter(partition_ids).values()) < 0.3 * len(partition_ids)


def test_maintains_target_proportions_for_hundreds_of_sources(spark, tokenizer):
    rng = random.Random(3)
    rows = [
        make_document(n, prose(rng, 20 + n % 170), source=str(n % 300))
        for n in range(600)
    ]
    pieces = pack_documents(make_dataframe(spark, rows), tokenizer).collect()
    assert_packing_is_lossless(pieces, rows, tokenizer, 2048)
    actual_tokens = np.zeros((300, 1 + max(piece.sequence_id for piece in pieces)))
    for piece in pieces:
        actual_tokens[int(piece.source), piece.sequence_id] += piece.length
    expected_tokens = (
        np.outer(actual_tokens.sum(axis=1), actual_tokens.sum(axis=0))
        / actual_tokens.sum()
    )
    assert abs(np.cumsum(actual_tokens - expected_tokens, axis=1)).max() < 3


def test_larger_quantum_produces_fewer_pieces(spark, tokenizer):
    rows = make_mixed_source_rows()
    fine_pieces, coarse_pieces = (
        pack_documents(
            make_dataframe(spark, rows), tokenizer, length=100, quantum=quantum
        ).collect()
        for quantum in (1, 70)
    )
    assert_packing_is_lossless(coarse_pieces, rows, tokenizer, 100)
    assert len(coarse_pieces) < 0.75 * len(fine_pieces)


def test_sequences_are_assembled_and_padded(spark, tokenizer):
    pieces_df = pack_documents(
        make_dataframe(spark, make_documents(["a b", "a b"])), tokenizer, length=4
    )
    ((a, b),) = reference_token_ids(tokenizer.definition, ["a b"])
    sequences = sorted(assemble_sequences(pieces_df, 4, padding_id=70_000).collect())
    assert [
        (n, np.frombuffer(ids, "<u4").tolist(), offsets)
        for _, n, ids, offsets in sequences
    ] == [
        (4, [a, b, 1, a], [0, 3]),
        (2, [b, 1, 70_000, 70_000], [0]),
    ]


def test_job_returns_checksum_for_each_piece(spark, tiny_lake, tokenizer):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_lake, DOCUMENTS)}
    tokens_by_doc = dict(
        zip(
            texts,
            reference_token_ids(tokenizer.definition, texts.values()),
            strict=True,
        )
    )
    pieces = jobs.packed_pieces(spark, tiny_lake).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    ) + len(tokens_by_doc)
    for piece in pieces:
        expected_ids = np.array([*tokens_by_doc[piece.doc_id], 1], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())


def test_unweighted_sources_default_to_minimum_weight(spark, tokenizer):
    word_counts = {"rare": 300, None: 400, "a": 1000, "b": 1100, "c": 1200}
    rows = [
        make_document(size, "word " * size, source=source)
        for source, size in word_counts.items()
    ]
    pieces_df = pack_documents(
        make_dataframe(spark, rows), tokenizer, {"rare": 5, None: 2, "a": 1}, length=100
    )
    token_counts = Counter()
    for piece in pieces_df.filter("sequence_id < 5").collect():
        token_counts[
            piece.source if piece.source in ("rare", None) else "others"
        ] += piece.length
    assert dict(token_counts) == pytest.approx(
        {"rare": 250, None: 100, "others": 150}, abs=1
    )


@pytest.mark.parametrize("weights", [None, {"own": 10, "a": 6, None: 3, "b": 1}])
def test_maintains_source_proportions_for_short_documents(
    spark, tokenizer, many_partitions, weights
):
    doc_counts = {"own": 400, "a": 150, None: 100, "b": 350}
    rows = [
        make_document(n, "a b c d", source=s)
        for n, s in enumerate(Counter(doc_counts).elements())
    ]
    pieces = pack_documents(
        make_dataframe(spark, rows), tokenizer, weights, 100, slice_tokens=500
    ).collect()
    assert_packing_is_lossless(pieces, rows, tokenizer, 100)
    target_weights = weights or doc_counts
    max_deviation = 0
    for source, weight in target_weights.items():
        source_pieces = [
            (piece.sequence_id, piece.length)
            for piece in pieces
            if piece.source == source
        ]
        actual_tokens = np.cumsum(np.bincount(*zip(*source_pieces, strict=True)))[:20]
        expected_tokens = np.arange(1, 21) * 100 * weight / sum(target_weights.values())
        max_deviation = max(max_deviation, abs(actual_tokens - expected_tokens).max())
    assert max_deviation < 3
