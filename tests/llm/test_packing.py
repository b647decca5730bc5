import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapscout.llm.optimize import nonnegative_least_squares
from gapscout.llm.packing import assemble_sequences, pack_documents
from gapscout.llm.packing_plan import find_exact_fit_combinations, plan_slots
from gapscout.llm.queries import packing_manifest
from gapscout.llm.tokens import BatchEncoder, read_tokenizer_json
from tests.helpers import collect_records, read_source_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_text

FRAGMENTS = [
    *"  \n\t\r.,!1aZéß×я日😀\x1c\x85\xa0 　 ",
    "'s",
    "'",
    " the",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(file_name):
    tokenizer_json = read_tokenizer_json(f"{os.environ['TOKENIZER_DIR']}/{file_name}")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = BatchEncoder(tokenizer_json)
    rng = random.Random(0)
    for batch_size in (0, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(batch_size)
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_exact_fit_combinations_match_brute_force(depth):
    lengths = [1, 2, 3, 5, 8, 9, 13, 15]
    expected = [
        combo
        for combo in itertools.combinations_with_replacement([0, *lengths], depth)
        if sum(combo) == 16
    ]
    assert (
        list(
            map(
                tuple,
                find_exact_fit_combinations(np.array(lengths), 16, depth).tolist(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(4))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    columns = (find_exact_fit_combinations(np.arange(1, 40), 40, 3).T - 1) % 40
    matrix = np.array(
        [np.bincount(column, minlength=40)[:-1] for column in columns.T]
    ).T
    target = np.random.default_rng(seed).integers(0, 1000, 39) * np.linspace(
        2, seed / 2, 39
    )
    solution = nonnegative_least_squares(columns, target, tolerance=1e-7)
    gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() >= 0 and gradient.max() < 1e-5
    assert np.abs(gradient[solution > 0]).max() < 1e-5


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24),
    st.booleans(),
)
def test_plan_assigns_every_chunk_without_overlap(counts, cut_leftovers):
    window = len(counts) + 1
    slots, num_sequences = plan_slots(
        np.array([0, *counts]), cut_leftovers=cut_leftovers
    )
    occupancy = np.zeros((num_sequences, window), int)
    indices_by_length = defaultdict(list)
    for slot in slots:
        for chunk_index in range(slot.first, slot.end):
            start = slot.position + (chunk_index - slot.first) * slot.stride
            occupancy.ravel()[start : start + slot.length] += 1
            indices_by_length[slot.length].append(chunk_index)
            assert cut_leftovers or start % window + slot.length <= window
    assert all(
        sorted(indices_by_length[length]) == list(range(count))
        for length, count in enumerate(counts, 1)
    )
    assert (
        occupancy.sum() == np.arange(1, window) @ counts
        and (occupancy[:, 0] == 1).all()
        and (np.diff(occupancy) <= 0).all()
    )
    assert not cut_leftovers or occupancy[:-1].all()


def test_least_squares_packs_skewed_lengths_efficiently_without_splitting():
    lengths = np.random.default_rng(0).lognormal(4, 0.8, 200_000).astype(int) % 127 + 1
    _, num_sequences = plan_slots(
        np.bincount(lengths, minlength=128), cut_leftovers=False
    )
    assert lengths.sum() / (128 * num_sequences) > 0.995


def test_sequences_contain_every_token_exactly_once_including_edge_cases(
    spark, like_large_data, plain_ids
):
    rows = [
        (doc_id, random_text(random.Random(doc_id), 1)) for doc_id in range(60)
    ] + make_edge_case_rows()
    rows += [(doc_id, "the same length " * 13) for doc_id in range(100, 140)]
    sequences = collect_records(
        assemble_sequences(
            pack_documents(create_documents_df(spark, rows), window=64), window=64
        )
    )
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        num_tokens = sequence["n_tokens"]
        assert len(token_ids) == (
            num_tokens if num_tokens.bit_count() == 1 else 64
        ) and not any(token_ids[num_tokens:])
        chunks = zip(sequence["doc_ids"], sequence["starts"], sequence["lengths"])
        positions = [
            (doc_id, start + offset)
            for doc_id, start, length in chunks
            for offset in range(length)
        ]
        actual.update(zip(positions, token_ids[:num_tokens], strict=True))
    expected = (
        ((doc_id, position), token_id)
        for doc_id, text in rows
        for position, token_id in enumerate([*plain_ids(text), 0])
    )
    assert actual == Counter(expected)
    assert (
        len({sequence["sequence_id"] for sequence in sequences})
        == len(sequences)
        == -(-actual.total() // 64)
    )


def test_sample_corpus_manifest_covers_all_tokens_contiguously(
    spark, tiny_dir, plain_ids
):
    tokens_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 0], "<u4")
        for row in read_source_rows(tiny_dir, "documents")
    }
    chunks = collect_records(packing_manifest(spark, tiny_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_lengths[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]].tobytes()
        )
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and len(sequence_lengths) == -(
        -doc_lengths.total() // 1024
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
