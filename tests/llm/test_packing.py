import heapq
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing, queries
from skyledger.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_random_text,
    make_text_dataframe,
)

FRAGMENTS = [
    *" .,\n\t\xa0\x85\x1c \u3000'1éÀя語🙂",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 40
        heapq.heappush(pack_sizes, length + (heapq.heappop(pack_sizes) if fits else 0))
    patterns = packing.plan_packs(histogram, 40)
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == sorted(
        pack_sizes
    )
    assert (
        Counter(length for p in patterns for length in p.lengths * p.packs) == histogram
    )


def test_packs_all_tokens_contiguously_with_high_utilization(
    spark, medium_data, documents, ids_of
):
    ids_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in documents
    }
    pieces = queries.packed_pieces(spark, medium_data).collect()
    doc_offsets, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 2048
    )
    assert seq_lengths.total() > 0.98 * 2048 * len(seq_lengths)


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(
    spark, tokenizer_file, ids_of
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(30_000, 1), "z" * 50_000]),
        (None, "no id"),
    ]
    rows += [(99, "again and again")] * 200
    docs_df = make_dataframe(spark, rows, "doc_id long, text string")
    packed_df = packing.pack_documents(docs_df, tokenizer_file, capacity=64, end_id=1)
    expected, actual = Counter(), defaultdict(int)
    for ids in (ids_of(text) for _, text in rows):
        expected.update(
            tuple(ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    for sequence in packing.assemble_sequences(packed_df, 64, pad_id=60_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 64
        for piece in np.split(ids[ids != 60_000], sequence.offsets[1:]):
            actual[tuple(piece.tolist())] += 1
    assert actual == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer_file):
    assert (
        packing.pack_documents(
            make_text_dataframe(spark, []), tokenizer_file, 64, 1
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(
            make_dataframe(spark, [(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
