import random
from collections import defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from postlytics.llm.jobs import PACKING_TOKENIZER, tokenizer_path
from postlytics.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from postlytics.llm.token_ids import TextEncoder, pack_ids
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_best_fit_selects_tightest_window_and_emits_fullest():
    pieces = [
        Piece(i, 0, n, pack_ids([7] * n)) for i, n in enumerate([5, 7, 2, 6, 5, 3])
    ]
    windows = [
        ([piece.doc_tokens for piece in w.pieces], w.leftover)
        for w in pack_best_fit(pieces, 10, max_open=2)
    ]
    assert windows == [([7, 2], False), ([5, 5], False), ([6, 3], True)]


@pytest.mark.parametrize("vocabulary", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(vocabulary):
    tokenizer_json = Path(tokenizer_path(vocabulary)).read_text(encoding="utf-8")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    encoder = TextEncoder(tokenizer_json)
    for _ in range(2):
        assert encoder.encode([text.encode() for text in texts]) == expected
    assert encoder.encode([b""]) == [b""]


def test_packs_each_token_once_with_no_gaps_and_low_padding(spark):
    rng = random.Random(3)
    capacity = 256
    path = tokenizer_path(PACKING_TOKENIZER)
    rows = make_edge_case_rows(3000) + [
        (1000 + i, generate_text(i, int(rng.lognormvariate(3, 1)))) for i in range(600)
    ]
    packed = pack_documents(
        make_documents_df(spark, rows, clashing="ids start offset"),
        path,
        capacity,
        max_open=16,
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected.append((doc_id, start, len(piece), len(ids), pack_ids(piece)))
    assert_rows(packed.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    sequence_lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(sequence_lengths) <= capacity and sum(
        sequence_lengths
    ) > 0.98 * capacity * len(sequence_lengths)
    assert_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), sequences.items()
    )


def test_merges_partial_sequences_across_partitions(spark):
    docs = make_documents_df(spark, [(i, "a few words") for i in range(6)]).repartition(
        6
    )
    assert (
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
        .select("sequence_id")
        .distinct()
        .count()
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
        ).count()
        == 0
    )
