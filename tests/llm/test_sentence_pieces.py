import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from postlytics.llm.jobs import PIECE_MODEL, tokenizer_path
from postlytics.llm.sentence_pieces import (
    AlignedEncoder,
    decode_documents,
    encode_documents,
)
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import make_documents_df, make_edge_case_rows

EDGE_CASE_TEXTS = st.text(
    st.sampled_from("ab ẹ́\t\n 　​\x00\x01ﬁ①㍿ｶﾞ각▁😀é¨"), max_size=12
)


def with_normalizer(model: bytes, normalizer_spec: bytes) -> bytes:
    """Append a normalizer spec to a serialized model, encoding its length as a three-byte varint."""
    size = len(normalizer_spec)
    return (
        model
        + bytes([0x1A, size & 0x7F | 0x80, size >> 7 & 0x7F | 0x80, size >> 14])
        + normalizer_spec
    )


@pytest.fixture(scope="module", params=["as given", "nmt_nfkc", "nfkc_cf"])
def codecs(request):
    model = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    if request.param != "as given":
        normalize_whitespace = request.param == "nmt_nfkc"
        normalizer = SentencePieceNormalizer(
            rule_name=request.param,
            add_dummy_prefix=normalize_whitespace,
            escape_whitespaces=True,
            remove_extra_whitespaces=normalize_whitespace,
        )
        model = with_normalizer(model, normalizer.serialized_normalizer_spec())
    return (
        AlignedEncoder(model),
        SentencePieceProcessor(model_proto=model),
        request.param,
    )


def test_applies_character_normalization(codecs):
    encoder, _, rule_name = codecs
    ids_match = (
        encoder.encode("ﬁ①".encode())[0].tolist() == encoder.encode(b"fi1")[0].tolist()
    )
    assert ids_match == (rule_name != "as given")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=EDGE_CASE_TEXTS | st.text(max_size=30))
def test_ids_and_spans_match_sentencepiece(codecs, text):
    encoder, processor, _ = codecs
    ids, offsets = encoder.encode(text.encode())
    assert ids.tolist() == processor.encode(text, add_bos=True, add_eos=True)
    spans = processor.encode_as_offset_mapping(text.encode())["offsets"]
    assert list(zip(offsets[1:-2].tolist(), offsets[2:-1].tolist())) == [
        tuple(span) for span in spans
    ]


def test_edge_case_round_trip_matches_sentencepiece(spark):
    path = tokenizer_path(PIECE_MODEL)
    rows = make_edge_case_rows()
    processor = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    encoded = encode_documents(
        make_documents_df(spark, rows, clashing="ids n_tokens"), path, round_trip=True
    )
    assert "Exchange" not in get_query_plan(encoded)
    assert_rows(
        encoded.drop("offsets"),
        [
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids),
                processor.decode(ids),
            )
            for doc_id, ids in expected
        ],
    )
    assert_rows(
        decode_documents(encoded, path),
        [(doc_id, processor.decode(ids)) for doc_id, ids in expected],
    )
    assert_rows(
        encoded.selectExpr(
            "doc_id",
            "size(offsets) - n_tokens",
            "offsets[0]",
            "element_at(offsets, -1)",
        ),
        [(doc_id, 1, 0, len((text or "").encode())) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents_df(spark, []), tokenizer_path(PIECE_MODEL)
        ).count()
        == 0
    )
