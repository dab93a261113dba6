"""Test job entry points on a sample data directory against local reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlytics.llm import jobs
from postlytics.llm.token_ids import pack_ids
from tests.comparing import assert_matches_sql, assert_rows


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(table(sample_dir, "documents", "doc_id", "text"))


def test_quality_verdicts(spark, sample_dir):
    assert_matches_sql(
        jobs.host_quality_verdicts(spark, sample_dir),
        jobs.HOST_QUALITY_VERDICTS_SQL,
        sample_dir,
    )


def test_language_model_scores(spark, sample_dir, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        1
        < -sum(row.score for row in held_out_rows)
        / math.log10(2)
        / sum(row.n_bytes for row in held_out_rows)
        < 3
    )


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]])
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_secret_spans(spark, sample_dir, texts):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in texts.items():
        spans_by_kind = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in patterns.items()
        }
        sorted_spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        serialized = ",".join("{}:{}:{}".format(*span) for span in sorted_spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind.values()),
                sha256(serialized.encode()),
                serialized,
            )
        )
    assert_rows(jobs.secret_spans(spark, sample_dir), expected)


def test_page_texts(spark, sample_dir):
    expected = []
    for page_id, url, html in table(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, sample_dir), expected)


def test_repeated_bytes(spark, sample_dir, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    hashes = [
        [hash(text[pos : pos + 200]) for pos in range(len(text) - 199)]
        for text in encoded.values()
    ]
    hash_counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    expected = []
    for (doc_id, text), doc_hashes in zip(encoded.items(), hashes):
        repeat_mask = np.zeros(len(text), bool)
        if doc_hashes:
            repeat_mask = (
                np.convolve(
                    [hash_counts[value] > 1 for value in doc_hashes], np.ones(200)
                )
                > 0
            )
        n_spans = np.count_nonzero(np.diff(repeat_mask, prepend=False) & repeat_mask)
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        expected.append(
            (
                doc_id,
                len(text),
                int(repeat_mask.sum()),
                int(n_spans),
                sha256(remaining_bytes),
            )
        )
    assert_rows(jobs.repeated_bytes(spark, sample_dir), expected)


def test_piece_round_trip(spark, sample_dir, texts):
    processor = SentencePieceProcessor(model_file=jobs.tokenizer_path(jobs.PIECE_MODEL))
    encoded = zip(
        texts, processor.encode(list(texts.values()), add_bos=True, add_eos=True)
    )
    assert_rows(
        jobs.piece_round_trip(spark, sample_dir),
        [
            (
                doc_id,
                len(ids),
                sha256(pack_ids(ids)),
                sha256(processor.decode(ids).encode()),
            )
            for doc_id, ids in encoded
        ],
    )
