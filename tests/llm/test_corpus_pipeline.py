from tokenizers import Tokenizer

import corpus_pipeline
from postlytics.llm.jobs import PACKING_TOKENIZER, tokenizer_path
from postlytics.llm.token_ids import pack_ids
from tests.comparing import assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "site", len(text or "")) for doc_id, text in rows], SCHEMA
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    passage = generate_text(50, 60)
    # The password is a dummy test value.
    rows = [
        (1, generate_text(1, 900)),
        (2, generate_text(1, 900) + " more"),
        (3, "too short"),
        (4, None),
        (5, f"{generate_text(5, 80)}({passage})"),
        (6, f"[{passage}]{generate_text(6, 80)}"),
        (7, passage),
        (8, f"{generate_text(8, 80)} password=swordfish end"),
        (8, f"{generate_text(8, 80)} password=swordfish end"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected_texts = {
        1: generate_text(1, 900),
        5: f"{generate_text(5, 80)}()",
        6: f"[]{generate_text(6, 80)}",
        8: f"{generate_text(8, 80)} [REDACTED] end",
    }
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"),
        [
            (doc_id, pack_ids(tokenizer.encode(text).ids + [2]))
            for doc_id, text in expected_texts.items()
        ],
    )


def test_stages_handle_edge_case_rows(spark):
    docs = table(spark, make_edge_case_rows(3000)).coalesce(2)
    extra_columns_df = docs.selectExpr(
        "*", "0 AS row", "0 AS kept", "0 AS repeats", "0 AS secrets"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, extra_columns_df, "")
        assert result.dtypes == docs.dtypes, name
        rows = result.collect()
        assert all(row.n_chars == len(row.text or "") for row in rows), name
        assert {
            (None, generate_text(104, 90)),
            (102, generate_text(102, 60)),
            (102, generate_text(103, 70)),
        } <= {row[:2] for row in rows}, name


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
