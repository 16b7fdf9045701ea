"""End-to-end tests covering every corpus pipeline stage. The documents and email address are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import generate_text, table, vocabulary_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_filters_deduplicates_redacts_and_packs_documents(spark, tmp_path):
    expected_texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 100_000),
        3: f"{generate_text(3, 50)} jo.roe@example.com",
        None: generate_text(4, 30),
    }
    rejected_texts = {
        4: None,
        5: " ".join(map(str, range(99))),
        6: "ba de ki " * 50,
        7: expected_texts[1],
        8: f"{expected_texts[1]} lo",
        9: "ba",
    }
    rows = [
        (doc_id, text, "aa" if doc_id != 2 else None)
        for doc_id, text in [
            *expected_texts.items(),
            *rejected_texts.items(),
            (1, expected_texts[1]),
        ]
    ]
    docs_df = table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["score", "kept", "length", "row"], F.lit("x"))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert decoded_texts | {3: expected_texts[3]} == expected_texts
    assert (
        decoded_texts[3].startswith(generate_text(3, 50))
        and "@" in decoded_texts[3]
        and "jo.roe" not in decoded_texts[3]
    )


def test_stages_handle_empty_corpus_and_preserve_schema(spark):
    docs_df = table(spark, [], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").isEmpty()
