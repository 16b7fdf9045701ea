"""Tests for the byte-level language identification network: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featuremill.llm.language import (
    WINDOW_BYTES,
    LanguageNetwork,
    fit_language_network,
    filter_by_language,
)
from featuremill.llm.queries import document_languages
from tests.llm.texts import documents, collect_by_doc_id, generate_text, table
from tests.support import to_sorted_pandas, stored

SYLLABLES = {
    "aa": "ba de ki lo mu".split(),
    "bb": "ab ed ik ol um".split(),
    "cc": "жа ло ми ну ре".split(),
}


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [(None, "aa"), ("", "dd"), (generate_text(0, 9), None)]
    return fit_language_network(
        table(spark, rows, "text string, lang string"), steps=150
    )


def sliding_windows(values, width):
    return [values[start : start + width] for start in range(len(values) - width + 1)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in (2, 3)]
    network = LanguageNetwork(
        ["a", "b"], filters, rng.normal(size=(6, 2)), rng.normal(size=2)
    )
    windows = rng.integers(97, 101, (12, 5))
    labels = rng.integers(2, size=5)

    def compute_loss():
        pooled = [
            np.max(
                [
                    sum(tap[windows[start + k]] for k, tap in enumerate(filter_bank))
                    for start in range(13 - len(filter_bank))
                ],
                axis=0,
            )
            for filter_bank in filters
        ]
        return -np.log(
            network.probabilities(np.hstack(pooled))[np.arange(5), labels]
        ).mean()

    for params, gradient in zip(
        [*filters, network.weights, network.bias], network.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=params.shape)
        baseline_loss = compute_loss()
        params += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predict_uses_full_text_and_marks_texts_without_letters_undetermined(
    spark, network
):
    mostly_bb_text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["bb"])
    )
    texts = [
        None,
        "",
        "12 !? 😀",
        generate_text(99, 4, SYLLABLES["cc"]).upper(),
        generate_text(98, 6, SYLLABLES["aa"]),
        mostly_bb_text,
    ]
    predictions = collect_by_doc_id(
        documents(spark, texts).withColumn("guess", network.predict(F.col("text"))),
        "guess",
    )
    assert network.languages == list(SYLLABLES)
    assert [prediction["language"] for prediction in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "bb",
    ]
    assert [prediction["score"] for prediction in predictions[:3]] == [
        0,
        0,
        0,
    ] and 0.9 < predictions[-1]["score"] <= 1


def test_batched_inference_matches_per_window_reference(network):
    texts = [
        f"{generate_text(seed, 9 * seed + 1, SYLLABLES['aa'])} {generate_text(seed, 200, SYLLABLES['cc'])}"
        for seed in range(9)
    ]
    for text, prediction in zip(texts, network.classify(pa.array(texts)).to_pylist()):
        text_bytes = text.encode()
        padding = b" " * network.margin
        weighted_scores = 0
        for start in range(0, len(text_bytes), WINDOW_BYTES):
            window = (padding + text_bytes + b" " * WINDOW_BYTES + padding)[
                start : start + WINDOW_BYTES + 2 * len(padding)
            ]
            pooled = [
                np.max(
                    [
                        filter_bank[range(len(filter_bank)), list(ngram)].sum(axis=0)
                        for ngram in sliding_windows(window, len(filter_bank))
                    ],
                    axis=0,
                )
                for filter_bank in network.filters
            ]
            weighted_scores += network.probabilities(np.hstack(pooled)[None])[0] * min(
                WINDOW_BYTES, len(text_bytes) - start
            )
        assert prediction == {
            "language": network.languages[weighted_scores.argmax()],
            "score": pytest.approx(weighted_scores.max() / len(text_bytes)),
        }


def test_unlabelled_corpus_keeps_texts_with_letters_and_logs_warning(spark, caplog):
    docs_df = table(
        spark,
        [("some words", None), ("12 34", None), (None, None)],
        "text string, lang string",
    )
    assert filter_by_language(docs_df, fit_language_network(docs_df)).collect() == [
        ("some words", None)
    ]
    assert "no language has labelled texts" in caplog.text


def test_filter_preserves_matching_rows_and_conflicting_columns(spark, network):
    multilingual_text = " ".join(
        generate_text(5, 300 if lang != "cc" else 170, syllables)
        for lang, syllables in SYLLABLES.items()
    )
    valid_row = (None, generate_text(7, 40, SYLLABLES["aa"]), "x", -1)
    rows = [valid_row, valid_row, (1, multilingual_text, "x", 1), (2, None, "x", 1)]
    docs_df = table(spark, rows, "id int, text string, language string, score int")
    assert filter_by_language(docs_df, network).collect() == [valid_row, valid_row]
    assert filter_by_language(docs_df, network, languages=["bb"]).isEmpty()


def test_network_fitted_on_empty_table_predicts_undetermined(spark):
    network = fit_language_network(table(spark, [], "text string, lang string"))
    assert documents(spark, ["word"]).select(network.predict(F.col("text"))).first()[
        0
    ] == ("und", 0)
    assert filter_by_language(documents(spark, []), network).isEmpty()


def test_held_out_documents_are_classified_accurately_without_leakage(
    spark, shared_dir, tmp_path
):
    docs = stored(shared_dir, "documents").sort_values("doc_id", ignore_index=True)
    result = to_sorted_pandas(document_languages(spark, shared_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.doc_id
    ]
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.97

    docs.loc[result.held_out, ["lang", "text"]] = "zz"
    docs.iloc[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    modified_result = to_sorted_pandas(
        document_languages(spark, str(tmp_path)), "doc_id"
    )
    np.testing.assert_allclose(
        modified_result.score[~result.held_out],
        result.score[~result.held_out],
        rtol=1e-9,
    )
