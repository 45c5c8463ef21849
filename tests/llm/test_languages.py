import math
import zlib
from collections import Counter

import numpy as np
import pytest

from reelwright.llm.languages import (
    NgramConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from reelwright.llm.queries import language_predictions
from tests.comparison import source_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

LABELLED_DOCS = [
    {"lang": "en", "text": "The weather is nothing without the thought of them."},
    {"lang": "en", "text": "With this, that and the other thing."},
    {"lang": "de", "text": "Schön, daß sich die Mädchen nicht über euch ärgern."},
    {"lang": "ru", "text": "Съешь же ещё этих мягких французских булок."},
]
UNUSABLE_DOCS = [
    {"lang": None, "text": "Unlabelled words."},
    {"lang": "xx", "text": None},
    {"lang": "yy", "text": "12 !"},
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_DOCS + UNUSABLE_DOCS))


def test_held_out_documents_are_classified_accurately(spark, source_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in source_rows(source_dir, "documents")
        if row["lang"] and row["text"]
    }
    predictions = collect_sorted_by_id(language_predictions(spark, source_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows]) > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        {
            "text": "same words",
            "lang": "held" if zlib.crc32(b"%d" % n) % 4 == 2 else None,
        }
        for n in range(20)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        values(language_predictions(spark, str(tmp_path)), "lang_pred", "score")
    ) == {("und", 0)}


def test_scores_match_reference_naive_bayes(spark, model):
    counts_by_lang = {row["lang"]: Counter() for row in LABELLED_DOCS}
    for row in LABELLED_DOCS:
        counts_by_lang[row["lang"]].update(NgramConfig().buckets(row["text"]).tolist())
    seen_buckets = set().union(*counts_by_lang.values())
    texts = ["e", "ie", "s n", "ЕЩЁ", "the ich"]
    for row, text in zip(
        collect_sorted_by_id(identify_languages(documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        ngrams = [
            bucket
            for bucket in NgramConfig().buckets(text).tolist()
            if bucket in seen_buckets
        ]
        posteriors = {
            lang: sum(doc["lang"] == lang for doc in LABELLED_DOCS)
            * math.prod(
                (counts[bucket] + 0.1) / (counts.total() + 0.1 * len(seen_buckets))
                for bucket in ngrams
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row["lang_pred"] == max(posteriors, key=posteriors.get)
        tempered = [math.cbrt(posterior) for posterior in posteriors.values()]
        assert row["score"] == pytest.approx(max(tempered) / sum(tempered), rel=1e-5)


def test_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_doc = {
        "doc_id": None,
        "lang": "en",
        "text": "the thing " * 20_000 + "schön nicht " * 60_000,
    }
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(spark, [*EDGE_CASE_TEXTS, "12 ½ 😀 _", mixed_doc, mixed_doc]),
            model,
        )
    )
    assert model.languages == ["de", "en", "ru"]
    assert [
        n
        for n, row in enumerate(predictions)
        if (row["lang_pred"], row["score"]) == ("und", 0)
    ] == [0, 1, 2, 4, 8]
    assert [row["lang_pred"] for row in predictions[-2:]] == ["de", "de"]
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_long_mixed_language_text_has_low_confidence(spark):
    model = train_language_model(
        documents(spark, [{"lang": "a", "text": "abc"}, {"lang": "x", "text": "xyz"}])
    )
    monolingual, mixed = collect_sorted_by_id(
        identify_languages(
            documents(spark, ["abc " * 1000, "abc " * 510 + "xyz " * 490]), model
        )
    )
    assert monolingual["lang_pred"] == mixed["lang_pred"] == "a"
    assert monolingual["score"] > 0.99 and mixed["score"] < 0.65


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [{"lang": lang, "text": "same"} for lang in "ba"])
    assert (
        values(
            identify_languages(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_filter_keeps_confident_predictions_in_requested_languages(spark, model):
    docs_df = documents(
        spark, ["the other thought", "nicht schön", "日本語", "123", None]
    )
    assert filter_by_language(docs_df, model).columns == docs_df.columns
    assert values(filter_by_language(docs_df, model), "doc_id") == [0, 1]
    assert values(filter_by_language(docs_df, model, ["de"]), "doc_id") == [1]
    untrained_model = train_language_model(documents(spark, []))
    assert values(filter_by_language(docs_df, untrained_model), "doc_id") == [0, 1, 2]
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
