"""Tests for language identification against a reference backoff model and held-out documents."""

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, make_documents
from tests.support import make_dataframe, values
from tillwatch.llm import queries
from tillwatch.llm.language_id import train_language_model

TRAINING_SAMPLES = [
    ("en", "The cat and the dog were walking in the garden, talking about nothing."),
    ("de", "Die Katze und der Hund schließen die Tür in der Küche."),
    ("ru", "Кошка и собака гуляли в саду."),
    (None, "le chat et le chien"),
    ("fr", None),
    ("xx", "12345"),
]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def plain_prediction(text):
    counts = defaultdict(Counter)
    scores = dict.fromkeys(["en", "de", "ru"], 0.0)
    for lang, training_text in TRAINING_SAMPLES[:3]:
        for word in re.findall(r"[^\W\d_]+", training_text.lower()):
            for order in range(5):
                counts[lang, order].update(features(word, order))
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for order in (0, 4, 3, 2, 1):
            tables = {lang: counts[lang, order] for lang in scores}
            if known_features := [
                f for f in features(word, order) if any(t[f] for t in tables.values())
            ]:
                for lang, table in tables.items():
                    scores[lang] += mean(
                        math.log(table[f] / table.total() or 1e-7)
                        for f in known_features
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(
        1 / sum(math.exp(score - scores[best_lang]) for score in scores.values())
    )


@pytest.fixture(scope="module")
def predict(spark):
    rows = [{"lang": lang, "text": text} for lang, text in TRAINING_SAMPLES]
    model = train_language_model(make_dataframe(spark, DOCUMENT_SCHEMA, rows))

    def predict_languages(texts):
        predictions = values(
            make_documents(spark, texts).orderBy("doc_id"), model.predict()
        )
        return [tuple(prediction.values()) for prediction in predictions]

    return predict_languages


def test_backs_off_from_words_to_shorter_ngrams(predict):
    texts = [
        "in",
        "THE Tür",
        "singing",
        "fließen",
        "КОШКИ",
        "qeq",
        "xnx in2in",
        "猫",
        "le chat",
    ]
    assert predict(texts) == list(map(plain_prediction, texts))


def test_handles_non_alphabetic_and_very_long_texts(predict):
    long_text = "the cat " * 1000 + "der hund " * 300_000
    assert predict([None, "", "12 … ²", long_text]) == [*[("und", 0)] * 3, ("de", 1)]


def test_model_respects_max_entries(spark, usual_data):
    docs_df = queries.read_table(spark, usual_data, "documents")
    assert 0 < len(train_language_model(docs_df, max_entries=5000).features) <= 5000


def test_held_out_accuracy(spark, usual_data):
    labels_df = queries.read_table(spark, usual_data, "documents")
    eval_df = (
        queries.document_languages(spark, usual_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
