"""Tests for token budget allocation against hand-computed quotas, and for document sampling."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import make_dataframe, values
from tillwatch.llm import queries
from tillwatch.llm.mixing import MixtureConfig, mix_sources, plan_quotas
from tillwatch.schemas import LONG, STRING, make_schema
from tillwatch.session import create_literal_df

TOKEN_SUPPLY = [
    (["books", "en", "novels"], 50),
    (["books", "en", "essays"], 400),
    (["books", "fr", "romans"], 300),
    (["web", "en", "crawl"], 10_000),
]


@pytest.mark.parametrize(
    ("changes", "quotas"),
    [
        ({"budget_tokens": 400}, [50, 50, 100, 200]),
        ({"budget_tokens": 1000}, [50, 200, 250, 500]),
        ({"budget_tokens": 1400}, [50, 350, 300, 700]),
        ({"budget_tokens": 2000}, [50, 400, 300, 1250]),
        ({"budget_tokens": 2000, "max_epochs": 2}, [100, 400, 500, 1000]),
        ({"budget_share": 3}, [50, 400, 300, 10_000]),
        ({"budget_tokens": 400, "domain_weights": {"books": 3}}, [50, 100, 150, 100]),
        ({"budget_tokens": 400, "source_weights": {"romans": 0}}, [50, 150, None, 200]),
    ],
    ids=[
        "enough",
        "sibling",
        "language",
        "domain",
        "epochs",
        "exhausted",
        "weights",
        "excluded",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, changes, quotas
):
    supply_df = create_literal_df(
        spark, make_schema(leaf=ArrayType(STRING), supply=LONG), TOKEN_SUPPLY
    )
    quotas_df = plan_quotas(supply_df, replace(MixtureConfig(max_epochs=1), **changes))
    quota_by_source = dict(values(quotas_df, F.col("leaf")[2], "quota"))
    assert [quota_by_source.get(leaf[2]) for leaf, _ in TOKEN_SUPPLY] == quotas


def test_source_sample_is_prefix_of_seeded_epoch_order(strained_spark):
    rows = [
        {
            "doc_id": n,
            "text": "word " * (1 + n % 7),
            "source": "hot" if n >= 20 else None,
        }
        for n in range(700)
    ]
    docs_df = make_dataframe(strained_spark, DOCUMENT_SCHEMA, rows).repartition(3)

    def sample_doc_ids(budget, seed=0):
        mixture_df = mix_sources(
            docs_df, MixtureConfig(budget_tokens=budget, seed=seed)
        )
        ids_by_source = defaultdict(list)
        for source, doc_id in values(
            mixture_df.orderBy("epoch", "draw"), "source", "doc_id"
        ):
            ids_by_source[source].append(doc_id)
        return ids_by_source

    full_sample = sample_doc_ids(10**6)
    small_sample = sample_doc_ids(400)
    assert set(Counter(full_sample["hot"]).values()) == {4}
    assert full_sample[None][:20] != full_sample[None][20:40]
    for source, doc_ids in small_sample.items():
        token_counts = [1 + doc_id % 7 for doc_id in doc_ids]
        assert sum(token_counts[:-1]) < 200 <= sum(token_counts)
        assert doc_ids == full_sample[source][: len(doc_ids)]
    assert set(sample_doc_ids(400, seed=1)["hot"]) != set(small_sample["hot"])


def test_source_mixture_matches_domain_weights(spark, large_data):
    mixture_df = queries.source_mixture(spark, large_data)
    token_counts = dict(values(mixture_df.groupBy("domain").sum("n_tokens")))
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    targets = {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.2}
    assert shares == pytest.approx(targets, abs=0.01)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})
