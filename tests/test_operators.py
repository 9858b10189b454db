"""Test generic operators against brute-force results, and check report ordering and thresholds."""

import random

import numpy as np
import pytest

from tests.support import (
    HISTORY_SCHEMA,
    assert_same_table,
    make_dataframe,
    make_transaction,
    values,
)
from tillwatch.operators import evaluation, profiling, reports
from tillwatch.operators.graph import connected_components, propagate_fraud_risk
from tillwatch.operators.joins import as_of_join, filter_min_support
from tillwatch.operators.quantiles import interpolate_quantile, find_quantile_neighbours
from tillwatch.plans import inputs
from tillwatch.schemas import DOUBLE, INT, LONG, SILVER, STRING, make_schema
from tillwatch.session import create_literal_df


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_as_of_join_matches_brute_force_search(session):
    rng = random.Random(1)

    def sample_key_and_time():
        key = rng.choice(["hot", "also hot", None, f"rare {rng.randrange(8)}"])
        return key, rng.choice([None, *range(-60, 60)])

    rows = [(row_id, *sample_key_and_time()) for row_id in range(300)]
    versions = [(*sample_key_and_time(), rng.randrange(1000)) for _ in range(60)]

    def find_max_value_as_of(key, as_of):
        candidates = (
            v
            for v in versions
            if None not in (key, as_of, v[1]) and v[0] == key and v[1] <= as_of
        )
        return max((value for *_, value in candidates), default=None)

    left_df = create_literal_df(
        session, make_schema(number=INT, key=STRING, at=LONG), rows
    )
    right_df = create_literal_df(
        session, make_schema(key=STRING, at=LONG, value=INT), versions
    )
    joined_df = as_of_join(left_df, right_df, "key", "at", "value", block_size=4)
    assert sorted(values(joined_df)) == [
        (*row, find_max_value_as_of(*row[1:])) for row in rows
    ]


def test_exact_quantiles_match_numpy_across_distributions(session):
    rng = np.random.default_rng(1)
    groups = {
        "plain": [1, 2, 3, 10],
        "single": [-7],
        "constant": [5] * 50,
        "zeros": [-0.0, 0.0, 0.0, 5e-324, -5e-324],
        "crowded": 1 + rng.random(500) * 1e-9,
        "scattered": rng.choice([-1, 1], 500) * 10 ** rng.uniform(-300, 300, 500),
        None: rng.integers(0, 4, 500),
    }
    rows = [(name, float(value)) for name, group in groups.items() for value in group]
    df = create_literal_df(
        session, make_schema(name=STRING, number=DOUBLE), [*rows, ("gap", None)]
    )
    probabilities = {
        "least": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "upper": 0.9,
        "most": 1.0,
    }
    neighbours_df = find_quantile_neighbours(df, "name", "number", probabilities)
    quantile_rows = values(
        neighbours_df,
        "name",
        *(interpolate_quantile(name).alias(name) for name in probabilities),
    )
    assert {name: quantiles for name, *quantiles in quantile_rows} == {
        name: pytest.approx(
            list(np.quantile(group, list(probabilities.values()))), rel=1e-14, abs=0
        )
        for name, group in groups.items()
    }


def test_connected_components_handles_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(400), 400)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges_df = create_literal_df(
        spark, make_schema(parent=INT, node=INT), map(sorted, edges)
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert dict(values(connected_components(edges_df), "node", "parent")) == expected


def test_single_risk_propagation_iteration_matches_manual_calculation(spark):
    transactions = [
        *[make_transaction(cc_num="robbed", merchant="shared", is_fraud=1)] * 2,
        make_transaction(cc_num="clean", merchant="shared"),
        make_transaction(cc_num="clean", merchant="aside"),
    ]
    risk_df = propagate_fraud_risk(
        make_dataframe(spark, HISTORY_SCHEMA, transactions), iterations=1
    )
    assert sorted(values(risk_df, "node_type", "neighbours", "risk")) == [
        ("card", 1, pytest.approx(0.15 + 0.85 * 0.5)),
        ("card", 2, pytest.approx(0.85 * 0.25)),
        ("merchant", 1, 0),
        ("merchant", 2, 0.5),
    ]


@pytest.mark.parametrize(
    ("report", "column", "enough"),
    [
        (reports.fraud_rate_by_state, "state", 100),
        (reports.fraud_rate_by_merchant, "merchant", 30),
        (filter_min_support, "merchant", 100),
    ],
)
def test_excludes_groups_below_min_support(spark, report, column, enough):
    group_keys = ["kept"] * enough + ["dropped"] * (enough - 1)
    df = make_dataframe(
        spark, HISTORY_SCHEMA, [make_transaction(**{column: key}) for key in group_keys]
    )
    assert set(values(report(df), column)) == {"kept"}


def test_fraud_rates_sort_descending_then_by_name_with_nulls_last(spark):
    labels = [("unlabelled", None), (None, 0), ("b", 0), ("a", 0), ("worst", 1)]
    df = make_dataframe(
        spark,
        HISTORY_SCHEMA,
        [make_transaction(category=name, is_fraud=label) for name, label in labels],
    )
    ranking = values(reports.fraud_rate_by_category(df), "category")
    assert ranking == ["worst", "a", "b", None, "unlabelled"]


def test_risk_buckets_split_every_25_points_and_sort_by_name(spark):
    scores = [-1, 24, 25, 49, 50, 74, 75, 150, None]
    df = make_dataframe(spark, SILVER, [{"risk_score": score} for score in scores])
    buckets = values(
        reports.fraud_rate_by_risk_bucket(df), "risk_bucket", "total_transactions"
    )
    assert buckets == [(name, 2) for name in sorted(reports.RISK_BUCKETS)]


def test_reports_are_sorted(spark, awkward_data):
    silver_df = inputs.load_silver(spark, awkward_data)
    assert values(reports.fraud_rate_by_hour(silver_df), "hour_of_day") == [
        *range(24),
        None,
    ]
    duplicate_counts = values(profiling.duplicate_keys(silver_df), "duplicate_count")
    assert duplicate_counts == sorted(duplicate_counts, reverse=True)
    compliance_rows = values(
        reports.merchant_compliance(silver_df), "compliance_status", "category"
    )
    assert compliance_rows == sorted(
        compliance_rows, key=lambda row: [(value is None, value) for value in row]
    )


def test_partial_profiles_match_full_profile(spark, awkward_data):
    bronze_df = inputs.load_bronze(spark, awkward_data)
    full_profile = profiling.profile_columns(bronze_df).toArrow()
    for profile_fn in (
        profiling.table_info,
        profiling.null_counts,
        profiling.distinct_counts,
    ):
        assert_same_table(
            profile_fn(bronze_df), full_profile.select(profile_fn(bronze_df).columns)
        )


def test_unlabelled_rows_count_in_flag_rate_but_not_confusion_matrix(spark):
    flags_and_labels = [
        (True, 1),
        (True, 0),
        (True, 0),
        (False, 1),
        (True, None),
        (False, 2),
    ]
    scored_df = make_dataframe(
        spark,
        SILVER,
        [{"fraud_flag": flag, "is_fraud": label} for flag, label in flags_and_labels],
    )
    assert values(evaluation.flag_rate(scored_df)) == [66.67]
    assert values(evaluation.confusion_matrix(scored_df)) == [(1, 2, 1, 0)]
    assert values(evaluation.precision_recall(scored_df)) == [(33.33, 50.0)]
