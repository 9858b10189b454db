"""Test that job results are unaffected by a simulated executor loss before every write."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_table, run_sql, new_session_with_config
from tests.test_jobs_match_sql import REFERENCE_SQL
from tillwatch.plans import cards, layers, streams


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all shuffle output and cached blocks before each write; return a log of the losses."""
    java_context = spark.sparkContext._jsc
    loss_events = []
    spark_env = java_context.sc().env()

    def inject_executor_loss(write):
        def wrapper(*args, **kwargs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            loss_events.append(write)
            write(*args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, inject_executor_loss(getattr(DataFrameWriter, name))
        )
    return loss_events


@pytest.mark.parametrize(
    "job",
    [
        layers.build_silver,
        layers.merge_transactions,
        streams.stream_silver,
        streams.stream_spend_spikes,
        cards.linked_card_groups,
        cards.fraud_risk_propagation,
    ],
)
def test_lost_shuffles_and_caches_are_recomputed(spark, usual_data, losses, job):
    config = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    result = job(new_session_with_config(spark, config), usual_data).toArrow()
    assert losses
    assert_same_table(result, run_sql(usual_data, REFERENCE_SQL[job]))
