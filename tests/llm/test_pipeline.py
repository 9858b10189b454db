"""Tests for cleanup of the pipeline's intermediate tables."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import column
from tests.support import values
from tillwatch.llm import queries
from tillwatch.llm.tables import materialize, workspace


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with workspace(spark) as materialize_temp:
        paths = [
            uri.removeprefix("file://")
            for uri in materialize_temp(external_df).inputFiles()
        ]
        assert all(Path(path).exists() for path in paths)
    assert not any(Path(path).exists() for path in paths)
    assert external_df.agg(F.sum("id")).first()[0] == 3
