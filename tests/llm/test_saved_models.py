"""Test that models are unchanged by a save/load round trip."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import make_documents, prose
from tests.support import values
from tillwatch.llm.language_id import (
    LanguageModel,
    load_language_model,
    save_language_model,
)
from tillwatch.llm.quality import (
    FeatureHasher,
    QualityModel,
    load_quality_model,
    save_quality_model,
)


def test_quality_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    weights = np.random.default_rng(0).normal(size=2**10)
    path = str(tmp_path / "model")
    model = QualityModel(FeatureHasher(bits=10, longest_gram=3), weights)
    save_quality_model(spark, model, path)
    docs_df = make_documents(spark, [prose(1), prose(2), None], partitions=1)
    assert values(docs_df, load_quality_model(spark, path).score()) == values(
        docs_df, model.score()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_quality_model(spark, model, path)


@pytest.mark.parametrize("languages", [["en", "de"], []])
def test_language_model_round_trip_preserves_entries_and_order(
    spark, tmp_path, languages
):
    indices = np.arange(3 * len(languages))
    path = str(tmp_path / "model")
    model = LanguageModel(languages, 3, indices - 2**62, indices // 3, indices / 7)
    save_language_model(spark, model, path)
    np.testing.assert_equal(vars(load_language_model(spark, path)), vars(model))
