"""Tests that every operator handles empty input and collisions with its internal column names."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, prose
from tests.support import side_by_side
from tillwatch.llm import queries
from tillwatch.llm.embedding_dedup import near_duplicate_vectors
from tillwatch.llm.hamming_search import find_nearest_codes
from tillwatch.llm.jaccard_join import near_duplicate_groups
from tillwatch.llm.language_id import train_language_model
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import MixtureConfig, mix_sources
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality import train_quality_model
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.sharding import assign_shards

CONFLICTING_COLUMNS = """row digest text_id copies count first_id Removed kept n_shingles component_id n_links
    group vector node leaf key tokens epoch DRAW shard slot number position before range scan
    n_words matches score rank distance start length offset ids encoded a.b `odd`""".split()

OPERATORS = {
    "search": lambda df: find_nearest_codes(df, df),
    "mixing": lambda df: mix_sources(df, MixtureConfig()),
    "sharding": lambda df: assign_shards(df, 2),
    "licenses": scan_licenses,
    "repeats": remove_repeats,
    "embeddings": near_duplicate_vectors,
    "quality": lambda df: df.withColumn("score", train_quality_model(df, df).score()),
    "jaccard": near_duplicate_groups,
    "packing": lambda df: pack_documents(df, queries.default_tokenizer_file()),
    "language": lambda df: df.withColumn("guess", train_language_model(df).predict()),
}


def make_edge_case_rows(spark):
    """Build input for any operator: two identical rows, an all-null row and an empty document."""
    df = make_documents(spark, [prose(1), prose(1), None, ""], [1, 1, None, 2])
    has_doc_id = F.col("doc_id").isNotNull()
    defaults = {
        "lang": "en",
        "quality": 1,
        "label": 1,
        "embedding": [1.0, 2.0],
        "code": b"ab",
    }
    return df.withColumns(
        {name: F.when(has_doc_id, F.lit(value)) for name, value in defaults.items()}
        | {"vec_id": F.col("doc_id")}
    )


def add_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def results(request, spark):
    def run_operator(name):
        df = make_edge_case_rows(spark)
        input_dfs = df, add_conflicting_columns(df), df.where(F.rand() < 0)
        return [OPERATORS[name](input_df).toArrow() for input_df in input_dfs]

    with side_by_side(request, run_operator, lambda name: [name]) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_name_collisions_and_empty_input(request, results, name):
    baseline, with_conflicts, empty = results[request.node].result()
    assert baseline.num_rows
    projected = with_conflicts.select(baseline.column_names)
    assert sorted(map(str, projected.to_pylist())) == sorted(
        map(str, baseline.to_pylist())
    )
    if "n_chars" in baseline.column_names:
        passthrough_cols = [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline.column_names
        ]
        assert {
            value
            for column in passthrough_cols
            for value in with_conflicts[column].to_pylist()
        } == {"mine"}
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)


@pytest.mark.parametrize("name", ["mixing", "sharding"])
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys, name):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    OPERATORS[name](make_edge_case_rows(spark)).explain()
    plans = capsys.readouterr().out
    assert "Window" in plans
    forbidden_nodes = ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    assert not [node for node in forbidden_nodes if node in plans]
