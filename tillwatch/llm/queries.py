"""Predefined corpus jobs. Each applies one operator to a full table in the input folder.

The folder contains `documents.parquet`, `embeddings.parquet` and `labels.parquet`. The jobs return
compact summaries of the operator output; call the operators directly for texts, spans and ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.embedding_dedup import near_duplicate_vectors
from tillwatch.llm.hamming_search import find_nearest_codes, binary_quantize
from tillwatch.llm.jaccard_join import near_duplicate_groups
from tillwatch.llm.language_id import train_language_model
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import MixtureConfig, count_words, mix_sources
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality import QualityModel, train_quality_model
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.tables import text_bytes

MIN_QUALITY = 0.3

# Example mixture config. Curated domains and low-resource languages are upweighted.
_CURATED_SOURCES = {"books": range(1, 5), "science": range(5, 8), "news": range(8, 14)}
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _CURATED_SOURCES.items()
        for source_id in source_ids
    },
    other_domain="web",
    domain_weights={"web": 4, "news": 2, "books": 2, "science": 2},
    language_weights={"en": 2},
    max_epochs=3,
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest embeddings for every 50th `vec_id`, by Hamming distance of sign bits."""
    embeddings = read_table(spark, folder, "embeddings")
    codes = embeddings.select(
        "vec_id", binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("vec_id") % 50 == 0), codes, k)


def source_mixture(
    spark: SparkSession, folder: str, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Return the documents sampled in each epoch, with domain, language, source and word count."""
    return mix_sources(read_table(spark, folder, "documents"), config).select(
        "doc_id",
        config.leaf()[0].alias("domain"),
        "lang",
        "source",
        "epoch",
        "draw",
        count_words().alias("n_tokens"),
    )


def document_shards(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts across shards.

    Identical texts hash to the same ring position.
    """
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("content"),
    )
    return assign_shards(manifest, num_shards, key="content").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exact base license matches, all labels and maximum containment per document."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["base"] & (F.size(match["places"]) > 0)
    )
    positions = F.flatten(base_matches["places"])
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remainder."""
    num_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component.

    Near duplicates share a label and have a cosine similarity of at least 0.93.
    """
    groups = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_QUALITY`."""
    score = quality_model(spark, folder).score().alias("score")
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", _in_fold(0, of=5).alias("held_out"), score)
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(documents).select(
        "doc_id", "n_shingles", "component_id"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    documents = read_table(spark, folder, "documents")
    return piece_digests(
        pack_documents(documents, tokenizer_file or default_tokenizer_file())
    )


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = train_language_model(documents.filter(~is_held_out)).predict()
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    ).select("doc_id", "held_out", "prediction.*")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids yield null, so training excludes them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
