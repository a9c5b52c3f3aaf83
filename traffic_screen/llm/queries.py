"""The operators of this package over a folder of tables, with production settings: each ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_screen.llm import (
    collocations,
    decontamination,
    embeddings,
    language,
    mixing,
    near_duplicates,
    repeats,
    secrets,
    toxicity,
    variants,
    warc,
)
from traffic_screen.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group; one document of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from the languages of its words."""
    return language.languages(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the forest's verdict."""
    documents = read_table(spark, folder, "documents")
    return secrets.SecretScan(documents).findings(documents)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and near-duplicate group."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to web archives and read back."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages that occur earlier are removed."""
    return repeats.without_repeats(read_table(spark, folder, "documents")).drop("kept")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' words, slips of the pen included, with the usual form of each."""
    return variants.spelling_variants(variants.words_with_slips(read_table(spark, folder, "documents")))
