"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's
input, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillstar.llm.columns import configure_arrow_batches
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.language import filter_by_language_score, train_language_model
from tillstar.llm.packing import pack_documents
from tillstar.llm.substrings import deduplicate_passages
from tillstar.llm.tables import documents
from tillstar.runtime.scratch import create_scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or a low language score."""
    configure_arrow_batches(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    configure_arrow_batches(spark)
    return JaccardJoin(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and drop documents left empty."""
    configure_arrow_batches(spark)
    return deduplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2048-token sequences."""
    configure_arrow_batches(spark)
    return pack_documents(docs).withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
