"""From raw documents to token files: the stages of the corpus pipeline, in order.

Each stage takes the session, the documents that its predecessor kept and the
folder with the other tables.  ``run`` writes every stage's rows before the next
one starts, so a failure costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from wardwise.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from wardwise.llm.arrow_map import saved


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.passing(docs)


def duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and list the documents in them."""
    return token_files.token_output(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", duplicates),
    ("benchmark decontamination", leaks),
    ("source mixture", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
