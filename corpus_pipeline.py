"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four are filters: they return
the retained rows unchanged and preserve the input schema. Every stage returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillwatch.llm import plans
from tillwatch.llm.exact_dedup import drop_exact_duplicates
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality_rules import drop_low_quality_documents
from tillwatch.llm.toxicity import drop_toxic_documents
from tillwatch.workspace import new_workspace_path, scratch_space, stash


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return drop_low_quality_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    return drop_toxic_documents(docs, plans.train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Treat null as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Keep all texts with no words."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning pieces with their token ids and sequence positions."""
    return pack_documents(docs, plans.load_document_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = plans.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_workspace_path(spark, name)
        with scratch_space():
            docs = stash(stage(spark, docs, sf_dir), output_path)
    return docs
