"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents its predecessor
kept and returns the documents it keeps, the last one the packed pieces; every
result is written before the next step reads it, so a lost executor costs at
most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import jobs, mixing, packing, perplexity, pii, simhash
from ledgerlens.llm.tokens import Vocabulary, vocabulary_path
from ledgerlens.session import work_dir

# Words whose ids a Python worker keeps; other stages need memory in the same worker.
REMEMBERED_WORDS = 300_000


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    judged = perplexity.judge_quality(docs, perplexity.trusted_documents(labels))
    return judged.where("accepted").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, radius=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources and languages weigh less."""
    return mixing.mix_documents(docs, jobs.MIXTURE, jobs.MIXTURE_SIZE).where("sampled").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1,024 tokens, with their ids."""
    return packing.pack_documents(docs, Vocabulary(spark, vocabulary_path("byte_bpe_50k.json"), REMEMBERED_WORDS))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, "pipeline/" + name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
