"""Jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator with production settings to its whole table and
turns what the operator returns into checkable columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    contamination,
    infill,
    mixing,
    packing,
    perplexity,
    pii,
    simhash,
    token_counts,
    topk,
    vector_graph,
    wavelet,
)
from ledgerlens.llm.tokens import Vocabulary, vocabulary_path
from ledgerlens.session import work_dir

# How far the corpus mixture keeps present shares (1) or evens them out (0).
MIXTURE = {"source": 0.8, "lang": 0.9, "topic": 1.0}
# Share of all tokens that the mixture keeps.
MIXTURE_SIZE = 0.85


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of every document, from a cache that starts empty."""
    vocabulary = Vocabulary(spark, vocabulary_path("byte_bpe_50k.json"))
    return token_counts.count_document_tokens(_table(spark, tables_dir, "documents"), vocabulary,
                                              work_dir(spark, "token_counts"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in sequences of at most 1,024 tokens, one row per piece."""
    vocabulary = Vocabulary(spark, vocabulary_path("byte_bpe_50k.json"))
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary, keep_ids=False).drop("ids")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word SimHash within 3 bits."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), words=3, radius=3)


def token_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from the token index."""
    path = work_dir(spark, "token_index")
    vocabulary = Vocabulary(spark, vocabulary_path("word_bpe_49k.json"))
    wavelet.write_token_index(_table(spark, tables_dir, "documents"), vocabulary, path, end_id=2)
    return wavelet.read_documents(spark, path)


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    vectors = topk.scaled_to_integers(_table(spark, tables_dir, "embeddings"), "embedding")
    return topk.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def quality_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, the limit of
    its language and whether it passes."""
    trusted = perplexity.trusted_documents(_table(spark, tables_dir, "labels"))
    judged = perplexity.judge_quality(_table(spark, tables_dir, "documents"), trusted)
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "adjusted", "threshold", "accepted")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, spans and a digest of the
    e-mail, IP, card and phone spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    kinds = spans["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(pii.listed(base), 256).alias("base_sha256"),
                        pii.listed(spans).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document in a mixture that evens out sources and
    languages, and whether it was drawn."""
    mixed = mixing.mix_documents(_table(spark, tables_dir, "documents"), MIXTURE, MIXTURE_SIZE)
    return mixed.select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "probability", "sampled")


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors at a cosine of 0.9."""
    return vector_graph.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that ten-word windows of the benchmark cover."""
    path = work_dir(spark, "word_index")
    contamination.write_index(_table(spark, tables_dir, "documents"), path)
    found = contamination.search_index(spark, path, _table(spark, tables_dir, "benchmark"), width=10)
    return contamination.hit_digests(found)


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, by length and digest,
    and the digest of the text rebuilt from it."""
    path = work_dir(spark, "text_frames")
    infill.write_frames(_table(spark, tables_dir, "documents"), path)
    made = infill.fill_in_middle(infill.read_frames(spark, path), seed=7, percent=100, suffix_first=50)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
