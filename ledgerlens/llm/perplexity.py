"""Text quality as the perplexity of a character model of trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, "An
Empirical Study of Smoothing Techniques for Language Modeling", 1999) of each
character after the three before it, for all characters of Unicode.  Its count
tables grow with the trusted text and stay sharded by n-gram.  Documents are
dealt into blocks; the distinct n-grams of each block are joined to the tables,
and what is found there meets the block's documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.session import reliable_checkpoint

# Characters of an n-gram: UTF-16 units, four of which make one 64-bit number.
ORDER = 4
UNITS = 1 << 16
# Bytes of text whose n-grams are looked up together.
BLOCK_BYTES = 8_000_000
# N-grams sorted at a time.
_SORTED = 1_000_000


def ngrams(text: str | None) -> np.ndarray:
    """Each character of a text with the three before it, as one number; words
    have single spaces between and around them."""
    spaced = " " * (ORDER - 1) + " ".join((text or "").split()) + " "
    s = np.frombuffer(spaced.encode("utf-16-le", "surrogatepass"), "<u2").astype(np.int64)
    return s[:-3] << 48 | s[1:-2] << 32 | s[2:-1] << 16 | s[3:]


def _counted(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams of texts and how often each occurs, a part at a time."""
    held, size = [], 0
    for text in texts:
        held.append(ngrams(text.as_py()))
        size += len(held[-1])
        if size > _SORTED:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _counted(t for batch in batches for t in batch.column(0)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["gram", "n"])


def _suffix(gram: Column, order: int) -> Column:
    """The last ``order`` characters of an n-gram."""
    return gram if order == ORDER else gram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def _interpolated(counts: DataFrame, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Probabilities (``gram``, ``p``) of seen n-grams and the weight
    (``context``, ``rest``) each context leaves to shorter n-grams.

    ``counts`` has ``gram``, ``context`` and ``n``; ``lower`` has ``gram`` and
    ``p`` of the order below for ``suffix``, the n-gram without its first
    character, or is None where that is uniform.
    """
    seen = {r.k: r.c for r in counts.groupBy(F.least("n", F.lit(5)).alias("k")).agg(F.count(F.lit(1)).alias("c")).collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
    if min(n1, n2, n3, n4):
        y = n1 / (n1 + 2 * n2)
        cut = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    else:
        cut = [0.5, 1.0, 1.5]
    cut = [min(max(c, 0.1), i + 0.9) for i, c in enumerate(cut)]
    discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("rest"))
    joined = counts.join(contexts, "context")
    if lower is None:
        joined = joined.withColumn("p", F.lit(1 / UNITS))
    else:
        joined = joined.join(lower.select(F.col("gram").alias("suffix"), "p"), "suffix")
    p = (F.col("n") - discount) / F.col("total") + F.col("rest") * F.col("p")
    return joined.select("gram", p.alias("p")), contexts.select("context", "rest")


class CharacterModel:
    """Probabilities of seen n-grams of every order, and what their contexts
    leave to shorter ones."""

    def __init__(self, orders: list[tuple[DataFrame, DataFrame]]):
        self.orders = orders

    @classmethod
    def train(cls, trusted: DataFrame) -> "CharacterModel":
        """From the column ``text`` of all trusted documents."""
        counts = trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        levels = []
        for order in range(ORDER, 0, -1):
            counts = reliable_checkpoint(counts)
            levels.append(counts.withColumn("context", F.shiftrightunsigned("gram", 16))
                          .withColumn("suffix", _suffix(F.col("gram"), order - 1)))
            # Shorter n-grams count the different characters seen before them.
            counts = levels[-1].groupBy(F.col("suffix").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        orders, lower = [], None
        for level in reversed(levels):
            lower, rest = (reliable_checkpoint(t) for t in _interpolated(level, lower))
            orders.append((lower, rest))
        return cls(orders)

    def surprises(self, grams: DataFrame) -> DataFrame:
        """``grams`` (column ``gram``) with ``surprise``, the negative log
        probability of the last character after the others."""
        columns, p = grams.columns, F.lit(1 / UNITS)
        for order, (seen, rest) in enumerate(self.orders, 1):
            gram = _suffix(F.col("gram"), order)
            grams = (grams.withColumn("_gram", gram).withColumn("_context", F.shiftrightunsigned(gram, 16))
                     .join(broadcast_if_bounded(seen.toDF("_gram", "_seen")), "_gram", "left")
                     .join(broadcast_if_bounded(rest.toDF("_context", "_rest")), "_context", "left")
                     .withColumn("_p", F.coalesce("_seen", F.coalesce("_rest", F.lit(1.0)) * p))
                     .select(*columns, "_p"))
            p = F.col("_p")
        return grams.select(*columns, (-F.log(p)).cast("float").alias("surprise"))

    def score(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` (with ``doc_id`` and ``text``) as one column
        ``doc``, with ``surprise``, the total of each text, and ``chars``, its
        number of characters."""
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
        dealt = docs.select(F.struct("*").alias("doc"), block.alias("block"))

        def distinct(table: pa.Table) -> pa.Table:
            found = np.unique(np.concatenate([gram for gram, _ in _counted(pc.struct_field(table["doc"], "text"))]))
            return pa.table({"block": pa.array(np.full(len(found), table["block"][0].as_py())), "gram": found})

        def add(table: pa.Table, known: pa.Table) -> pa.Table:
            order = np.argsort(known["gram"].to_numpy())
            grams, surprise = known["gram"].to_numpy()[order], known["surprise"].to_numpy()[order]
            totals, chars = [], []
            for text in pc.struct_field(table["doc"], "text"):
                found = ngrams(text.as_py())
                totals.append(float(surprise[np.searchsorted(grams, found)].sum(dtype=np.float64)))
                chars.append(len(found))
            return pa.table({"doc": table["doc"], "surprise": pa.array(totals, pa.float64()), "chars": pa.array(chars, pa.int64())})

        # Both uses of the blocks read one shuffle.
        blocks = dealt.groupBy("block")
        known = self.surprises(blocks.applyInArrow(distinct, "block long, gram long"))
        schema = T.StructType([dealt.schema["doc"], T.StructField("surprise", T.DoubleType()), T.StructField("chars", T.LongType())])
        return blocks.cogroup(known.groupBy("block")).applyInArrow(add, schema)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, prior_chars: int = 100) -> DataFrame:
    """The rows of ``docs`` as one column ``doc``, with ``perplexity``,
    ``adjusted`` and ``threshold`` (per character) and ``accepted``.

    The model is trained on the documents in ``trusted_ids`` (``doc_id``).  A
    document is rejected when its adjusted perplexity exceeds the ``quantile``
    of the trusted documents of its language, of which one half is judged by a
    model of the other.  Adjusted means that
    ``prior_chars`` characters of the language's usual surprise are added, as a
    short text says little about itself.  Languages without trusted text
    (null included) are held to all trusted text; without any trusted text
    everything is accepted.  Null and empty texts are accepted.  Repeated rows
    are kept, ``docs`` may have any other columns, and an empty table gives no
    rows.
    """
    ids = broadcast_if_bounded(trusted_ids.select("doc_id").distinct())
    trusted = docs.select("doc_id", "lang", "text").join(ids, "doc_id", "left_semi")
    model = CharacterModel.train(trusted)

    def adjusted(usual):
        return F.exp((F.col("surprise") + usual * prior_chars) / (F.col("chars") + prior_chars))

    # A model knows its own text too well to set limits by it.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = CharacterModel.train(trusted.where(half)).score(trusted.where(~half))
    scored = reliable_checkpoint(scored.select("doc.lang", "surprise", "chars"))
    usual = F.sum("surprise") / F.sum("chars")
    everywhere = scored.agg(usual.alias("u")).first().u or 0.0
    by_lang = scored.where("lang is not null").groupBy("lang").agg(usual.alias("usual"))
    limits = (scored.join(broadcast_if_bounded(by_lang), "lang").groupBy("lang", "usual")
              .agg(F.percentile_approx(adjusted(F.col("usual")), quantile, 10_000).alias("threshold")))
    overall = scored.agg(F.percentile_approx(adjusted(F.lit(everywhere)), quantile, 10_000).alias("t")).first().t
    usual = F.coalesce("usual", F.lit(everywhere))
    threshold = F.coalesce("threshold", F.lit(overall), F.lit(float("inf")))
    blank = F.trim(F.coalesce("doc.text", F.lit(""))) == ""
    return (model.score(docs).withColumn("lang", F.col("doc.lang")).join(broadcast_if_bounded(limits), "lang", "left")
            .select("doc", F.exp(F.col("surprise") / F.col("chars")).alias("perplexity"), adjusted(usual).alias("adjusted"),
                    threshold.alias("threshold"), ((adjusted(usual) <= threshold) | blank).alias("accepted")))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """``doc_id`` of documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")
