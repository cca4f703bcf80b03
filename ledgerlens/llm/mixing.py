"""Mixing sources to target weights, with DataFrame functions only.

Iterative proportional fitting scales the token weight of every (source,
language, topic) cell until the totals by source, by language and by topic all
meet their targets; documents are then sampled with the probabilities this
gives their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_counts import estimated_tokens
from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.session import reliable_checkpoint

# Words that place a text in a topic; the first topic with a word in it counts.
TOPIC_WORDS = {
    "legal": ("license", "licence", "copyright", "warranty", "terms of use"),
    "technical": ("http://", "https://", "password", "token", "error", "function"),
}


def topic_of(text: Column) -> Column:
    """The topic of a text by the words it holds, ``general`` if none."""
    small = F.lower(text)
    topic = F.lit("general")
    for name, words in reversed(TOPIC_WORDS.items()):
        found = F.lit(False)
        for word in words:
            found = found | F.contains(small, F.lit(word))
        topic = F.when(found, name).otherwise(topic)
    return topic


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares (``column``, ``share``) proportional to the present share
    to the power ``exponent``: 1 keeps the mixture, 0 makes all values equal."""
    sums = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("n"))
    powered = F.pow("n", F.lit(exponent))
    total = sums.agg(F.sum(powered)).first()[0]
    return sums.select(column, (powered / F.lit(total)).alias("share"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4,
                most_sweeps: int = 60, sweeps_a_job: int = 3) -> DataFrame:
    """``cells`` (key columns, ``tokens``) with ``weight``, the tokens each cell
    should have so that the shares by every key column meet ``targets`` (key
    column, ``share``).

    Values without a target get none of the weight, targets without tokens are
    left out and the others scaled up.  Stops when all shares are within
    ``tolerance`` of their targets, or after ``most_sweeps`` where the targets
    contradict each other.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, shares in targets.items():
        present = shares.join(cells.select(column).distinct(), column, "left_semi")
        scale = present.agg(F.sum("share")).first()[0]
        present = present.select(column, (F.col("share") / F.lit(scale)).alias(f"_{column}"))
        fitted = fitted.join(present, column, "left").fillna(0.0, [f"_{column}"])
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return fitted.select(*cells.columns, "weight")
    fitted = reliable_checkpoint(fitted)
    for _ in range(0, most_sweeps, sweeps_a_job):
        for column in list(targets) * sweeps_a_job:
            now = F.sum("weight").over(Window.partitionBy(column))
            scaled = F.col("weight") * F.col(f"_{column}") * total / now
            fitted = fitted.withColumn("weight", F.when(now > 0, scaled).otherwise(0.0))
        fitted = reliable_checkpoint(fitted)
        off = [fitted.groupBy(column, f"_{column}").agg(F.sum("weight").alias("w"))
               .agg(F.max(F.abs(F.col("w") / total - F.col(f"_{column}"))).alias("off")) for column in targets]
        worst = off[0]
        for more in off[1:]:
            worst = worst.unionByName(more)
        if worst.agg(F.max("off")).first()[0] <= tolerance:
            break
    return fitted.select(*cells.columns, "weight")


def chances(fitted: DataFrame, size: float) -> DataFrame:
    """``fitted`` (cells with ``tokens`` and ``weight``) with ``probability``,
    proportional to weight over tokens and at most 1, so that the share ``size``
    of all tokens is expected to stay.

    A cell that should have more than it holds keeps all of it, and the others
    make up for what it lacks; so a rare cell cannot lower their chances.
    """
    ratio = F.col("weight") / F.col("tokens")
    wanted = (fitted.agg(F.sum("tokens")).first()[0] or 0) * size
    scale = 0.0
    while True:
        # The tokens kept are a concave function of the scale: Newton's method rises to it.
        whole = ratio * scale >= 1
        full, rest = fitted.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
                                F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))).first()
        better = (wanted - full) / rest if rest else scale
        if better <= scale * (1 + 1e-9):
            return fitted.withColumn("probability", F.least(ratio * scale, F.lit(1.0)))
        scale = better


def mix_documents(docs: DataFrame, exponents: dict[str, float], size: float = 0.85, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as one column ``doc``, with ``topic``, ``tokens``,
    ``probability`` and ``sampled``.

    ``exponents`` gives for ``source``, ``lang`` and ``topic`` how far the
    mixture moves from the present shares (see :func:`tempered_shares`), and
    ``size`` the share of all tokens that it keeps.  A document's probability
    is that of its cell (see :func:`chances`).  Sampling hashes
    ``doc_id`` with ``seed``, so reruns choose alike and repeated rows share
    their fate.  Null sources, languages and texts are values of their own.
    ``docs`` may have any other columns; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    known = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(text)}
    keys = [f"{c}_key" for c in exponents]
    named = docs.select(F.struct("*").alias("doc"), known["topic"].alias("topic"), F.greatest(estimated_tokens(text), F.lit(1)).alias("tokens"),
                        *(F.coalesce(F.concat(F.lit("="), known[c].cast("string")), F.lit("")).alias(k) for c, k in zip(exponents, keys)))
    cells = reliable_checkpoint(named.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    fitted = fit_weights(cells, {k: tempered_shares(cells, k, exponents[c]) for c, k in zip(exponents, keys)})
    drawn = chances(reliable_checkpoint(fitted), size).select(*keys, "probability")
    draw = F.pmod(F.xxhash64(F.col("doc.doc_id"), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (named.join(broadcast_if_bounded(reliable_checkpoint(drawn)), keys)
            .select("doc", "topic", "tokens", "probability", (draw < F.col("probability")).alias("sampled")))
