"""Weighted means carried along the edges of a graph, solved exactly enough.

The equations are ``x = b + W x``: each node's value is a constant plus the
weighted values of the nodes it draws on, and no value circles for ever.
Repeating the step converges, but takes millions of rounds where nodes pass
nearly everything round in circles.  Here the residual is stepped a few times
and the best combination of these steps is added to the solution (the minimal
residual method of Saad and Schultz, "GMRES", 1986), which settles such circles
in a few rounds.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import hot_keys, split_hot_join
from ledgerlens.session import stored_table

# Up to this many nodes (counted), their values are broadcast to the edges.
BROADCAST_NODES = 1_000_000


def _stored(df: DataFrame) -> DataFrame:
    return stored_table(df, "absorbed_means")


class _Steps:
    """Applies ``W`` to columns of a table with one row per ``node``."""

    def __init__(self, edges: DataFrame, n_nodes: int):
        self.edges, self.small = edges, n_nodes <= BROADCAST_NODES
        # Payers with very many edges would each fill one task of the join.
        self.hot = None if self.small else _stored(hot_keys(edges, "src"))

    def __call__(self, nodes: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
        """``nodes`` with ``W`` times each of ``columns`` as ``names``."""
        values = nodes.select(F.col("node").alias("src"), *columns)
        joined = (self.edges.join(F.broadcast(values), "src") if self.small
                  else split_hot_join(self.edges, values, "src", self.hot))
        sums = joined.groupBy(F.col("dst").alias("node")).agg(*(F.sum(F.col("weight") * F.col(c)).alias(n) for c, n in zip(columns, names)))
        return nodes.join(sums, "node", "left").fillna(0.0, names)


def _combination(sums: dict[tuple[int, int], float], depth: int) -> np.ndarray:
    """Factors of the steps ``k0..k(depth-1)`` of a residual ``k0`` that cancel
    most of it, from the inner products of all steps: adding ``k_i`` to the
    solution takes ``k_i - k_(i+1)`` from the residual."""
    gram = np.array([[sums[min(i, j), max(i, j)] for j in range(depth + 1)] for i in range(depth + 1)])
    taken = np.eye(depth, depth + 1) - np.eye(depth, depth + 1, 1)
    return np.linalg.lstsq(taken @ gram @ taken.T, taken @ gram[0], rcond=1e-14)[0]


def absorbed_means(edges: DataFrame, constants: DataFrame, tolerance: float = 1e-5, depth: int = 5,
                   most_rounds: int = 100) -> DataFrame:
    """``node`` and ``value`` with ``value = constant + sum(weight * value of src)``
    over the edges that lead to the node, within ``tolerance`` for every node.

    ``edges`` has ``src``, ``dst`` and ``weight``, at most one row for each
    pair; the weights that lead to a node add up to at most 1, and every node
    must reach one with less, going back along edges.  ``constants`` has
    ``node`` and ``constant`` for all nodes.

    The error is bounded, not guessed: a second column solves for the mean
    number of steps until a value is settled, and no error exceeds the largest
    such number times the largest residual.  Raises if ``most_rounds`` do not
    reach the tolerance.
    """
    edges = _stored(edges.select("src", "dst", "weight"))
    state = _stored(constants.select(
        "node", F.col("constant").cast("double").alias("b0"), F.lit(1.0).alias("b1"), F.lit(0.0).alias("x0"), F.lit(0.0).alias("x1")))
    step = _Steps(edges, state.count())
    for _ in range(most_rounds):
        stepped = step(state, ["x0", "x1"], ["w0", "w1"])
        residual = [(F.col(f"b{c}") + F.col(f"w{c}") - F.col(f"x{c}")).alias(f"k{c}_0") for c in (0, 1)]
        krylov = _stored(stepped.select("node", "b0", "b1", "x0", "x1", *residual))
        worst = krylov.agg(*(F.max(F.abs(f"k{c}_0")).alias(f"r{c}") for c in (0, 1)), F.max("x1").alias("steps")).first()
        if worst.r0 is None or worst.r0 == 0 or (worst.r1 <= 0.5 and 2 * worst.steps * worst.r0 <= tolerance):
            return krylov.select("node", F.col("x0").alias("value"))
        for i in range(depth):
            krylov = _stored(step(krylov, [f"k0_{i}", f"k1_{i}"], [f"k0_{i + 1}", f"k1_{i + 1}"]))
        pairs = list(combinations_with_replacement(range(depth + 1), 2))
        sums = krylov.agg(*(F.sum(F.col(f"k{c}_{i}") * F.col(f"k{c}_{j}")) for c in (0, 1) for i, j in pairs)).first()
        added = [F.col(f"x{c}") + sum(F.col(f"k{c}_{i}") * float(f) for i, f in enumerate(
            _combination(dict(zip(pairs, sums[c * len(pairs):])), depth))) for c in (0, 1)]
        state = krylov.select("node", "b0", "b1", added[0].alias("x0"), added[1].alias("x1"))
    raise RuntimeError(f"values did not settle in {most_rounds} rounds")
