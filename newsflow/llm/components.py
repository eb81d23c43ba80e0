"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.corpus import stage


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: long), as (node, root).

    In each round every node moves to its smallest neighbour, if that is smaller
    than itself, and the links move along; links whose ends have met go. Few
    rounds are needed when node numbers are random, such as hashes. Each round
    is written out, so that a lost executor repeats one round at most.
    """
    links = stage(links.where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("root")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            links = (links.join(move.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("root", end))
        links = stage(links.where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        found = (found.join(move.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return stage(found, "components")


def label(members: DataFrame, row_id: str) -> DataFrame:
    """``members`` with component_id, the smallest ``row_id`` among rows of equal ``root``.

    A row without a root is a component of its own.
    """
    members = stage(members, "members")
    least = members.where("root is not null").groupBy("root").agg(F.min(row_id).alias("least"))
    return (members.join(stage(least, "least-ids"), "root", "left")
            .withColumn("component_id", F.coalesce("least", row_id)).drop("least"))


def join_trees(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> bool:
    """Join the trees of linked rows in ``root``; whether anything changed."""
    changed = False
    while len(i):
        low = np.minimum(root[i], root[j])
        high = np.maximum(root[i], root[j])
        apart = low != high
        if not apart.any():
            break
        changed = True
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root[:] = root[root]
    return changed
