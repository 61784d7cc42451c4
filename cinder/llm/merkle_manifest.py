"""A Merkle manifest of a dataset: one hash vouches for all rows, and a short proof ties each row to it.

Every row is a leaf. The leaves of a part, in id order, are hashed in pairs, and the results again, until one hash is
left; the parts' hashes go on to one root in the same way. Part order is bytewise, NULL first.

Leaves are cut into blocks of consecutive places. A first pass reduces each block to one node, blocks of these nodes are
reduced again, and so on, so no task holds more than one block. Going back down, a block's leaves are cogrouped with the
few outer nodes that lie between the block and the root; the same step finishes the reduction inside the block, joins
both halves of each proof, and folds every leaf that is to be verified along its proof. Texts are hashed where they are
read: only hashes are shuffled.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.llm.common import materialise
from cinder.operators.splits import TIEBREAK, global_ordinal, with_tiebreak

#: Levels that one block reduces; it holds at most 2 ** HEIGHT nodes.
HEIGHT = 12


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts in lowercase hex; hashes go in as hex text."""
    return sha256("".join(parts).encode()).hexdigest()


def record_hash(columns: list[Column]) -> Column:
    """The leaf of a row: each value as its UTF-8 length, a colon and the value, or a dash for NULL."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def reduce_block(nodes: list[str], tree_size: int, height: int) -> list[list[str]]:
    """The levels of one block, from its nodes up to a single one, in a tree that has ``tree_size`` nodes where it starts.

    Consecutive pairs are hashed together; a last node without a partner is hashed alone. The last block of a larger
    tree climbs ``height`` levels, like all others.
    """
    levels = [nodes]
    for _ in range(min(height, (tree_size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def path_of(place: int, levels: list[list[str]]) -> list[str]:
    """What joins a node on each level of its block: L or R and the sibling on that side, or nothing for a lone node."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append(("L" if other < place else "R") + level[other] if other < len(level) else "")
        place //= 2
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf leads to along its path."""
    for step in path:
        leaf = digest(step[1:], leaf) if step[:1] == "L" else digest(leaf, step[1:])
    return leaf


def _climb(nodes: DataFrame, tallest: int, height: int) -> list[DataFrame]:
    """``nodes`` (tree, place, size, hash), then the nodes that their blocks reduce to, until each tree has one left.

    ``size`` counts a tree's nodes at that height; ``tallest`` is the largest one.
    """
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // 2**height,
                             "size": -(-size // 2**height), "hash": reduce_block(block["hash"].tolist(), size, height)[-1][0]})

    heights = [nodes]
    while len(heights) == 1 or tallest > 1:
        below = heights[-1].select("tree", "place", "size", "hash")
        heights.append(materialise(below.groupBy("tree", F.shiftright("place", height)).applyInPandas(
            top, "tree BIGINT, place BIGINT, size BIGINT, hash STRING")))
        tallest = -(-tallest // 2**height)
    return heights


def _exchange(nodes: DataFrame, outer: DataFrame, finish: Callable, schema: str, height: int) -> DataFrame:
    """``finish(block, paths, above)`` for each block of ``nodes``, cogrouped with the row of ``outer`` for its top node.

    ``paths`` are those of the block's nodes to the root: their ways inside the block, then the top node's.
    """
    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), outer.iloc[0]
        levels = reduce_block(block["hash"].tolist(), int(block["size"].iloc[0]), height)
        return finish(block, [path_of(i, levels) + list(above["path"]) for i in range(len(block))], above)

    return nodes.groupBy("tree", F.shiftright("place", height)).cogroup(outer.groupBy("tree", "place")).applyInPandas(join, schema)


def _descend(heights: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """From ``outer`` (tree, place, path, subroot, root) of the highest nodes to that of the blocks of the lowest ones."""
    def inner(block: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": paths, "subroot": above["subroot"],
                             "root": above["root"]})

    for nodes in reversed(heights[1:-1]):
        outer = _exchange(nodes, outer, inner, OUTER, height)
    return outer


OUTER = "tree BIGINT, place BIGINT, path ARRAY<STRING>, subroot STRING, root STRING"


def _part_paths(subroots: DataFrame, n_parts: int, height: int) -> DataFrame:
    """What lies between each part's last node and the root, from the tree that those nodes are the leaves of."""
    upper = subroots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                            F.lit(n_parts).cast("bigint").alias("size"), "hash")
    heights = _climb(upper, n_parts, height)
    none = F.array().cast("array<string>").alias("path")
    outer = _descend(heights, heights[-1].select("tree", "place", none, F.col("hash").alias("subroot"), F.col("hash").alias("root")), height)

    def finish(block: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["place"] + 1, "place": 0, "path": paths, "subroot": block["hash"], "root": above["root"]})

    return materialise(_exchange(upper, outer, finish, OUTER, height))


def manifest(rows: DataFrame, id_col: str, part_col: str, leaf_col: str, claim_col: str | None = None,
             height: int = HEIGHT) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded_root) for every row of ``rows``, which brings its leaf hash.

    ``proof`` lists the siblings from the leaf's level up to the root. ``folded_root`` is what ``claim_col`` (by default
    the leaf) leads to along them: the root, unless what the claim was made from has changed. Rows with equal ids follow
    the order of their leaves; equal rows take neighbouring places in any order. NULL ids come first. An empty table
    gives no rows. Other columns are ignored. A block climbs ``height`` levels of the tree.
    """
    leaves = materialise(rows.select(
        F.col(part_col).alias("part"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"),
        F.col(claim_col or leaf_col).alias("claim")))
    placed = global_ordinal(with_tiebreak(leaves), ["part", "id", "hash", "claim", TIEBREAK], out="at")
    parts = placed.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = materialise(global_ordinal(parts, ["part"], out="tree"))
    n_parts, tallest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    own = trees.select(F.col("part").alias("own"), "tree", "first", "size")
    # Ids travel as text: pandas has no whole numbers with gaps.
    nodes = materialise(placed.join(own, F.col("part").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "size", "hash", F.col("id").cast("string").alias("id"), "claim"))

    heights = _climb(nodes, tallest, height)
    outer = _descend(heights, _part_paths(heights[-1], n_parts, height), height)

    def finish(block: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"id": block["id"], "leaf": block["hash"], "subroot": above["subroot"], "root": above["root"],
                             "proof": [[step[1:] for step in path if step] for path in paths],
                             "folded_root": [fold(leaf, path) for leaf, path in zip(block["claim"], paths)]})

    found = _exchange(nodes, outer, finish,
                      "id STRING, leaf STRING, subroot STRING, root STRING, proof ARRAY<STRING>, folded_root STRING", height)
    return found.withColumn("id", F.col("id").cast(rows.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def verify_documents(docs: DataFrame, claimed: dict[str, str], height: int = HEIGHT) -> DataFrame:
    """Each document's place in the manifest, and whether the values claimed for it lead to the manifest's root.

    ``claimed`` names, for columns of the manifest, the columns that hold the values to be verified in their place.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    hashed = docs.withColumn("_leaf", record_hash([F.col(c) for c in columns]))
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(v)) for c, v in claimed.items()], F.lit(True))
    claim = F.when(same, F.col("_leaf")).otherwise(record_hash([F.col(claimed.get(c, c)) for c in columns]))
    found = manifest(hashed.withColumn("_claim", claim), "doc_id", "lang", "_leaf", "_claim", height)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
