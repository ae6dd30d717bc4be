"""A Merkle manifest of a dataset: digests of rows, sources and the whole, with a witness for each row.

Rows are the leaves of a tree per source, ordered by id; sixteen consecutive
nodes hash to one of the next level, and the last run of a level may be
shorter.  The trees' roots, ordered by source, are the leaves of the tree whose
root stands for the dataset.  With a row's *witness*, the nodes beside its path
to the root, anyone can check that the row belongs to the dataset as it was.

*Incremental witnesses.*  ``OpenTree`` takes digests as a stream.  A node that
joins an open run gets the siblings before it as a partial witness, kept once
for all leaves below it, and each sibling completed later is added to the
witnesses of those before.  When a run is full, its hash is appended to the
level above in the same way.

*Distributed.*  Positions are found by a distributed sort.  A source is cut into
aligned blocks of 4,096 leaves, whole subtrees, each built by one group.  The
blocks' roots are further appends, to the tree above, in blocks of 4,096 again,
until each source and then the dataset has one root.  Witnesses go the other
way: each block gets the witness of its root once and completes those of its
leaves.  No task holds more than one block, whatever the size of a source.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.ordering import numbered
from bidlens.tables import stored

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


class _Node:
    """A digest with its witness in the run it is part of, and the node above."""

    __slots__ = ("digest", "before", "after", "above")

    def __init__(self, value: str, before: list[str]):
        self.digest, self.before, self.after, self.above = value, "".join(before), [], None


class OpenTree:
    """``levels`` levels of a tree that grows by appending digests from left to right."""

    def __init__(self, levels: int):
        self.runs: list[list[_Node]] = [[] for _ in range(levels + 1)]
        self.leaves: list[_Node] = []

    def append(self, value: str) -> None:
        self.leaves.append(self._join(0, value))

    def _join(self, level: int, value: str) -> _Node:
        run = self.runs[level]
        node = _Node(value, [n.digest for n in run])
        for earlier in run:
            earlier.after.append(value)
        run.append(node)
        if len(run) == FANOUT and level < len(self.runs) - 1:
            self._complete(level)
        return node

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        above = self._join(level + 1, digest("".join(n.digest for n in run)))
        for node in run:
            node.above = above

    def close(self) -> str:
        """Complete the runs that are still open; the digest of the tree."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._complete(level)
        return self.runs[-1][0].digest

    def witnesses(self):
        """For each leaf, the digests left and right of its path at each level."""
        for node in self.leaves:
            path = []
            while node.above:
                path.append((node.before, "".join(node.after)))
                node = node.above
            yield path


def fold(value: str, witness: list[tuple[str, str]]) -> str:
    """The root that ``value`` and its witness give."""
    for left, right in witness:
        value = digest(left + value + right)
    return value


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: for each field its length in bytes, a colon and its text, or ``-`` if it is null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _grown(rows: pd.DataFrame) -> OpenTree:
    """The tree of one block; its levels end where its whole tree ends."""
    tree = OpenTree(min(height(int(rows["total"].iloc[0])), BLOCK_LEVELS))
    for value in rows.sort_values("position")["digest"]:
        tree.append(value)
    return tree


def _roots(nodes: DataFrame) -> DataFrame:
    """``tree, position, total, digest`` of the blocks of ``nodes``, which has these columns."""
    def root(rows: pd.DataFrame) -> pd.DataFrame:
        top = _grown(rows).close()
        total = -(-int(rows["total"].iloc[0]) // BLOCK)
        return pd.DataFrame([(rows["tree"].iloc[0], rows["position"].iloc[0] // BLOCK, total, top)], columns=["tree", "position", "total", "digest"])

    named = nodes.select("tree", "position", "total", "digest", _block())
    return named.groupBy("tree", "block").applyInPandas(root, "tree long, position long, total long, digest string")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).cast("long").alias("block")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the block roots above them, up to one node for each tree."""
    levels = [leaves]
    while len(levels) == 1 or (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(stored(_roots(levels[-1]), "merkle-blocks"))
    return levels


def _lowered(nodes: DataFrame, above: DataFrame, result, schema: str) -> DataFrame:
    """``result(rows, witnesses, top)`` for each block of ``nodes``; ``top`` is the row of ``above`` with the witness of the block's root."""
    def finish(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        top = top.iloc[0]
        rest = list(zip(top["left"], top["right"]))
        rows = rows.sort_values("position")
        tree = _grown(rows)
        tree.close()
        return result(rows, (own + rest for own in tree.witnesses()), top)

    blocks = above.withColumnRenamed("position", "block").groupBy("tree", "block")
    return nodes.withColumn("block", _block()).groupBy("tree", "block").cogroup(blocks).applyInPandas(finish, schema)


def _witnessed(levels: list[DataFrame], witnesses: DataFrame) -> DataFrame:
    """``tree, position, left, right`` of the nodes of ``levels[0]``, from the witnesses of the trees' roots."""
    def passed_down(rows: pd.DataFrame, paths, top: pd.Series) -> pd.DataFrame:
        paths = list(paths)
        side = lambda k: [[level[k] for level in path] for path in paths]
        return pd.DataFrame({"tree": rows["tree"].to_numpy(), "position": rows["position"].to_numpy(), "left": side(0), "right": side(1)})

    for nodes in reversed(levels[:-1]):
        lowered = _lowered(nodes, witnesses, passed_down, "tree long, position long, left array<string>, right array<string>")
        witnesses = stored(lowered, "merkle-witnesses")
    return witnesses


def audit(rows: DataFrame, source: str = "source", key: str = "doc_id", recorded: str = "leaf", presented: str = "presented") -> DataFrame:
    """Manifest of ``rows`` and a check of the rows as they are presented later.

    ``recorded`` and ``presented`` are digests of a row as it was and as it is
    now (null: unchanged).  Returns ``key, leaf, subroot, root, proof_sha256,
    folded_root, verified`` for each row: the digest recorded, the roots of its
    source and of the dataset, a digest of its witness from the leaf up, the
    root that the presented digest gives with that witness, and whether it is
    the dataset's.

    A null source is a source of its own and comes first, as do null keys
    within a source; rows that share a key are ordered by their digests.  No
    rows give no manifest.  Other columns are not returned.
    """
    kind = rows.schema[key].dataType
    own = [F.col(c).alias(name) for c, name in ((source, "source"), (key, "key"), (recorded, "digest"), (presented, "presented"))]
    rows = stored(rows.select(*own), "leaves")
    # Trees are named by the order of their sources.
    sources = numbered(rows.select("source").distinct(), ["source"]).select(F.col("source").alias("name"), F.col("position").alias("tree"))
    leaves = numbered(rows, ["key", "digest"], by=["source"]).join(sources, F.col("source").eqNullSafe(F.col("name")))
    # As text, a key comes through pandas unchanged whether or not others are null.
    leaves = stored(leaves.select("tree", "position", "total", "digest", F.col("key").cast("string").alias("key"), "presented"), "merkle-leaves")
    levels = _levels(leaves)
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    count = subroots.count()
    upper = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("total"), F.col("subroot").alias("digest")))
    root = upper[-1].first()["digest"] if count else None
    none = F.array().cast("array<string>")
    witnesses = _witnessed(upper, upper[-1].select("tree", "position", none.alias("left"), none.alias("right")))
    # A source's root is a leaf of the upper tree and the only node at the top of its own.
    witnesses = witnesses.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "left", "right")
    blocks = _witnessed(levels[1:], witnesses).join(subroots, "tree")

    def check(rows: pd.DataFrame, paths, top: pd.Series) -> pd.DataFrame:
        proofs, folded = [], []
        for value, now, path in zip(rows["digest"], rows["presented"], paths):
            proofs.append(digest("".join(left + right for left, right in path)))
            folded.append(fold(now or value, path))
        return pd.DataFrame({
            "key": rows["key"].to_numpy(), "leaf": rows["digest"].to_numpy(), "subroot": top["subroot"], "root": root,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
        })

    found = _lowered(leaves, blocks, check, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return found.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
