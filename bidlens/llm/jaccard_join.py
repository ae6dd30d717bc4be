"""Exact Jaccard join of texts on 5-word shingles, with signature trees.

Two documents link when ``100 * |A and B| >= 75 * |A or B|``.  The result
names each document's connected component, so copies need no pair of their
own, and no link between different texts is missed.  The steps:

1. *Support.*  Shingles are dealt to tasks by ranges of their hash, packed as
   four bytes each.  A task counts in how many different texts a shingle
   occurs.  A document with more than a quarter of its shingles in no other
   text cannot link; counting half of all hashes is enough to see that of most
   documents.  Only the others go on.
2. *Blocks.*  Of two linked documents, each has a shingle of the other among
   its rarest ``|A| - ceil(0.75 |A|) + 1``.  A shingle's block is named after the
   smallest document that has it, so shingles shared by the same documents
   make one block, and common shingles make none.
3. *Signature trees.*  Within a block, documents are bitmaps over the block's
   shared shingles.  Inner nodes hold the OR of their bitmaps and the range of
   sizes below them.  Two trees are traversed together, and a pair of nodes is
   left when the largest possible overlap or the sizes rule out a link, or when
   all documents below are connected already.
4. *Components* of the links that were found.

A large block is cut into chunks, and every pair of chunks is a task of its
own, so no task holds a whole hot group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.shingles import shingle_set
from bidlens.operators.graph import connected_components
from bidlens.session import checkpoint_root

PERCENT = 75
# Shingles of one range of hashes, about; a task holds four bytes for each.
RANGE_SHINGLES = 2_000_000
# Texts turned into shingles at once.
SLICE_TEXTS = 1000
CHUNK_DOCS, CHUNK_SHINGLES = 512, 500_000
FANOUT = 8


def _least_overlap(size):
    """Shingles that a set of ``size`` shares with any set it links with, at least."""
    return -(-PERCENT * size // 100)


def _sliced(batches):
    """The rows of ``batches`` in parts, so that their shingles take little memory."""
    for rows in batches:
        for at in range(0, len(rows), SLICE_TEXTS):
            yield rows.iloc[at : at + SLICE_TEXTS]


def _support(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, print, n, seen, shared``, a row for each document with shingles.

    ``print`` identifies the set and ``n`` is its size.  ``seen`` counts its
    shingles in the lower half of all hashes, and ``shared`` those of them that
    another set has too.
    """
    def deal(batches):
        for rows in _sliced(batches):
            ids, prints, sizes, halves, parts = [], [], [], [], []
            for key, text in zip(rows["doc_id"], rows["text"]):
                own = shingle_set(text)
                if len(own):
                    half = own[: np.searchsorted(own, np.uint64(1 << 63))]
                    ids.append(key)
                    prints.append(own.sum(dtype=np.uint64).astype(np.int64))
                    sizes.append(len(own))
                    halves.append(len(half))
                    parts.append(half)
            if not ids:
                continue
            every = np.concatenate(parts)
            which = ((every >> np.uint64(31)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            doc = np.repeat(np.arange(len(ids)), halves)
            order = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[order], np.arange(ranges + 1))
            blob = lambda x, kind: np.asarray(x, kind).tobytes()
            for r in range(ranges):
                at = order[bounds[r] : bounds[r + 1]]
                # The first range also tells of documents that have no shingle in it.
                here = np.arange(len(ids)) if r == 0 else np.unique(doc[at])
                if len(here):
                    times = np.bincount(doc[at], minlength=len(ids))[here]
                    pick = lambda x: np.asarray(x)[here]
                    yield pd.DataFrame([{
                        "range": r, "ids": blob(pick(ids), "<i8"), "prints": blob(pick(prints), "<i8"), "sizes": blob(pick(sizes), "<i4"),
                        "halves": blob(pick(halves), "<i4"), "times": blob(times, "<i4"),
                        "hashes": blob(mixed_low(every[at]), "<u4"),
                    }])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        whole = lambda c, kind: np.frombuffer(b"".join(rows[c]), kind)
        ids, prints, sizes, times = whole("ids", "<i8"), whole("prints", "<i8"), whole("sizes", "<i4"), whole("times", "<i4")
        hashes = whole("hashes", "<u4")
        # Equal sets count once: only the first of them lends support.
        first = np.zeros(len(ids), bool)
        first[np.unique(prints, return_index=True)[1]] = True
        doc = np.repeat(np.arange(len(ids)), times)
        lends = first[doc]
        different, n = np.unique(hashes[lends], return_counts=True)
        common = different[n > 1]
        at = np.minimum(np.searchsorted(common, hashes[lends]), max(len(common) - 1, 0))
        shared = np.bincount(doc[lends], common[at] == hashes[lends], len(ids)).astype(np.int64) if len(common) else np.zeros(len(ids), np.int64)
        keep = (shared > 0) | (rows["range"].iloc[0] == 0)
        return pd.DataFrame({"doc_id": ids, "print": prints, "n": sizes, "seen": whole("halves", "<i4"), "shared": shared})[keep]

    dealt = docs.select("doc_id", "text").mapInPandas(
        deal, "range int, ids binary, prints binary, sizes binary, halves binary, times binary, hashes binary"
    )
    return dealt.groupBy("range").applyInPandas(count, "doc_id long, print long, n long, seen long, shared long")


def mixed_low(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that do not tell its range."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


class _SignatureTree:
    """Levels of nodes over documents; the last level is the root's children."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.levels = [(bits, sizes, sizes)]
        while len(self.levels[-1][1]) > FANOUT:
            b, low, high = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))


def _candidates(x: _SignatureTree, y: _SignatureTree, same: bool):
    """Pairs of documents that link, by traversing both trees together from the top."""
    depth = min(len(x.levels), len(y.levels))
    i, j = (g.ravel() for g in np.meshgrid(np.arange(len(x.levels[depth - 1][1])), np.arange(len(y.levels[depth - 1][1])), indexing="ij"))
    for level in range(depth - 1, -1, -1):
        (bx, lx, hx), (by, ly, hy) = x.levels[level], y.levels[level]
        if same:
            i, j = i[i <= j], j[i <= j]
        fits = (100 * hx[i] >= PERCENT * ly[j]) & (100 * hy[j] >= PERCENT * lx[i])
        i, j = i[fits], j[fits]
        keep = np.zeros(len(i), bool)
        step = max(1, 4_000_000 // max(bx.shape[1], 1))
        for a in range(0, len(i), step):
            p, q = i[a : a + step], j[a : a + step]
            most = np.bitwise_count(bx[p] & by[q]).sum(1, dtype=np.int64)
            # At leaves the overlap is exact; above, sizes are the smallest below.
            keep[a : a + step] = 100 * most >= PERCENT * (lx[p] + ly[q] - most)
        i, j = i[keep], j[keep]
        if level:
            below = np.arange(FANOUT)
            i, j = (np.repeat(i, FANOUT**2).reshape(-1, FANOUT, FANOUT) * FANOUT + below[:, None]).ravel(), (
                np.repeat(j, FANOUT**2).reshape(-1, FANOUT, FANOUT) * FANOUT + below
            ).ravel()
            inside = (i < len(x.levels[level - 1][1])) & (j < len(y.levels[level - 1][1]))
            i, j = i[inside], j[inside]
    return (i[i < j], j[i < j]) if same else (i, j)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Positions of links that connect what the earlier ones leave apart."""
    root = list(range(n))
    out = []
    for at, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append(at)
    return out


def join_block(nodes: np.ndarray, sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the documents of a block as all of its links do.

    ``side`` is 0 for all documents of one chunk; of two chunks, only pairs
    across them are looked for.
    """
    order = np.lexsort([nodes, [len(s) for s in sets], [s[0] for s in sets], side])  # alike documents side by side
    nodes, sets, side = nodes[order], [sets[k] for k in order], side[order]
    sizes = np.array([len(s) for s in sets])
    shingles, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    doc = np.repeat(np.arange(len(sets)), sizes)
    shared = times[where] > 1
    width = -(-int((times > 1).sum()) // 64)
    if not width:
        return []
    bits = np.zeros((len(sets), width), np.uint64)
    c = column[where[shared]]
    np.bitwise_or.at(bits, (doc[shared], c // 64), np.uint64(1) << (c % 64).astype(np.uint64))
    cut = int(np.searchsorted(side, 1))
    if cut in (0, len(side)):
        tree = _SignatureTree(bits, sizes)
        a, b = _candidates(tree, tree, True)
    else:
        a, b = _candidates(_SignatureTree(bits[:cut], sizes[:cut]), _SignatureTree(bits[cut:], sizes[cut:]), False)
        b = b + cut
    return [(int(nodes[a[k]]), int(nodes[b[k]])) for k in _forest(a, b, len(nodes))]


def _links(sets: DataFrame) -> DataFrame:
    """``src, dst`` between sets (``node, n, shingles``) so that linked ones are connected."""
    def explode(batches):
        for rows in batches:
            parts = [np.frombuffer(x, "<i8") for x in rows["shingles"]]
            yield pd.DataFrame({"node": np.repeat(rows["node"].to_numpy(), [len(p) for p in parts]), "shingle": np.concatenate(parts)})

    single = sets.select("node", "shingles").mapInPandas(explode, "node long, shingle long")
    stats = single.groupBy("shingle").agg(F.count("*").alias("times"), F.min("node").alias("block")).filter("times > 1").checkpoint()
    own = single.join(stats, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "shingle", "block"))).alias("common"))
    # Shingles of no other set are the rarest and come first; what is left of the prefix is common.
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("common"))
    keyed = own.join(sets, "node").filter(prefix > 0).withColumn(
        "block", F.explode(F.array_distinct(F.slice("common", F.lit(1), prefix.cast("int")).getField("block")))
    ).select("block", "node", "n", "shingles")
    chunks = keyed.groupBy("block").agg(
        F.greatest(F.ceil(F.count("*") / CHUNK_DOCS), F.ceil(F.sum("n") / CHUNK_SHINGLES)).cast("int").alias("chunks"), F.count("*").alias("docs")
    ).filter("docs > 1").checkpoint()
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    tasks = keyed.join(chunks, "block").withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    tasks = tasks.select(
        F.xxhash64("block", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("task"),
        (F.col("chunk") > F.col("other")).cast("int").alias("side"), "node", "shingles",
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = join_block(rows["node"].to_numpy(), [np.frombuffer(x, "<u8") for x in rows["shingles"]], rows["side"].to_numpy())
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return tasks.groupBy("task").applyInPandas(search, "src long, dst long")


def link_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links, its own
    included.  Texts without words have no shingles and link with nothing.
    Rows that share a ``doc_id`` are one document to the links of each of
    them; a null ``doc_id`` keeps its row and takes no part.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.filter(F.col("doc_id").isNotNull())
    chars = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about six bytes, and half of the shingles are counted.
    found = _support(known, int(chars // (12 * RANGE_SHINGLES)) + 8)
    sizes = found.groupBy("doc_id", "print").agg(F.max("n").alias("n"), F.max("seen").alias("seen"), F.sum("shared").alias("shared")).checkpoint()
    # Equal sets are one node, named after its smallest document.  Each range credits one of them, not always the same.
    nodes = sizes.groupBy("print").agg(F.min("doc_id").alias("node"), F.max("n").alias("n"), F.max("seen").alias("seen"), F.sum("shared").alias("shared"))
    able = nodes.filter(F.col("seen") - F.col("shared") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100)).select("node", "print")

    def sets(batches):
        for rows in _sliced(batches):
            own = [shingle_set(x) for x in rows["text"]]
            yield pd.DataFrame({
                "node": rows["node"], "print": rows["print"], "own": [s.sum(dtype=np.uint64).astype(np.int64) for s in own],
                "n": [len(s) for s in own], "shingles": [s.astype("<u8").tobytes() for s in own],
            })

    chosen = known.join(able, known["doc_id"] == able["node"]).select("node", "print", "text")
    alike = chosen.mapInPandas(sets, "node long, print long, own long, n long, shingles binary").filter("print = own")
    alike = alike.select("node", "n", "shingles").checkpoint()
    same = sizes.join(nodes.select("print", "node"), "print").filter("doc_id <> node").select(F.col("node").alias("src"), F.col("doc_id").alias("dst"))
    return _labelled(docs, sizes, _links(alike), same)


def _labelled(docs: DataFrame, sizes: DataFrame, links: DataFrame, same: DataFrame) -> DataFrame:
    edges = links.unionByName(same).checkpoint()
    parts = connected_components(edges.select(F.col("src").alias("id")).limit(0), edges)
    parts = parts.select(F.col("id").alias("doc_id"), "component")
    rows = docs.select("doc_id", F.col("text")).select("doc_id")
    per_id = sizes.groupBy("doc_id").agg(F.max("n").alias("n"))
    return rows.join(per_id, "doc_id", "left").join(parts, "doc_id", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
