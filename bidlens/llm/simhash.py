"""Near duplicates by SimHash fingerprints, through an inverted index of byte positions.

A text's fingerprint has a bit for each bit position of its shingles' hashes:
1 where more than half of the hashes have a 1.  Texts link when their
fingerprints differ in at most ``MOST_BITS`` bits.

*Guaranteed matches.*  A fingerprint has eight bytes, and two differing bits
touch at most two of them, so linked fingerprints share at least six bytes at
their positions.

*Index.*  Lists of single bytes would each hold a 256th of all texts.  So a
list is kept for every six positions and the bytes there, and every pair that
can reach the guaranteed minimum meets in one.  Six bytes leave sixteen bits
open: a list holds at most 65,536 different fingerprints, however many texts
there are and however much alike they are.

*Tally and check.*  A task gets whole lists, tallies the bytes that each pair
in them shares, and compares the pairs that reach the minimum bit by bit.  It
hands on not the links but one row for each fingerprint that they connect to a
smaller one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.graph import connected_components
from bidlens.tables import stored

WIDTH = 3
SEED = 42
BYTES = 8
MOST_BITS = 2
LEAST_SHARED = BYTES - MOST_BITS
LISTS = list(combinations(range(BYTES), LEAST_SHARED))
# Fingerprints of the lists that one task reads, about.
TASK_ENTRIES = 1_000_000
_SLICE = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's three-word shingles, repeats included; 0 for a null text or one without words.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of
    fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    n = max(len(words) - WIDTH + 1, 1)
    ends = starts[min(WIDTH, len(words)) :] - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, _SLICE):
        part = hashes[a : a + _SLICE].astype(">u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, print`` for each row; ``print`` holds the fingerprint's 64 bits as a signed number."""
    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(hashed, "doc_id long, print long")


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect ``a[i]`` and ``b[i]`` in ``root``, where every number ends up with the smallest it is connected to."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def connect(lists: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that links connect to a smaller one, and that smaller one.

    ``lists[i]`` names a list that ``prints[i]`` is in; the lists are whole.
    """
    different, node = np.unique(prints.view(np.uint64), return_inverse=True)
    order = np.argsort(lists, kind="stable")
    lists, node = lists[order], node[order]
    root = np.arange(len(different))
    at = np.arange(len(lists))
    ahead = 1
    # Each entry meets the entries 1, 2, 3 ... places further on in its list.
    while len(at := at[at + ahead < len(lists)]) and len(at := at[lists[at] == lists[at + ahead]]):
        a, b = node[at], node[at + ahead]
        differ = different[a] ^ different[b]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        near = (shared >= LEAST_SHARED) & (np.bitwise_count(differ) <= MOST_BITS)
        _joined(root, a[near], b[near])
        ahead += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return different[moved].view(np.int64), different[root[moved]].view(np.int64)


def near_prints(prints: DataFrame) -> DataFrame:
    """``src, dst`` between different fingerprints (``print``, each once) that connect them as all links do."""
    entries = prints.count() * len(LISTS)
    byte = lambda k: F.lit(0xFF << 8 * k if k < BYTES - 1 else -(1 << 56)).cast("long")
    masks = []
    for chosen in LISTS:
        mask = byte(chosen[0])
        for k in chosen[1:]:
            mask = mask.bitwiseOR(byte(k))
        masks.append(mask)
    # A mask keeps the bytes of its positions; with its number they name the list.
    index = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(m) for m in masks])).alias("which", "bytes"))
    tasks = -(-entries // TASK_ENTRIES) or 1
    index = index.select(F.pmod(F.xxhash64("which", "bytes"), F.lit(tasks)).alias("task"), "which", "bytes", "print")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["bytes"].to_numpy(np.int64), rows["which"].to_numpy(np.int64)
        order = np.lexsort(names)
        new = np.zeros(len(order), bool)
        for name in names:
            new[1:] |= np.diff(name[order]) != 0
        src, dst = connect(np.cumsum(new), rows["print"].to_numpy(np.int64)[order])
        return pd.DataFrame({"src": src, "dst": dst})

    return index.groupBy("task").applyInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the
    smallest ``doc_id`` reachable by links, its own included.  Texts without
    words have fingerprint zero and link like any other.  Rows are compared by
    their texts alone: rows that share a ``doc_id`` may be in different
    components, and a row with a null ``doc_id`` belongs to its component and
    never names it (null if no member has an id).
    """
    rows = stored(fingerprints(docs, key, text), "fingerprints")
    # Equal fingerprints are one from here on, so copies cost a row for each task.
    different = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "different-prints")
    links = stored(near_prints(different.select("print")), "near-prints")
    parts = connected_components(links.select(F.col("src").alias("id")).limit(0), links).select(F.col("id").alias("print"), "component")
    linked = different.join(parts, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    names = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    names = linked.join(names, "component").select("print", "component_id")
    return rows.join(names, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
