import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bidlens.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each leaf, the siblings by level as (left, right)."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [H(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 16, 17, 33, 256, 257, 700])
def test_incremental_witnesses_equal_those_of_whole_levels(n):
    leaves = [H(str(k)) for k in range(n)]
    tree = merkle.OpenTree(merkle.height(n))
    for leaf in leaves:
        tree.append(leaf)
    root, paths = plain_tree(leaves)
    assert tree.close() == root
    assert list(tree.witnesses()) == paths
    assert all(merkle.fold(leaf, path) == root for leaf, path in zip(leaves, paths))


def test_row_digest(spark):
    df = spark.createDataFrame([(12, None, "é\nx"), (-3, "", None)], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [H("2:12", "-", "4:é\nx"), H("2:-3", "0:", "-")]


def check_audit(spark, rows):
    df = spark.createDataFrame([(*r, "extra", 1) for r in rows], "source string, doc_id long, leaf string, presented string, digest string, tree int").repartition(4)
    got = sorted((tuple(x) for x in merkle.audit(df).collect()), key=str)
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources]
    trees = [plain_tree([r[2] for r in part]) for part in own]
    root, above = plain_tree([t[0] for t in trees])
    want = []
    for part, (subroot, paths), upper in zip(own, trees, above):
        for (_, key, leaf, now), path in zip(part, paths):
            siblings = path + upper
            folded = now or leaf
            for left, right in siblings:
                folded = H(left, folded, right)
            want.append((key, leaf, subroot, root, H(*[a + b for a, b in siblings]), folded, folded == root))
    assert got == sorted(want, key=str)


def test_manifest_of_uneven_sources(spark):
    r = random.Random(3)
    # One source of more than one block, 18 small ones, one without a name.
    names = ["big"] * 4400 + [None] * 30 + [f"s{k}" for k in range(17) for _ in range(k * 2 + 1)] + ["é"]
    rows = [(s, k, H(str(k)), r.choice([None, None, H("changed", str(k)), H(str(k))])) for k, s in enumerate(names)]
    rows += [("big", None, H("no id"), None), ("big", 2**60 + 1, H("large id"), None), ("s3", 7000, H("b"), None), ("s3", 7000, H("a"), None)]
    check_audit(spark, rows)


def test_small_datasets(spark):
    check_audit(spark, [("a", 1, H("x"), None)])
    check_audit(spark, [("a", 1, H("x"), None), ("b", 1, H("y"), H("z"))])
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string, presented string")
    assert merkle.audit(empty).count() == 0
