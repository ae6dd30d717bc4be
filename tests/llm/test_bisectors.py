import hashlib
import random

import numpy as np

from bidlens.llm.bisectors import Bisectors, cluster

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, k, rounds, scale):
    """The same clustering in plain Python, by comparing all distances."""
    ints = [(i, [int(scale * x // 1) for x in v]) for i, v in rows]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    start = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in ints if i is not None)
    centres = [v for _, v in start[:k]]
    nearest = lambda v: min(range(len(centres)), key=lambda c: (gap(v, centres[c]), c))
    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in ints:
            own[nearest(v)].append(v)
        centres = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centres)]
    found = [(i, nearest(v), gap(v, centres[nearest(v)])) for i, v in ints]
    each = {c: sum(d for _, b, d in found if b == c) for c in range(len(centres))}
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return [(i, c, d, each[c], sum(each.values()), digest(c)) for i, c, d in found]


def test_nearest_with_ties():
    r = random.Random(2)
    centres = np.array([[r.randrange(-3, 3) for _ in range(3)] for _ in range(12)])
    x = np.array([[r.randrange(-4, 4) for _ in range(3)] for _ in range(500)])
    gaps = ((x[:, None] - centres[None]) ** 2).sum(2)
    found, distance = Bisectors(centres).nearest(x)
    assert (found == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def test_equals_plain_python_with_odd_vectors(spark):
    r = random.Random(4)
    good = [(i, [r.choice([-1.0, -0.6, 0.0, 0.3, 0.9]) for _ in range(4)]) for i in range(400)]
    good += [(7, good[3][1]), (None, [0.1, 0.1, 0.1, 0.1])]
    odd = [(500, None), (501, []), (502, [0.0] * 3), (503, [0.0, None, 0.0, 0.0]), (504, [float("nan")] * 4), (505, [float("inf")] * 4), (506, [1e30] * 4)]
    df = spark.createDataFrame([(*x, 1, "a") for x in good + odd], SCHEMA + ", cluster long, hash string").repartition(3)
    got = cluster(df, k=6, rounds=3, size=4, scale=64).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(good, 6, 3, 64), key=str)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], SCHEMA)
    assert sorted((x.vec_id, x.cluster, x.inertia) for x in cluster(df, size=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert cluster(df.limit(0), size=2).count() == 0
    assert cluster(df, size=64).count() == 0
