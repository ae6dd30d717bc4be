import random

import numpy as np
import xxhash

from bidlens.llm.simhash import connect, fingerprint, near_duplicates, near_prints

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest number that links of at most two differing bits reach, by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and root[b] > root[a]:
                    root[b], changed = root[a], True
    return root


def test_fingerprints_follow_the_rule():
    r = random.Random(5)
    texts = [None, "", " \t", "One", "One two", "A  b\nC", "Ünder ÜNDER x y z", " ".join(r.choices("abcdefgh", k=5000)), "same same same same"]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert fingerprint("LOUD words here") == fingerprint("loud\twords  here")


def test_links_equal_those_of_all_pairs(spark):
    r = random.Random(6)
    # Chains of small steps, a dense ball around one fingerprint, and far ones.
    prints = {0, (1 << 64) - 1, 3}
    for _ in range(20):
        p = r.getrandbits(64)
        for _ in range(8):
            prints.add(p)
            for _ in range(r.choice([1, 2, 2, 3])):
                p ^= 1 << r.randrange(64)
    prints |= {5 ^ 1 << a ^ 1 << b for a in range(12) for b in range(a)}
    want = components(sorted(prints))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = [(x.src % (1 << 64), x.dst % (1 << 64)) for x in near_prints(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()]
    root = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == want


def test_one_full_list():
    # Every fingerprint that differs from another in twelve given bits only.
    prints = np.arange(1 << 12, dtype=np.int64)
    src, dst = connect(np.zeros(len(prints), np.int64), prints)
    assert len(src) == len(prints) - 1 and set(dst.tolist()) == {0}


def test_documents_and_odd_rows(spark):
    r = random.Random(7)
    base = " ".join(r.choices([f"w{k}" for k in range(400)], k=800))
    rows = [(9, base), (4, base), (7, base + " tail"), (1, "quite another text of some words"), (2, None), (3, ""), (None, base), (5, "x"), (5, "y z")]
    df = spark.createDataFrame([(*x, "a", 1) for x in rows], SCHEMA + ", print string, component long")
    got = near_duplicates(df).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for _, t in rows]
    root = components(sorted(set(prints)))
    first = {c: min(d for (d, _), p in zip(rows, prints) if root[p] == c and d is not None) for c in set(root.values())}
    want = sorted(((d, f"{p:016x}", first[root[p]]) for (d, _), p in zip(rows, prints)), key=str)
    assert sorted((tuple(x) for x in got), key=str) == want
    assert near_duplicates(df.limit(0)).count() == 0
