import random
import re

from bidlens.llm import jaccard_join
from bidlens.llm.jaccard_join import link_texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_texts():
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(4))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A B c d e", "É b c d e", "é b c d e"]
    for _ in range(40):
        base = [word() for _ in range(r.randint(5, 120))]
        for _ in range(r.randint(1, 6)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(r.randint(5, 40))]) for _ in range(60)]
    r.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in link_texts(df).collect()}
    assert got == brute_force(rows)


def test_components_match_brute_force(spark):
    check(spark, made_up_texts())


def test_large_blocks_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCS", 7)
    check(spark, made_up_texts())


def test_null_ids_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.component_id or 0) for x in link_texts(df).collect()) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert link_texts(df.limit(0)).count() == 0


def test_copies_credited_in_different_ranges_keep_their_links(spark, monkeypatch):
    support = jaccard_join._support

    def other_order(docs, ranges):
        """Support as counted when the copies of a text reach each range in another order."""
        found = support(docs, ranges).toPandas()
        copies = found.groupby("print")["doc_id"].unique()
        moved = found[found["shared"] > 0].copy()
        moved["doc_id"] = [int(copies[p][k % len(copies[p])]) for p, k in zip(moved["print"], moved.groupby("print").cumcount())]
        return spark.createDataFrame([*found.assign(shared=0).itertuples(index=False, name=None), *moved.itertuples(index=False, name=None)],
                                     "doc_id long, print long, n long, seen long, shared long")

    monkeypatch.setattr(jaccard_join, "_support", other_order)
    words = [f"w{k}" for k in range(200)]
    check(spark, [(i, " ".join(words)) for i in range(4)] + [(9, " ".join([*words[:100], "changed", *words[101:]]))])
