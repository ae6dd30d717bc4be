import random

from bidlens.llm.toxicity import OWN_VOTER, Voters, score_toxicity, train


def test_held_out_texts(spark):
    # Stand-in insults, made up for this test.
    r = random.Random(9)
    words = ["".join(r.choice("abcdef") for _ in range(4)) for _ in range(80)]
    bad = ["zorgil", "quaxon", "vumpet"]
    def text(toxic):
        own = [r.choice(words) for _ in range(40)] + (r.sample(bad, 2) if toxic else [])
        r.shuffle(own)
        return " ".join(own)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 200] + [(900, 1), (901, None)], "doc_id long, toxic int")
    got = {x.doc_id: x.predicted for x in score_toxicity(docs, train(docs, labels)).collect()}
    assert got == {i: t for i, _, t in rows} | {900: 0, 901: 0}
    assert train(docs, labels.limit(0)) is None


def test_rare_toxic_words_and_copied_texts(spark):
    """Stand-in insults, made up for this test: one is in fewer than one of 200 toxic texts."""
    r = random.Random(10)
    words = ["".join(r.choice("abcdef") for _ in range(4)) for _ in range(300)]
    plain = lambda: r.choices(words, k=30)
    toxic = [plain() + ["zorgil"] for _ in range(1000)] + [plain() + ["blorfin"] for _ in range(4)]
    toxic += [[*words[:30], "innocent", "zorgil"]] * 50  # copies of one text do not make its other words toxic
    clean = [plain() for _ in range(1000)]
    rows = [(i, " ".join(t), int(i < len(toxic)), "x") for i, t in enumerate(toxic + clean)]
    docs = spark.createDataFrame([(i, t, s, s) for i, t, _, s in rows], "doc_id long, text string, order string, score string")
    labels = spark.createDataFrame([(i, t, s) for i, _, t, s in rows], "doc_id long, toxic int, text string")
    model = train(docs, labels)
    new = [(1, " ".join(plain() + ["Blorfin!"]), 1), (2, " ".join(plain() + ["innocent"]), 0), (3, " ".join(plain()), 0)]
    got = {x.doc_id: x.predicted for x in score_toxicity(spark.createDataFrame([x[:2] for x in new], "doc_id long, text string"), model).collect()}
    assert got == {i: t for i, _, t in new}


def test_many_rare_terms_share_voters():
    terms = {f"t{k}": 1 + 100_000 // (k + 1) for k in range(5000)}
    voters = Voters(terms)
    assert voters.index.keys() == terms.keys() and voters.lexicon < OWN_VOTER + 20
    assert len(set(list(voters.index.values())[:OWN_VOTER])) == OWN_VOTER
