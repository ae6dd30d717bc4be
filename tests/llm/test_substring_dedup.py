import random

from bidlens.llm.substring_dedup import removals, repeated_passages, without_repeats


def made_up(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    text = lambda n: [word() for _ in range(n)]
    passage = text(60)
    rows = [(i, " ".join(text(r.randint(0, 80)) + (passage if i % 3 == 0 else []) + text(r.randint(0, 80)))) for i in range(30)]
    copy = list(passage)
    copy[30] = "changed"
    rows += [(100, " ".join(copy)), (101, None), (102, ""), (103, "a few words")]
    return spark.createDataFrame(rows, "doc_id long, text string"), " ".join(passage)


def test_every_copy_of_a_passage_is_found_and_nothing_else(spark):
    df, passage = made_up(spark)
    found = {x.doc_id: x for x in removals(repeated_passages(df)).collect()}
    assert set(found) - {100} == set(range(3, 30, 3))
    # A piece at the edge may hold a few words beside the passage.
    assert all(0 in x.kept_in and 20 <= x.n_words <= 70 for i, x in found.items() if i != 100)


def test_passages_are_found_from_end_to_end(spark):
    # Word lists made up for this test.
    p, q, r = ([f"{x}{i}" for i in range(60)] for x in "pqr")
    changed = [*q[:30], "other", *q[31:]]
    texts = [p, [*q, "end"], ["x", *p[:50], "y"], ["x", *changed, "y"], r, [*r[:20], "x", *p[5:25]], ["z", *p[10:29], "z"]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x.doc_id: ([tuple(s) for s in x.spans], x.kept_in) for x in removals(repeated_passages(df)).collect()}
    assert found == {2: ([(1, 51)], [0]), 3: ([(1, 61)], [1]), 5: ([(0, 20), (21, 41)], [0, 4])}


def test_near_copies_are_found_beside_unrelated_texts_with_the_same_phrase(spark):
    r = random.Random(8)
    text = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    phrase, rows = text(5), []
    for i in range(0, 200, 2):
        own = [*text(25), *phrase, *text(20)]
        edited = list(own)
        edited[r.randrange(50)] = "changed"
        rows += [(i, " ".join(own)), (i + 1, " ".join(edited))]
    found = {x.doc_id: x.kept_in for x in removals(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert found == {i + 1: [i] for i in range(0, 200, 2)}


def test_removal_keeps_the_first_copy_and_all_rows(spark):
    df, passage = made_up(spark)
    before, after = ({x.doc_id: x.text for x in d.collect()} for d in (df, without_repeats(df)))
    assert before.keys() == after.keys()
    for i, text in before.items():
        if i % 3 or i == 0 or i > 30:
            assert after[i] == text or i in (100, 102)
        else:
            assert passage not in after[i] and len(after[i]) < len(text)
    assert without_repeats(df.limit(0)).count() == 0
