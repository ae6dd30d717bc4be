import random

from bidlens.llm.language import UNKNOWN, identify, train


def test_held_out_texts_go_to_their_language(spark):
    r = random.Random(8)
    parts = {"xx": ["tho", "ing", "er", "sh"], "yy": ["é", "eau", "oi", "que"], "zz": ["漢", "字", "語"]}
    text = lambda lang: " ".join("".join(r.choice(parts[lang]) for _ in range(3)) for _ in range(30)).upper()
    rows = lambda n: [(i, text(lang), lang) for i, lang in enumerate(list(parts) * n)]
    kinds = "doc_id long, text string, lang string"
    models = train(spark.createDataFrame([*rows(20), (900, None, "xx"), (901, "thing", None), (902, "", "zz")], kinds))
    asked = [*rows(10), (100, None, "xx"), (101, "", "xx"), (102, "12 !?", "xx")]
    got = {x.doc_id: x for x in identify(spark.createDataFrame(asked, kinds), models).collect()}
    assert {i: x.lang_pred for i, x in got.items()} == {i: lang if i < 100 else UNKNOWN for i, _, lang in asked}
    assert all(0 <= x.score <= 1 for x in got.values())
    assert train(spark.createDataFrame([], kinds)) is None
