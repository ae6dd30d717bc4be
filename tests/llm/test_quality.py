import random
import re
from collections import Counter

from bidlens.llm.quality import common_words, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, at = Counter(grams), set()
    for i, g in enumerate(grams):
        if times[g] > 1:
            at |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 50 or 100 * len(at) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(at), failed


def test_counts_match_a_plain_count(spark):
    r = random.Random(1)
    plain = " ".join(r.choice("the of and to in is that for wind river stone green".split()) + "," * (i % 9 == 0) for i in range(300))
    texts = [None, "", " \t\n\x0b\x0c\r", "a b", "a a a", "a b c a b c", "x#*$%&|<>\n\nx\nx\n x", "é 漢字 🙂 b", plain, (plain + "\n") * 3, "a " * 5000]
    texts += [" ".join(r.choice("abcde") for _ in range(r.randint(3, 400))) for _ in range(40)]
    df = spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {x.doc_id: x for x in judge_quality(df).collect()}
    for i, t in enumerate(texts):
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) == expected(t), repr(t)[:80]
        assert not (x.base_failed and x.kept)
    assert judge_quality(df.limit(0)).count() == 0


def test_unusual_text_is_rejected_and_usual_text_kept(spark):
    r = random.Random(2)
    common, rare = "the of and to in is that for".split(), ["".join(r.choice("abcdefghijk") for _ in range(6)) for _ in range(900)]
    usual = [" ".join(r.choice(common if r.random() < 0.3 else rare) for _ in range(200)) + "." for _ in range(30)]
    shouted = " ".join(w.upper() + "!!" for w in usual[0].split())
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*usual, shouted])], "doc_id long, text string, lang string")
    kept = {x.doc_id: x.kept for x in judge_quality(df).collect()}
    assert [i for i, k in kept.items() if not k] == [30]


def test_common_words_come_from_the_corpus_in_any_script(spark):
    r = random.Random(3)
    common = {"en": "the of and to in is for at".split(), "ru": "и в не на что он как это".split(), "zh": "的 了 在 是 我 他 有 这".split()}
    letters = {"en": "abcdefghijk", "ru": "абвгдежзикл", "zh": "山水火木金土日月天地人"}

    def text(lang, share=0.4):
        return " ".join(r.choice(common[lang]) if r.random() < share else "".join(r.choice(letters[lang]) for _ in range(7)) for _ in range(200))

    rows = [(i, text(lang), lang) for i, lang in enumerate([*common] * 20)]
    # Text of another language than the row says, and texts without a language.
    rows += [(91, text("zh"), "ru"), (92, text("en"), None), (93, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    times = {x: Counter() for x in [*common, None]}
    for _, body, lang in rows:
        times[lang].update(w.lower() for w in WORD.findall(body or "") if len(w) <= 5)
    assert common_words(df) == {x: sorted(n, key=lambda w: (-n[w], w.encode()))[:8] for x, n in times.items()}
    got = {x.doc_id: x for x in judge_quality(df).collect()}
    # The characters of 91 are letters outside ASCII as well, so its words tell.
    assert got[91].word_distance > 2 * max(got[i].word_distance for i in range(60))
    assert all(got[i].kept for i in range(60)) and not got[93].kept


def test_windows_whose_hashes_agree_in_part(spark):
    # With so many windows, some differ only in the bits that hold their positions.
    r = random.Random(4)
    words = [str(r.randrange(700)) for _ in range(400_000)]
    df = spark.createDataFrame([(1, " ".join(words), "en")], "doc_id long, text string, lang string")
    assert judge_quality(df).first().n_repeat_words == expected(" ".join(words))[4]
