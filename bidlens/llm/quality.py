"""Document quality rules: length, repetition and divergence from the language's usual text.

Every document is summarised by counts, then two histograms are compared
with the reference of its language:

* *character classes*: lower case, upper case, digits, letters outside
  ASCII, sentence punctuation, everything else;
* *common words*: how often each of the language's most frequent short words
  occurs, plus one class for all other words.

The common words of each language are counted over the whole corpus.  A
reference is the mean histogram of the language's documents that pass the base
rules.  The comparison is the
Jensen-Shannon distance (0: same distribution, 1: nothing in common).  Short
texts give noisy histograms, so each distance counts only from a minimum
number of words on.

Everything is column expressions: one pass over the texts counts short words,
one writes a narrow table of counts, one aggregation makes a row for each
language, and one join brings it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root

# Characters that part words, beside the space.
WORD_GAPS = "\t\n\x0b\x0c\r"

# Common words: this many for each language, of so many letters at most.
COMMON_WORDS, COMMON_LETTERS = 8, 5
# A language with a smaller share of the corpus's short words shares the words of texts without a language.
MIN_LANGUAGE_SHARE = 0.001
# Each pattern is removed from what the ones before it left over.
CHAR_CLASSES = {
    "lower": "[a-z]+",
    "upper": "[A-Z]+",
    "digit": "[0-9]+",
    "letter": r"\p{L}+",
    "stop": r"""[.,;:'"\-]+""",
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Too far by characters alone, or by characters and common words together.
MAX_CHAR_DISTANCE = 0.25
MAX_BOTH_DISTANCES = (0.15, 0.25)
MIN_WORDS_FOR_CHARS = 50
MIN_WORDS_FOR_COMMON = 100


def _repeated_words(words: Column, n: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in ``words``.

    Windows are hashed to 64 bits.  The low bits of each hash make room for
    the window's position, so one sort of plain longs brings windows together
    that are equal in the high bits and still tells where they are.  If some
    of these differ in the low bits, they are sorted again by whole hashes.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(n - 2, F.lit(0)),
    )
    # Room for the positions of 16 million words, or of as many as an array can hold.
    low = F.when(n < 1 << 24, F.lit((1 << 24) - 1)).otherwise(F.lit((1 << 31) - 1)).cast("long")

    def beside_equal(keys: Column, part) -> Column:
        return F.filter(keys, lambda k, i: (part(k) == part(F.get(keys, i + 1))) | (part(k) == part(F.get(keys, i - 1))))

    def positions(hashes: Column, alike: Column) -> Column:
        at = lambda k: k.bitwiseAND(low)
        whole = lambda k: F.get(hashes, at(k).cast("int"))
        kinds = lambda values: F.size(F.array_distinct(values))
        by_hash = F.sort_array(F.transform(alike, lambda k: F.struct(whole(k).alias("h"), at(k).alias("at"))))
        same = _let(by_hash, lambda ks: beside_equal(ks, lambda k: k["h"]))
        return F.sort_array(
            F.when(kinds(F.transform(alike, lambda k: k - at(k))) == kinds(F.transform(alike, whole)), F.transform(alike, at))
            .otherwise(F.transform(same, lambda k: k["at"]))
        )

    def covered(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: h - h.bitwiseAND(low) + i))
        alike = _let(keys, lambda ks: beside_equal(ks, lambda k: k - k.bitwiseAND(low)))
        # Each repeated window adds the words up to the next one's start, three at most.
        return _let(_let(alike, lambda ks: positions(hashes, ks)), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda a, b: a + b,
        ))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spaced(text: Column) -> Column:
    """``text`` with a space for each character that parts words."""
    # Plain replacements and a one-character split avoid regular expressions on the whole text.
    for gap in WORD_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return text


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str | None, list[str]]:
    """The most frequent short words of each language, by language.

    The entry of None is for texts without a language and languages with under
    a thousandth of all short words, so there are at most a thousand others.
    Only words of letters count; ties go to the first word by spelling.
    """
    each = docs.select(F.col(lang).cast("string").alias("lang"), F.explode(F.split(_spaced(F.col(text)), " ")).alias("word"))
    counts = (
        each.filter(F.length("word").between(1, COMMON_LETTERS)).groupBy("lang", "word").agg(F.count("*").alias("n"))
        .filter(F.col("word").rlike(r"^\p{L}+$")).groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n")).checkpoint()
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    large = [r.lang for r in counts.filter("lang is not null").groupBy("lang").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_LANGUAGE_SHARE * total).collect()]
    group = F.when(F.col("lang").isin(large), F.col("lang"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (
        counts.groupBy(group.alias("lang"), "word").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= COMMON_WORDS).orderBy("lang", "place").collect()
    )
    words = {None: []} | {x: [] for x in large}
    for r in top:
        words[r.lang].append(r.word)
    return words


def text_counts(docs: DataFrame, words: dict[str | None, list[str]], text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the text, with the counts that the rules read.

    A null text counts as empty.  Adds ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, a ``chars`` array (one
    count for each class), ``word_lang`` (the language whose common ``words``
    count; null for those of None) and a ``common`` array (one for each word).
    Columns of these names in ``docs`` are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "word_lang", "common"]
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.drop(*[c for c in names if c != text]).withColumn("_text", body).withColumn("_spaced", _spaced(F.col("_text"))).withColumn(
        "_words", F.filter(F.split("_spaced", " "), lambda w: w != "")
    ).withColumn("_solid", F.replace(F.col("_spaced"), F.lit(" "), F.lit("")))
    left, steps = F.col("_solid"), []
    for i, pattern in enumerate(CHAR_CLASSES.values()):
        out = out.withColumn(f"_left{i}", F.regexp_replace(left, pattern, ""))
        steps.append(F.length(left) - F.length(f"_left{i}"))
        left = F.col(f"_left{i}")
    own = F.lit(None).cast("string")
    listed = F.array(*map(F.lit, words[None])).cast("array<string>")
    named = {k: v for k, v in words.items() if k is not None}
    if named:
        table = F.create_map(*[x for k, v in named.items() for x in (F.lit(k), F.array(*map(F.lit, v)).cast("array<string>"))])
        own = F.when(F.col(lang).cast("string").isin(list(named)), F.col(lang).cast("string"))
        listed = F.coalesce(F.try_element_at(table, own), listed)
    # Each word stands between its own two spaces, so equal neighbours are all found.
    out = out.withColumn("word_lang", own).withColumn("_listed", listed)
    found = F.filter(
        F.transform(F.filter("_words", lambda w: F.length(w) <= COMMON_LETTERS), F.lower), lambda w: F.array_contains("_listed", w)
    )
    out = out.withColumn("_common", F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" ")))
    word = [F.get("_listed", F.lit(i)) for i in range(COMMON_WORDS)]
    times = [
        F.coalesce((F.length("_common") - F.length(F.replace(F.col("_common"), F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2), F.lit(0.0))
        for w in word
    ]
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words")
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length("_solid").cast("long"),
        "n_symbols": F.length(F.regexp_replace("_solid", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words"), n).cast("long"),
        "chars": F.array(*steps, F.length(left)).cast("array<double>"),
        "common": F.array(*times).cast("array<double>"),
    })
    return out.drop(text, *[c for c in out.columns if c.startswith("_")])


def _share(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, base 2."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(counts: DataFrame, lang: str = "lang") -> DataFrame:
    """Mean histograms of the documents that pass the base rules, a row for each language.

    The row of null is for documents without a language, or of one that has no
    passing document: characters of all languages together, and words of the
    documents that have no common words of their own language.
    """
    good = counts.filter(~F.col("base_failed"))
    size = {"char_share": len(CHAR_CLASSES) + 1, "word_share": COMMON_WORDS + 1}
    means = [F.avg(F.get(c, F.lit(i))).alias(f"{c}{i}") for c, n in size.items() for i in range(n)]
    whole = good.select(F.lit(None).cast("string").alias("_lang"), "char_share", F.when(F.col("word_lang").isNull(), F.col("word_share")).alias("word_share"))
    each = good.filter(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("_lang"), "char_share", F.when(F.col("word_lang").isNotNull(), F.col("word_share")).alias("word_share"))
    return whole.unionByName(each).groupBy("_lang").agg(*means).select(
        "_lang", *[F.when(F.col(f"{c}0").isNotNull(), F.array(*[f"{c}{i}" for i in range(n)])).alias(f"_{c}") for c, n in size.items()]
    )


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the text, with its counts, both distances and the verdicts.

    ``base_failed``: under 50 words, or over half of the words in repeated
    3-word windows.  ``kept``: the base rules hold and the histograms are
    not too far from the language's.  Each input row gives one row; null and
    empty texts have no words and fail.  The counts are written to the
    checkpoint folder once, so the texts are read twice in all.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs, common_words(docs, text, lang), text, lang)
    n = F.col("n_words")
    counts = counts.withColumns({
        "base_failed": (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n),
        "char_share": _share(F.col("chars"), F.col("word_chars")),
        "word_share": _let(_share(F.col("common"), n), lambda s: F.concat(
            s, F.array(F.greatest(1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))
        )),
    }).checkpoint()
    refs = language_references(counts, lang)
    own = refs.filter(F.col("_lang").isNotNull())
    every = refs.filter(F.col("_lang").isNull()).select(*[F.col(f"_{c}").alias(f"_all_{c}") for c in ("char_share", "word_share")])
    far = lambda c: F.coalesce(_distance(F.col(c), F.coalesce(f"_{c}", f"_all_{c}")), F.lit(0.0))
    out = counts.join(own, counts[lang].cast("string") == own["_lang"], "left").join(F.broadcast(every), how="left")
    out = out.withColumns({"char_distance": far("char_share"), "word_distance": far("word_share")})
    odd = ((n >= MIN_WORDS_FOR_CHARS) & (F.col("char_distance") > MAX_CHAR_DISTANCE)) | (
        (n >= MIN_WORDS_FOR_COMMON)
        & (F.col("char_distance") > MAX_BOTH_DISTANCES[0])
        & (F.col("word_distance") > MAX_BOTH_DISTANCES[1])
    )
    return out.withColumn("kept", ~F.col("base_failed") & ~odd).drop(
        "chars", "common", "char_share", "word_share", "word_lang", *[c for c in out.columns if c.startswith("_")]
    )
