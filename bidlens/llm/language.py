"""Language identification with interpolated Kneser-Ney character models.

Every language gets a model of four letters in a row.  Text is lower-cased,
each run of characters that are no letters becomes one space, and letters
map to 63 symbols (a to z have their own, the others share the rest by a
hash of the code point), so an n-gram is a 24-bit number and a model has a
fixed largest size whatever the corpus.  N-grams are counted over all
training texts by Spark; the model keeps them as sorted arrays of hashes with
their log probabilities.

A text goes to the language with the lowest cross-entropy per character.
The score is calibrated on the models themselves: the cross-entropy that a
language's own training text has is known from its counts, and a text that is
far above it is rejected (``rejected``) though its best guess is still given.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, ORDER = 6, 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Bits per character above a language's own text at which a guess is rejected.
REJECT_ABOVE = 2.0
# Characters that count as independent evidence for the score.
EVIDENCE = 40


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for no letter, 1 to 26 for a to z, above for other letters."""
    points = np.arange(0x110000)
    letters = np.fromiter((0xD800 > p and chr(p).isalpha() or p > 0xDFFF and chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    table = np.where(letters, 27 + (points * 2654435761 >> 7) % 37, 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def _grams(texts) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts in a row, and where each text's begin (with the end)."""
    parts, sizes = [], []
    table = _symbols()
    for text in texts:
        s = table[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")]
        s = s[(s > 0) | np.concatenate([[False], s[:-1] > 0])] if len(s) else s  # one space after each word
        parts.append(np.concatenate([np.zeros(ORDER - 1, np.uint8), s]))
        sizes.append(len(s))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not starts[-1]:
        return np.zeros(0, np.uint32), starts
    joined = np.concatenate(parts).astype(np.uint32)
    code = joined[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        code |= joined[ORDER - 1 - k : len(joined) - k] << np.uint32(BITS * k)
    # What spans two texts is the padding's place: leave it out.
    keep = np.ones(len(joined), bool)
    at = np.cumsum([0, *[len(p) for p in parts]])[:-1]
    for k in range(ORDER - 1):
        keep[at + k] = False
    return code[keep[ORDER - 1 :]], starts


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in the language's texts.

    Rows with a null text or language are left out.
    """
    def count(batches):
        for rows in batches:
            for name, own in rows.groupby("lang"):
                # Slices of the batch bound the memory that long texts take.
                parts = [np.unique(_grams(own["text"].iloc[i : i + 500])[0], return_counts=True) for i in range(0, len(own), 500)]
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                times = np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
                yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": times})

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    return known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """One language's interpolated Kneser-Ney model over packed n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.orders = []
        counts = counts.astype(float)
        own, total = (grams, counts), counts.sum()
        for order in range(ORDER, 0, -1):
            # Sums for each context: all continuations, and how many different ones.
            contexts, where = np.unique(grams >> BITS, return_inverse=True)
            self.orders.append((grams, counts, contexts, np.bincount(where, counts), np.bincount(where)))
            # A shorter n-gram counts once for each different letter before it.
            grams, counts = np.unique(grams & ((1 << BITS * (order - 1)) - 1), return_counts=True)
            counts = counts.astype(float)
        #: Bits per character of the language's own training text.
        self.usual = float(-(own[1] * self.log2(own[0])).sum() / max(total, 1))

    def log2(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / (1 << BITS))
        for order in range(1, ORDER + 1):
            keys, counts, contexts, sums, kinds = self.orders[ORDER - order]
            g = grams & ((1 << BITS * order) - 1)
            i = np.minimum(np.searchsorted(keys, g), len(keys) - 1)
            c = np.where(keys[i] == g, counts[i], 0)
            j = np.minimum(np.searchsorted(contexts, g >> BITS), len(contexts) - 1)
            seen = contexts[j] == g >> BITS
            p = np.where(seen, (np.maximum(c - DISCOUNT, 0) + DISCOUNT * kinds[j] * p) / sums[j], p)
        return np.log2(p)


class LanguageModels:
    """All languages' log probabilities under one sorted array of n-gram hashes."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        by = {name: own.sort_values("gram") for name, own in counts.groupby("lang")}
        models = [KneserNey(by[x]["gram"].to_numpy(), by[x]["n"].to_numpy()) for x in self.langs]
        self.models = models
        self.keys = np.unique(counts["gram"].to_numpy()).astype(np.uint32)
        self.table = np.stack([m.log2(self.keys.astype(np.int64)) for m in models], 1).astype(np.float32)
        self.usual = np.array([m.usual for m in models])

    def entropies(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and its number of characters."""
        grams, starts = _grams(texts)
        sizes = np.diff(starts)
        bits = np.zeros((len(sizes), len(self.langs)))
        if len(grams):
            different, where = np.unique(grams, return_inverse=True)
            at = np.minimum(np.searchsorted(self.keys, different), len(self.keys) - 1)
            values = self.table[at]
            new = np.flatnonzero(self.keys[at] != different)
            if len(new):
                values[new] = np.stack([m.log2(different[new].astype(np.int64)) for m in self.models], 1)
            full = np.flatnonzero(sizes)
            for k in range(len(self.langs)):
                bits[full, k] = -np.add.reduceat(values[where, k], starts[full], dtype=np.float64) / sizes[full]
        return bits, sizes


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Models of every language in ``docs``; None when no row has both text and language.

    What reaches the driver is at most 2**24 n-gram counts for each language.
    """
    counts = count_grams(docs, text, lang).toPandas()
    return LanguageModels(counts) if len(counts) else None


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, one row for each row.

    Texts that are null or have no letter are ``und`` with score 0, as is
    every text when there are no models.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        models = shared.value
        for rows in batches:
            out = rows[list(keep)].copy()
            out["lang_pred"], out["score"], out["rejected"] = UNKNOWN, 0.0, True
            if models and len(rows):
                # Slices of the batch bound the memory that long texts take.
                found = [models.entropies(rows["text"].iloc[i : i + 500]) for i in range(0, len(rows), 500)]
                bits, sizes = np.concatenate([b for b, _ in found]), np.concatenate([n for _, n in found])
                best = bits.argmin(1)
                odds = np.exp2(-(bits - bits.min(1, keepdims=True)) * np.minimum(sizes, EVIDENCE)[:, None])
                some = sizes > 0
                out["lang_pred"] = np.where(some, np.array(models.langs, object)[best], UNKNOWN)
                out["score"] = np.where(some, 1 / odds.sum(1), 0.0)
                out["rejected"] = ~some | (bits.min(1) > models.usual[best] + REJECT_ABOVE)
            yield out

    rows = docs.select(*keep, F.col(text).alias("text"))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInPandas(predict, f"{fields}, lang_pred string, score double, rejected boolean")
