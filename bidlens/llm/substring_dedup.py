"""Passages that repeat across documents, found by every run of 20 words.

Each run of 20 words is hashed and dealt to tasks by ranges of the hash.  A
task knows all documents that have a run, so it tells where each run occurs
first, by document id, and which later occurrences repeat it.  Neighbouring
runs that repeat neighbouring places make one passage, so a passage of 20
words or more is found from its first word to its last.

Near copies are found by the same runs: texts of 50 words or more whose 5-word
shingles have a Jaccard similarity of 0.75 share 20 words in a row somewhere,
because every change between shared runs costs several shingles.  Changed words
between two repeated stretches belong to the passage if the whole, from one
stretch to the other, is as similar as that.

Each passage stays where it occurs first, and its other occurrences are the
removals.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.shingles import WIDTH, mixed, word_hashes

RUN_WORDS, SIMILARITY = 20, 0.75
# Runs of one range of hashes, about; a task sorts that many.
RANGE_RUNS = 1_500_000
# Texts hashed at once.
SLICE_TEXTS = 1000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def run_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each ``RUN_WORDS`` words in a row, as differences of one running sum."""
    n = len(words) - RUN_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    powers = lambda base, k: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(k - 1, base, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)])
    return mixed(mixed((sums[RUN_WORDS:] - sums[:n]) * powers(_INVERSE, n)))


def _blobs(columns: dict[str, tuple[np.ndarray, str]], group: np.ndarray, groups: int, name: str) -> pd.DataFrame:
    """A row for each group that occurs, with its part of every column as bytes."""
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    used = np.flatnonzero(np.diff(bounds))
    out = {name: used.astype(np.int32)}
    for column, (values, kind) in columns.items():
        values = values[order].astype(kind)
        out[column] = [values[bounds[g] : bounds[g + 1]].tobytes() for g in used]
    return pd.DataFrame(out)


def _whole(rows: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), kind)


def _repeated_runs(docs: DataFrame, ranges: int) -> DataFrame:
    """``bucket`` of documents with their repeated runs: document, start, and where the run occurs first."""
    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):  # bounds the memory that the hashes take
                rows = batch.iloc[at : at + SLICE_TEXTS]
                words = [word_hashes(x) for x in rows["text"]]
                sizes = np.array([len(w) for w in words])
                h = run_hashes(np.concatenate(words))
                doc = np.repeat(np.arange(len(words)), sizes)[: len(h)]
                start = np.arange(len(h)) - (np.cumsum(sizes) - sizes)[doc]
                inside = start + RUN_WORDS <= sizes[doc]
                h, doc, start = h[inside], doc[inside], start[inside]
                yield _blobs({
                    # 48 bits tell the runs of a range apart.  Halves of little variety compress well.
                    "hashes": (h & np.uint64(0xFFFFFFFF), "<u4"), "more": (h >> np.uint64(32) & np.uint64(0xFFFF), "<u2"),
                    "docs": (rows["doc_id"].to_numpy(np.int64)[doc], "<i8"), "low": (start & 0xFFFF, "<u2"), "high": (start >> 16, "<u2"),
                }, ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64), ranges, "range")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key = _whole(rows, "hashes", "<u4") | _whole(rows, "more", "<u2").astype(np.uint64) << np.uint64(32)
        order = np.argsort(key)
        new = np.concatenate([[True], np.diff(key[order]) != 0])
        several = ~(new & np.append(new[1:], True))
        at = order[several]
        doc, key = _whole(rows, "docs", "<i8")[at], key[at]
        start = _whole(rows, "low", "<u2")[at] | _whole(rows, "high", "<u2")[at].astype(np.int64) << 16
        order = np.lexsort([start, doc, key])
        doc, start, key = doc[order], start[order], key[order]
        first = np.flatnonzero(np.concatenate([[True], np.diff(key) != 0])[: len(key)])
        first = np.repeat(first, np.diff(np.append(first, len(key))))
        later = doc > doc[first]
        first = first[later]
        return _blobs(
            {"docs": (doc[later], "<i8"), "starts": (start[later], "<i4"), "kept_in": (doc[first], "<i8"), "kept_at": (start[first], "<i4")},
            (mixed(doc[later].view(np.uint64)) % np.uint64(ranges)).astype(np.int64), ranges, "bucket",
        )

    dealt = docs.mapInPandas(deal, "range int, hashes binary, more binary, docs binary, low binary, high binary")
    return dealt.groupBy("range").applyInPandas(compare, "bucket int, docs binary, starts binary, kept_in binary, kept_at binary")


def join_stretches(doc: np.ndarray, start: np.ndarray, end: np.ndarray, kept_in: np.ndarray, kept_at: np.ndarray) -> np.ndarray:
    """Whether each stretch belongs to one passage with the next, changed words between them included.

    Stretches are equal words in ``doc`` and ``kept_in``, sorted by both and by
    ``start``.  With ``s`` shared shingles and ``a`` and ``b`` others on the two
    sides, the similarity is enough if ``(1 - SIMILARITY) * s >= SIMILARITY * (a + b)``.
    So each stretch adds to a sum and each gap takes from it, and a gap is
    inside a passage if the best sums up to it and from it on outweigh it.
    """
    gain = (1 - SIMILARITY) * (end - start - WIDTH + 1)
    gap, kept_gap = start[1:] - end[:-1], kept_at[1:] - (kept_at + end - start)[:-1]
    cost = SIMILARITY * (np.maximum(gap, 0) + np.maximum(kept_gap, 0) + 2 * (WIDTH - 1))
    apart = (doc[1:] != doc[:-1]) | (kept_in[1:] != kept_in[:-1]) | (kept_gap <= -RUN_WORDS)
    cost = np.where(apart, np.inf, cost)

    def best(gain, cost):
        out, now = [], 0.0
        for g, c in zip(gain.tolist(), [np.inf, *cost.tolist()]):
            now = g + max(0.0, now - c)
            out.append(now)
        return np.array(out)

    return best(gain, cost)[:-1] + best(gain[::-1], cost[::-1])[::-1][1:] >= cost


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, kept_in``: passages (in words) that an earlier document has too.

    ``docs`` holds ``doc_id`` and ``text``; rows with a null in either are left
    out, and rows that share an id count as one document.  ``kept_in`` is the
    document where the passage occurs first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def passages(rows: pd.DataFrame) -> pd.DataFrame:
        doc, start = _whole(rows, "docs", "<i8"), _whole(rows, "starts", "<i4").astype(np.int64)
        kept_in, kept_at = _whole(rows, "kept_in", "<i8"), _whole(rows, "kept_at", "<i4").astype(np.int64)
        # Runs on one diagonal are next to each other in both documents.
        order = np.lexsort([start, kept_at - start, kept_in, doc])
        doc, start, kept_in, kept_at = doc[order], start[order], kept_in[order], kept_at[order]
        same = lambda x, step: x[1:] == x[:-1] + step
        new = np.flatnonzero(np.concatenate([[True], ~(same(doc, 0) & same(kept_in, 0) & same(start, 1) & same(kept_at, 1))]))
        end = start[np.append(new[1:], len(start)) - 1] + RUN_WORDS
        doc, start, kept_in, kept_at = doc[new], start[new], kept_in[new], kept_at[new]
        order = np.lexsort([start, kept_in, doc])
        doc, start, end, kept_in, kept_at = doc[order], start[order], end[order], kept_in[order], kept_at[order]
        first = np.flatnonzero(np.concatenate([[True], ~join_stretches(doc, start, end, kept_in, kept_at)]))
        return pd.DataFrame({"doc_id": doc[first], "start": start[first], "end": np.maximum.reduceat(end, first), "kept_in": kept_in[first]})

    # A word takes about six bytes.
    runs = _repeated_runs(docs, int(chars // (6 * RANGE_RUNS)) + 8)
    return runs.groupBy("bucket").applyInPandas(passages, "doc_id long, start int, end int, kept_in long")


def removals(passages: DataFrame) -> DataFrame:
    """``doc_id, spans, kept_in, n_words``: each document's repeated passages merged into spans of words."""
    # An empty list has no last element to look at; ``get`` gives null for it.
    last = lambda out: F.get(out, F.size(out) - 1)
    merge = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda out, s: F.when(
            last(out)["end"] >= s["start"],
            F.concat(F.slice(out, F.lit(1), F.greatest(F.size(out) - 1, F.lit(0))),
                     F.array(F.struct(last(out)["start"].alias("start"), F.greatest(last(out)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(out, F.array(s))),
    )
    grouped = passages.groupBy("doc_id").agg(merge.alias("spans"), F.array_sort(F.collect_set("kept_in")).alias("kept_in"))
    return grouped.withColumn("n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their repeated passages cut out of ``text``; all rows and other columns stay."""
    spans = removals(repeated_passages(docs)).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    @F.pandas_udf(T.StringType())
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, spans):
            if text is None or spans is None:
                return text
            words = [m.span() for m in WORD.finditer(text)]
            out, at = [], 0
            for s in spans:
                if s["end"] <= len(words):
                    out.append(text[at : words[s["start"]][0]])
                    at = words[s["end"] - 1][1]
            return "".join(out) + text[at:]

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    starts = F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", starts))).select(*docs.columns)
