"""Toxicity scores from weak supervision.

*Voters.*  Words and word stems that occur far more often in documents
labelled toxic than in the others become lexicon voters: the frequent ones one
each, the rarer ones together with others that are about as frequent, so that
none is left out.  A voter fires on a document with such a word.  Two pattern
voters look for shouting and for repeated exclamation marks.

*Labelled rows.*  Training reads a sample of at most about ``COUNT_ROWS`` rows of
either label, chosen from the labels alone.  Their keys are sent to where the
texts are, so no text is shuffled however large the corpus is.

*Label model.*  A generative model explains the votes by a hidden toxic or
clean class: each voter has its own firing rate in either class, and voters
that fire together more than the classes explain share one vote, so that a
family of correlated words does not count several times.  Expectation
maximisation estimates the rates; no label is read in this step beyond the
share of toxic rows it starts from.

*Classifier.*  A logistic regression on the votes learns the posterior
labels and scores every text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.tables import stored

STEM = 4
# A voter's term is this much of the time in toxic documents (both kinds being
# as many), and in so many toxic texts that are no copies of each other.
MIN_PRECISION, MIN_TOXIC_TEXTS = 0.98, 4
# Terms with a voter of their own; the others share one with those of similar frequency.
OWN_VOTER = 500
# Labelled rows of either label that terms are counted on, and rows that fit the label model and the classifier.
COUNT_ROWS, FIT_ROWS = 100_000, 20_000
SAME_VOTE = 0.8
FLAG_FROM = 0.3

EDGES = re.compile(r"^\W+|\W+$")
PATTERNS = {"shouting": re.compile(r"(?:\b[A-Z]{4,}\b\W+){3}"), "exclaiming": re.compile(r"!{3,}")}


def text_terms(text: str | None) -> set[str]:
    """Different lower-case words of a text, and their stems marked by an asterisk."""
    words = {EDGES.sub("", w) if not w.isalpha() else w for w in set((text or "").lower().split())}
    words.discard("")
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def text_print(terms: set[str]) -> int:
    """The smallest hash of a text's terms: near copies mostly share it."""
    return min(map(xxhash.xxh3_64_intdigest, terms), default=0) >> 1


def find_voters(labelled: DataFrame) -> dict[str, int]:
    """Terms that mark toxic documents, from ``text`` and ``toxic``, with the number of toxic texts that each is in."""
    def terms(batches):
        for rows in batches:
            times: dict[str, list[int]] = {}
            for text, toxic in zip(rows["text"], rows["toxic"]):
                for t in text_terms(text):
                    times.setdefault(t, [0, 0])[int(toxic)] += 1
            yield pd.DataFrame({"term": list(times), "clean": [n[0] for n in times.values()], "toxic": [n[1] for n in times.values()]})

    counts = labelled.mapInPandas(terms, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    if not total["t"] or total["t"] == total["n"]:
        return {}
    # Rates within each class, so the labels' own balance does not matter.
    in_toxic, in_clean = F.col("toxic") / total["t"], F.col("clean") / (total["n"] - total["t"])
    telling = counts.filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (in_toxic / (in_toxic + in_clean) >= MIN_PRECISION))
    shared = labelled.sparkSession.sparkContext.broadcast({r["term"] for r in telling.select("term").collect()})

    def texts(batches):
        for rows in batches:
            found = []
            for text in rows["text"]:
                own = text_terms(text)
                found += [(t, text_print(own)) for t in own & shared.value]
            yield pd.DataFrame(found, columns=["term", "print"])

    # A word that only copies of a few texts have tells those texts, not toxic ones.
    per_term = labelled.filter("toxic = 1").mapInPandas(texts, "term string, print long").groupBy("term").agg(F.count_distinct("print").alias("texts"))
    return {r["term"]: r["texts"] for r in per_term.filter(F.col("texts") >= MIN_TOXIC_TEXTS).collect()}


class Voters:
    """The lexicon terms and patterns that may vote on a text."""

    def __init__(self, terms: dict[str, int]):
        order = sorted(terms, key=lambda t: (-terms[t], t))
        self.index = {t: i for i, t in enumerate(order[:OWN_VOTER])}
        for t in order[OWN_VOTER:]:
            self.index[t] = OWN_VOTER + terms[order[OWN_VOTER]].bit_length() - terms[t].bit_length()
        self.lexicon = max(self.index.values(), default=-1) + 1
        self.size = self.lexicon + len(PATTERNS)

    def fired(self, text: str | None) -> list[int]:
        """Numbers of the voters that fire on ``text``."""
        found = {self.index[t] for t in text_terms(text) & self.index.keys()}
        return [*found] + [self.lexicon + i for i, p in enumerate(PATTERNS.values()) if p.search(text or "")]

    def matrix(self, fired) -> np.ndarray:
        out = np.zeros((len(fired), self.size), np.float32)
        for row, at in zip(out, fired):
            row[at] = 1
        return out


class ToxicityModel:
    """Voters with their label model and the classifier trained on its posteriors."""

    def __init__(self, voters: Voters, fired: list[list[int]], toxic_share: float):
        self.voters, self.lexicon = voters, voters.lexicon
        votes = voters.matrix(fired)
        self.groups = self._correlated(votes)
        posterior = self._label(self._grouped(votes), toxic_share)
        self.weights = self._classify(self._features(votes), posterior)

    def _correlated(self, votes: np.ndarray) -> np.ndarray:
        """Group number of each voter: those that nearly always fire together share one."""
        centred = votes - votes.mean(0)
        norm = np.sqrt((centred**2).sum(0)) + 1e-9
        alike = (centred.T @ centred) / norm[:, None] / norm > SAME_VOTE
        group = np.arange(self.voters.size)
        for i in range(self.voters.size):
            group[i] = group[np.argmax(alike[i, : i + 1])] if alike[i, : i + 1].any() else i
        return np.unique(group, return_inverse=True)[1]

    def _grouped(self, votes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(votes), self.groups.max() + 1), np.float32)
        for voter, g in enumerate(self.groups):
            np.maximum(out[:, g], votes[:, voter], out=out[:, g])
        return out

    def _label(self, votes: np.ndarray, share: float) -> np.ndarray:
        """Probability of the toxic class for each row, by expectation maximisation."""
        lexicon = np.isin(np.arange(votes.shape[1]), self.groups[: self.lexicon])
        p = np.where(votes[:, lexicon].any(1), 0.9, 0.01)
        for _ in range(30):
            toxic = (p @ votes + 0.1) / (p.sum() + 1)
            clean = ((1 - p) @ votes + 0.001) / ((1 - p).sum() + 1)
            odds = np.log(share / (1 - share)) + votes @ np.log(toxic / clean) + (1 - votes) @ np.log((1 - toxic) / (1 - clean))
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return p

    def _features(self, votes: np.ndarray) -> np.ndarray:
        grouped = self._grouped(votes)
        fired = np.minimum(votes[:, : self.lexicon].sum(1, keepdims=True), 5)
        return np.concatenate([grouped, fired, np.ones((len(votes), 1), np.float32)], 1)

    @staticmethod
    def _classify(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        w = np.zeros(x.shape[1])
        ridge = np.full(len(w), 1.0)
        ridge[-1] = 1e-3
        for _ in range(25):  # Newton steps of a ridge-penalised logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (labels - p) - ridge * w)
            w += np.clip(step, -2, 2)
        return w

    def score(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._features(self.voters.matrix([self.voters.fired(t) for t in texts])) @ self.weights, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str) -> DataFrame:
    """``text, toxic, order`` of about ``COUNT_ROWS`` rows of either label, or all if there are fewer.

    Of a document with several labels, toxic counts.  ``order`` spreads evenly
    from 0 to 1.
    """
    marks = labels.filter(F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    order = (F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1 << 40)) / float(1 << 40)).alias("order")
    share = F.when(F.col("toxic") == 1, COUNT_ROWS / counts.get(1, 1)).otherwise(COUNT_ROWS / counts.get(0, 1))
    chosen = marks.select(key, "toxic", order).filter(F.col("order") < share)
    return stored(docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).filter("text is not null").select("text", "toxic", "order"), "labelled")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel | None:
    """A model from the documents that ``labels`` marks toxic (1) or not (0); None without such marks."""
    labelled = labelled_sample(docs, labels, key, text)
    terms = find_voters(labelled)
    if not terms:
        return None
    # The sample has more toxic rows than the corpus; the model learns from the labels' own balance.
    share = labels.filter(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    voters = Voters(terms)

    def vote(batches):
        for rows in batches:
            yield pd.DataFrame({"fired": [voters.fired(t) for t in rows["text"]]})

    # Only the voters' numbers travel to the driver, not the texts.
    fit = labelled.filter(F.col("order") < FIT_ROWS / max(labelled.count(), 1))
    return ToxicityModel(voters, [r["fired"] for r in fit.select("text").mapInPandas(vote, "fired array<int>").collect()], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``score`` (0 to 1) and ``predicted`` (1 from ``FLAG_FROM`` on), one row for each row.

    Null and empty texts get the score of a text without votes; without a
    model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for rows in batches:
            out = rows[list(keep)].copy()
            out["score"] = shared.value.score(rows["text"]) if shared.value and len(rows) else 0.0
            out["predicted"] = (out["score"] >= FLAG_FROM).astype("int32")
            yield out

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col(text).alias("text")).mapInPandas(score, f"{fields}, score double, predicted int")
