"""Toxic passages by maximum-scoring segments.

Every word carries the log-odds of its stem between toxic and clean labelled
texts, smoothed by a Dirichlet prior; all other words lower the sum a little. A
linear scan finds every passage whose sum can't be raised by making it longer or
shorter. Extreme-value statistics tell how many passages of such a sum a clean
text of that length would show by chance, and this gives the score of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapflow.llm.common import boxed, staged
from swapflow.llm.shingles import mixed, shingle_sets

WORDS = re.compile(r"[^\W\d_]+")
STEM_CHARS = (6, 5, 4)
REMEMBERED_WORDS = 300_000
CHANCE_PEAK = 3.0
# Chance peaks of log-odds fall off by e for each unit; so many texts' worth of that is mixed into what was seen.
USUAL_PEAKS = 50
APART = 50
# Without evidence a text is most likely clean, however many of the labelled ones are toxic.
MOST_PRIOR = 0.1


def words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def stems(word: str) -> list[str]:
    """The word itself and its beginnings, most specific first."""
    return [word, *(word[:n] + "*" for n in STEM_CHARS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Scores of stems, what any other word takes off, and the chance statistics of clean texts."""

    scores: dict[str, float]
    drift: float = 0.01
    decay: float = 1.0
    density: float = 1.0
    prior: float = 0.0
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def word_scores(self, found: list[str]) -> list[float]:
        """One score for each word; 0 for words that aren't marked."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in set(found).difference(self.seen):
            self.seen[word] = next((self.scores[s] for s in stems(word) if s in self.scores), 0.0)
        return list(map(self.seen.__getitem__, found))

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]], float]:
        """The number of words, all maximal passages as first word, end and sum, and the evidence they give together.

        A word counts again only when it hasn't stood within the last ``APART`` words, so a
        repeated word adds nothing to its passage. Each candidate keeps the running sum before
        and after it, and the last candidate that began at a smaller sum. A new one joins
        earlier candidates as long as that raises the sum. Every link is followed once,
        so the time grows in proportion to the words. Repeated passages are all found,
        but count as evidence once.
        """
        found = words(text)
        scores = self.word_scores(found)
        open_: list[tuple[int, int, float, float, int]] = []
        total, last, met = 0.0, 0, {}
        for at, score in enumerate(scores) if any(scores) else ():
            if not score:
                continue
            before = met.get(found[at], -APART)
            met[found[at]] = at
            if at - before < APART:
                continue
            total -= self.drift * (at - last)
            last = at + 1
            start, before, total = at, total, total + score
            k = len(open_) - 1
            while True:
                while k >= 0 and open_[k][2] >= before:
                    k = open_[k][4]
                if k < 0 or open_[k][3] >= total:
                    break
                start, _, before, _, link = open_[k]
                del open_[k:]
                k = link
            open_.append((start, at + 1, before, total, k))
        passages = [(a, b, after - before) for a, b, before, after, _ in open_]
        distinct = {frozenset(w for w, s in zip(found[a:b], scores[a:b]) if s): value for a, b, value in reversed(passages)}
        chance = math.log(max(1.0, self.density * len(found)))
        return len(found), passages, sum(max(0.0, self.decay * value - chance) for value in distinct.values())

    def score(self, evidence: float) -> float:
        """Probability that a text is toxic, from what chance doesn't explain in its passages."""
        return self.prior / (self.prior + (1 - self.prior) * math.exp(-min(evidence, 500.0))) if self.prior else 0.0


def without_copies(texts: DataFrame, keys: int = 6) -> DataFrame:
    """The rows of ``doc_id, toxic, text`` that aren't near copies of one with a smaller id.

    Copies of one toxic text would make all its words look toxic. Two texts count as
    copies if one of ``keys`` min-hashes of their three-word shingles agrees.
    """

    @F.pandas_udf("array<bigint>")
    def smallest(column: pd.Series) -> pd.Series:
        salts = mixed(np.arange(1, keys + 1, dtype=np.uint64))[:, None]
        return pd.Series([mixed(found ^ salts).min(axis=1).view(np.int64).tolist() if len(found) else [] for found in shingle_sets(pa.array(column, pa.string()), 3)])

    rows = staged(texts.withColumn("keys", smallest("text")), "labelled")
    is_first = F.lit(True)
    for k in range(keys):
        key = F.get("keys", F.lit(k))
        is_first &= F.coalesce(F.min("doc_id").over(Window.partitionBy(key)) == F.col("doc_id"), F.lit(False)) | key.isNull()
    return rows.withColumn("is_first", is_first).where("is_first").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, max_stems: int = 5_000,
        prior_words: float = 500.0, least_z: float = 3.0, least_odds: float = 2.0) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are skipped and an id
    with several labels counts as toxic if one of them says so. A stem counts once
    for each document and is kept if its log-odds exceed ``least_z`` standard errors and,
    less two of them, ``least_odds``; the ``max_stems`` strongest ones at most. Without toxic labels every score is 0.
    """
    picked = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
    texts = staged(without_copies(labelled), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                counts[toxic].update({s for w in set(words(text)) for s in stems(w)})
        for toxic, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                                             ["stem", "toxic", "n"])

    by_class = lambda k: F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0))
    counts = staged(texts.mapInArrow(count, "stem string, toxic int, n bigint").groupBy("stem").agg(by_class(1).alias("bad"), by_class(0).alias("good")), "stem-counts")
    all_bad, all_good = counts.agg(F.sum("bad"), F.sum("good")).first()
    rows = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not all_bad or not all_good:
        return ToxicityModel({})
    prior = F.lit(0.5) + prior_words * (F.col("bad") + F.col("good")) / (all_bad + all_good)
    bad, good = F.col("bad") + prior, F.col("good") + prior
    odds = F.log(bad / (all_bad + prior_words - bad)) - F.log(good / (all_good + prior_words - good))
    error = F.sqrt(1 / bad + 1 / good)
    strong = counts.select("stem", "bad", (odds - 2 * error).alias("score"), (odds / error).alias("z")).where((F.col("z") >= least_z) & (F.col("score") > least_odds))
    # A beginning that stands for one word only says nothing about others.
    beginnings = F.array(*[F.when(F.length("stem") >= n, F.concat(F.substring("stem", 1, n), F.lit("*"))) for n in STEM_CHARS])
    leading = (counts.where(~F.endswith("stem", F.lit("*")) & (F.col("bad") > 1)).select(F.explode(beginnings).alias("stem"), "bad")
               .groupBy("stem").agg(F.max("bad").alias("most")))
    strong = strong.join(leading, "stem", "left").where(~F.endswith("stem", F.lit("*")) | (F.coalesce("most", F.lit(0)) <= F.col("bad") / 2))
    scores = {r["stem"]: r["score"] for r in strong.orderBy(F.desc("score"), "stem").limit(max_stems).collect()}
    model = ToxicityModel(scores, prior=min(MOST_PRIOR, rows[1] / (rows[0] + rows[1])))

    def peaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.segments(t) for t in batch["text"]]
            yield pd.DataFrame({"n": [n for n, _, _ in found], "peak": [max((s for _, _, s in p), default=0.0) for _, p, _ in found]})

    # The tail of the clean texts' peaks is exponential: its mean excess gives the decay, and how many reach it the density.
    clean = texts.where("toxic = 0").mapInPandas(peaks, "n bigint, peak double")
    excess = F.col("peak") - CHANCE_PEAK
    reached, above, n_words = clean.agg(F.count_if(excess >= 0), F.sum(F.when(excess >= 0, excess)), F.sum("n")).first()
    model.decay = (reached + USUAL_PEAKS) / ((above or 0.0) + USUAL_PEAKS)
    model.density = max(reached, 1) * math.exp(model.decay * CHANCE_PEAK) / max(n_words or 0, 1)
    model.seen.clear()
    return model


def judged(docs: DataFrame, model: ToxicityModel, least: float) -> Column:
    """The score of each text and, if it reaches ``least``, its toxic passages, as one struct."""

    @F.pandas_udf("score double, passages array<struct<first:int,end:int,sum:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [model.segments(t) for t in texts]
        scores = [model.score(evidence) for _, _, evidence in found]
        return pd.DataFrame({"score": scores, "passages": [passages if s >= least else [] for s, (_, passages, _) in zip(scores, found)]})

    return judge(F.coalesce(docs["text"], F.lit("")))


def score_documents(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """``doc_id, score`` (0 to 1), ``predicted`` and the toxic ``passages``, for every row of ``docs``.

    Passages are spans of words, from 0 and with exclusive ends. A null or empty
    text has none and gets the lowest score. Only ``text`` is looked at.
    """
    scored = docs.select("doc_id", judged(docs, model, least).alias("found"))
    return scored.select("doc_id", "found.score", (F.col("found.score") >= least).cast("int").alias("predicted"), "found.passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is below ``least``, with their own columns."""
    return docs.select(boxed(docs), judged(docs, model, least).alias("found")).where(F.col("found.score") < least).select("row.*")
