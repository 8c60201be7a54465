"""Toxic passages by maximum-scoring segments over token log-odds, calibrated by extreme-value statistics.

Training counts, for every term, the toxic and the clean documents that hold it. Its log-odds under a Dirichlet prior,
less their uncertainty, is its weight; a constant is taken off for every token, so that only dense runs of telling terms
score. One linear scan then finds all maximal-scoring passages of a text. How surprising a passage is in a clean text of
that length follows from extreme-value statistics, and a logistic curve turns the sum over passages into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import map_texts, read_documents
from churnlens.sources.tables import table_path
from churnlens.sources.workspace import cut_lineage

_WORD = re.compile(r"[^\W\d_]+")
#: Terms are whole words, ended by "$", and their beginnings of these lengths, which join inflected and compound forms.
STEM_LETTERS = (8, 6, 5)
#: Strength of the Dirichlet prior in documents, standard errors taken off a weight, and the least cost of any token.
PRIOR_DOCS, DOUBT, TOKEN_COST = 50.0, 1.5, 0.03
#: Terms below this weight do not count.
LEAST_WEIGHT = 0.5
#: Training reads about this many labelled documents at most, chosen by key hash; the model keeps this many terms at most.
TRAINING_DOCS, MODEL_TERMS = 30_000, 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of telling terms, the cost of any token, the decay rate of chance scores, and the logistic curve over the evidence.

    A word counts as its longest term in `weights`; terms of weight 0 keep harmless words from counting as a shorter one.
    """

    weights: dict[str, float]
    cost: float = TOKEN_COST
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """The significant passages in order, as (start, end, evidence), and the evidence of the text as a whole.

        A passage's evidence is its scaled score less the logarithm of the text's tokens: above 0, fewer than one passage
        like it is expected in a clean text of this length. The text's sums up how unexpected all its passages are.
        """
        weights, firsts, tokens, hits = self.weights, self.firsts, 0, []
        for word in _WORD.finditer(text):
            tokens += 1
            if word[0][:4].lower() in firsts:
                weight = next((weights[t] for t in terms_of(word[0].lower()) if t in weights), 0.0)
                if weight > self.cost:
                    hits.append((tokens, word.start(), word.end(), weight - self.cost))
        found = [(a, b, self.decay * s - math.log(tokens)) for a, b, s in maximal_segments(hits, self.cost)]
        return [p for p in found if p[2] > 0], math.log1p(sum(math.exp(min(p[2], 100.0)) for p in found))

    @cached_property
    def firsts(self) -> set[str]:
        """The first four letters of all terms; most words begin otherwise and need no further look."""
        return {t.rstrip("$")[:4] for t in self.weights}

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))


def terms_of(word: str) -> list[str]:
    """The terms of a word in lower case, longest first."""
    return [word + "$", *(word[:n] for n in STEM_LETTERS if len(word) >= n)]


def maximal_segments(hits: list[tuple[int, int, int, float]], cost: float = TOKEN_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of scored tokens (index, start, end, score > 0), where every token in
    between takes `cost` off. Linear time: a candidate joins earlier ones only where that raises its score, and each
    segment knows the last one that starts from a lower sum, so that none is passed twice."""
    kept: list[tuple[float, float, int, int, int]] = []  # running sum before and after, start, end, last lower one
    total, index = 0.0, 0
    for place, start, end, score in hits:
        total -= cost * (place - index - 1)
        index = place
        before, total = total, total + score
        lower = len(kept) - 1
        while lower >= 0 and kept[lower][0] >= before:
            lower = kept[lower][4]
        while lower >= 0 and kept[lower][1] < total:
            joined = lower
            before, _, start, _, lower = kept[joined]
            del kept[joined:]
        kept.append((before, total, start, end, lower))
    return [(a, b, after - before) for before, after, a, b, _ in kept]


def _fold(doc_id: Column) -> Column:
    """0, 1 or 2 by the key's checksum: weights are learned on 0, the curve on 2, and 1 is held out."""
    return F.crc32(doc_id.cast("string")) % 3


def _count_terms(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents, and clean tokens, per fold and term; a row with an empty term holds the totals."""
    schema = "fold bigint, term string, toxic bigint, clean bigint, tokens bigint"

    def batches(parts):
        for part in parts:
            counts = {}
            for text, label, fold in zip(*(c.to_pylist() for c in part.columns)):
                toxic, clean, tokens = counts.setdefault(fold, (Counter(), Counter(), Counter()))
                words = Counter(_WORD.findall((text or "").lower()))
                (toxic if label else clean).update({"", *(t for w in words for t in terms_of(w))})
                if not label:
                    tokens[""] += words.total()
                    for word, n in words.items():
                        for term in terms_of(word):
                            tokens[term] += n
            for fold, (toxic, clean, tokens) in counts.items():
                names = list(toxic | clean)
                columns = [[fold] * len(names), names, *([c[n] for n in names] for c in (toxic, clean, tokens))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fold", "term", "toxic", "clean", "tokens"])

    sums = [F.sum(c).alias(c) for c in ("toxic", "clean", "tokens")]
    return labelled.select("text", "toxic", "fold").mapInArrow(batches, schema).groupBy("fold", "term").agg(*sums)


def _learn_weights(counts: DataFrame) -> tuple[dict[str, float], float, float]:
    """The weights of telling terms, the cost of a token and the decay rate of chance scores, from counts per term.

    A weight is the term's log-odds under the prior less `DOUBT` standard errors, and at least `LEAST_WEIGHT`.
    """
    totals = counts.where("term = ''").first()
    if totals is None or not totals["toxic"] or not totals["clean"]:
        return {}, TOKEN_COST, 1.0
    toxic_docs, clean_docs = totals["toxic"], totals["clean"]
    share = (F.col("toxic") + F.col("clean")) / (toxic_docs + clean_docs) * PRIOR_DOCS
    in_toxic, in_clean = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(in_toxic / (toxic_docs + PRIOR_DOCS - in_toxic + 1)) - F.log(in_clean / (clean_docs + PRIOR_DOCS - in_clean + 1))
    weighed = counts.where("term <> ''").withColumn("weight", odds - DOUBT * F.sqrt(1 / in_toxic + 1 / in_clean))
    telling = F.col("weight") > LEAST_WEIGHT
    found = weighed.where(telling).orderBy(F.desc("weight"), "term").limit(MODEL_TERMS).select("term", "weight", "tokens")
    rows = found.collect()
    # Longer terms of the same beginning that clean documents hold, too.
    stems = F.broadcast(counts.sparkSession.createDataFrame([(r["term"],) for r in rows], "stem string"))
    longer = weighed.where(~telling & (F.col("clean") > F.col("toxic"))).withColumn(
        "stem", F.explode(F.array(*(F.when(F.length("term") > n, F.substring("term", 1, n)) for n in STEM_LETTERS)))
    )
    harmless = longer.join(stems, "stem").groupBy("term").agg(F.max("clean").alias("clean")).orderBy(F.desc("clean"), "term").limit(MODEL_TERMS).collect()
    weights = {r["term"]: 0.0 for r in harmless} | {r["term"]: r["weight"] for r in rows}
    return weights, *_chance_scores(np.array([r["weight"] for r in rows]), np.array([r["tokens"] for r in rows]), totals["tokens"])


def _chance_scores(weights: np.ndarray, tokens: np.ndarray, all_tokens: int) -> tuple[float, float]:
    """The cost of a token, at least twice what clean text scores by chance, so that its sums fall; and the rate at which its
    best score falls off, the positive root of E[exp(rate * score)] = 1."""
    if not len(weights):
        return TOKEN_COST, 1.0
    rates = (tokens + 0.5) / (all_tokens + 0.5 * len(tokens) + 1)
    cost = max(TOKEN_COST, 2 * float(rates @ weights))
    rest, low, high = max(0.0, 1 - rates.sum()), 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = rest * math.exp(-cost * middle) + float(np.sum(rates * np.exp(np.minimum(700, middle * (weights - cost)))))
        low, high = (middle, high) if mean < 1 else (low, middle)
    return cost, max(high, 1e-3)


def _fit_curve(evidence: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence over counted values, by Newton steps with a weak pull to 0."""
    x = np.stack([np.ones(len(evidence)), evidence], axis=1)
    beta, pull = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (count * (label - p)) - pull @ beta
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + pull, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fits a model on the labelled documents whose key is not held out.

    `labels` has `doc_id` and `toxic` (0 or 1; other values are ignored). About `training_docs` of them are read, chosen by
    key hash. Without labels of both classes every text gets the same score.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & (_fold(F.col("doc_id")) != 1)).select("doc_id", "toxic")
    part = min(1.0, training_docs / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * part)
    some = docs.where(chosen & (_fold(F.col("doc_id")) != 1)).select("doc_id", "text")
    labelled = some.join(usable.where(chosen), "doc_id").withColumn("fold", _fold(F.col("doc_id")))
    counts = cut_lineage(_count_terms(labelled))
    first = ToxicityModel(*_learn_weights(counts.where("fold = 0").drop("fold")))
    keyed = labelled.where("fold = 2").select(F.struct("doc_id", "toxic").alias("doc_id"), "text")
    evidence = F.round(F.least("evidence", F.lit(50.0)), 2).alias("evidence")
    binned = score_texts(keyed, first).groupBy(F.col("doc_id.toxic").alias("toxic"), evidence).count().collect()
    if not first.weights or not binned:
        return first
    curve = _fit_curve(*(np.array([float(r[c]) for r in binned]) for c in ("evidence", "toxic", "count")))
    # The curve comes from documents that the weights had not seen; now both folds sharpen the weights.
    both = counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "tokens")))
    return ToxicityModel(*_learn_weights(both), *curve)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: `doc_id`, `score` from 0 to 1, `evidence`, and `passages`, the toxic ones as (start, end,
    evidence) in code points. A NULL or empty text has no passages and the lowest score."""

    def work(texts: list[str]) -> dict[str, list]:
        found = [model.passages(t) for t in texts]
        evidence = [e for _, e in found]
        return {
            "score": [model.probability(e) for e in evidence],
            "evidence": evidence,
            "passages": [[{"start": a, "end": b, "evidence": e} for a, b, e in ps] for ps, _ in found],
        }

    return map_texts(docs, work, "score double, evidence double, passages array<struct<start: bigint, end: bigint, evidence: double>>")


def toxicity_scores(spark: SparkSession, source: str, reject_at: float = 0.7) -> DataFrame:
    """Trains on the labels in the folder `source` and scores every document: whether its key was held out of training, its
    score, whether the score reaches `reject_at`, and its toxic passages."""
    docs = read_documents(spark, source)
    model = train_toxicity(docs, spark.read.parquet(table_path(source, "labels")))
    return score_texts(docs, model).select(
        "doc_id", (_fold(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= reject_at).cast("int").alias("predicted"), "passages"
    )
