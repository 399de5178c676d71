"""Toxicity scores from document labels by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a probability from
its words and their stems, and a document is toxic unless all its sentences are harmless (noisy-or):
``1 - prod(1 - p)``. Word weights are fitted to the document labels through that formula,
so the gradient goes to the sentences that explain a label. The same sentence scores then
locate the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.training_split import held_out
from ledgerline.session import read_table

SENTENCE_END = re.compile(r"(?<=[.!?\n])\s+|\n")
WORDS = re.compile(r"[^\W\d_]+").findall
STEM = 5


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float


def signs(sentence: str) -> set[str]:
    """The words of a lower-cased sentence and the stems of longer words.

    A stem is the first ``STEM`` letters and a hyphen, so words count together whatever their
    ending. A stem that several words of the sentence share has a second entry.
    """
    words = WORDS(sentence)
    stems = Counter(w[:STEM] + "-" for w in words if len(w) > STEM)
    return {*words, *stems, *(f"{stem}2" for stem, n in stems.items() if n > 1)}


def _noisy_or(logits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities and, per document, the log of the chance that none is toxic."""
    p = 1 / (1 + np.exp(-logits))
    return p, np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), starts)


def fit(texts: list[str], labels: list[int], min_docs: int = 3, steps: int = 300, decay: float = 2e-4) -> ToxicityModel:
    """Fits the weights of words and stems by gradient steps (Adam) on the labels' log-likelihood.

    Only words and stems of at least ``min_docs`` documents get a weight. Both classes count equally.
    With one class only, the model gives its share everywhere.
    """
    toxic = np.array(labels, dtype=float)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel({}, 20.0 if len(toxic) and toxic[0] else -20.0)
    bags = [[signs(s) for s in SENTENCE_END.split(t.lower()) if s] or [set()] for t in texts]
    seen = Counter(w for bag in bags for w in set().union(*bag))
    names = sorted(w for w, n in seen.items() if n >= min_docs)
    index = {w: i for i, w in enumerate(names)}
    sentence, word, starts, n = [], [], [], 0
    for bag in bags:
        starts.append(n)
        for s in bag:
            found = [index[w] for w in s if w in index]
            word += found
            sentence += [n] * len(found)
            n += 1
    word, sentence, starts = np.array(word, int), np.array(sentence, int), np.array(starts)
    owner = np.repeat(np.arange(len(bags)), np.diff(np.append(starts, n)))
    balance = np.where(toxic > 0, len(toxic) / 2 / toxic.sum(), len(toxic) / 2 / (len(toxic) - toxic.sum()))
    theta = np.zeros(len(names) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[-1] + np.bincount(sentence, theta[word], n)
        p, harmless = _noisy_or(logits, starts)
        clean = np.exp(harmless)
        # d loss / d logit of a sentence: p where the label is 0, -p * clean / (1 - clean) where it is 1.
        pull = balance * np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = p * pull[owner]
        gradient = np.append(np.bincount(word, slope[sentence], len(names)), slope.sum()) / len(toxic)
        gradient[:-1] += decay * np.sign(theta[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({w: float(v) for w, v in zip(names, theta) if abs(v) > 0.3}, float(theta[-1]))


def sentence_scores(text: str, model: ToxicityModel) -> list[tuple[str, float]]:
    """Every sentence of a text with the probability that it is toxic."""
    out = []
    for s in SENTENCE_END.split(text):
        known = [model.weights[w] for w in signs(s.lower()) if w in model.weights]
        out.append((s, 1 / (1 + math.exp(-max(-50.0, min(50.0, model.bias + sum(known)))))))
    return out


def document_score(text: str | None, model: ToxicityModel) -> float:
    """The chance that at least one sentence is toxic; an empty text is one empty sentence."""
    harmless = sum(math.log1p(-min(p, 1 - 1e-12)) for _, p in sentence_scores(text or "", model))
    return -math.expm1(harmless)


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = 4_000, text_chars: int = 50_000) -> ToxicityModel:
    """Fits a model on labelled documents that are not held out.

    The sample is bounded: at most ``sample_docs`` documents of either class, picked by a
    hash of the id, with short documents first, and ``text_chars`` characters of each. A document
    with several labels counts as toxic if one of them says so.
    """
    marks = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lengths = docs.select("doc_id", F.length("text").alias("size")).join(marks.where("toxic is not null"), "doc_id")
    # A limit behind a sort is taken in every task first, so no task sorts a whole class.
    harmless, toxic = (
        lengths.where(kind).orderBy(F.col("size") > 4_000, F.xxhash64("doc_id"), "size").limit(sample_docs)
        for kind in ("toxic = 0", "toxic <> 0")
    )
    picked = harmless.union(toxic).select("doc_id", "toxic").distinct()
    texts = docs.select("doc_id", F.left("text", F.lit(text_chars)).alias("text"))
    rows = texts.join(F.broadcast(picked), "doc_id").select("text", "toxic").collect()
    rows.sort(key=lambda r: (r["text"] or "", r["toxic"]))
    return fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` struct<score: double, worst: string> to documents with a ``text``.

    ``worst`` is the sentence with the highest probability, if that is at least one half.
    Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        out = []
        for text in texts:
            sentence, p = max(sentence_scores(text or "", m), key=lambda s: s[1])
            out.append((document_score(text, m), sentence if p >= 0.5 else None))
        return pd.DataFrame(out, columns=["score", "worst"])

    return docs.withColumn("toxicity", F.pandas_udf(compute, "score double, worst string")("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, learn(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity.worst").alias("worst_sentence"),
    )
