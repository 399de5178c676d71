"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built from labelled text. A document is cut into
phrases, each the longest stretch that occurs somewhere in the language's labelled text.
A text in the same language needs few long phrases, any other text needs many short ones.
``phrases * log2(size of the labelled text) / characters`` estimates the cross entropy, and
the language with the smallest estimate wins.

The automata are stored as one dense transition table, so many documents are parsed in
lockstep with array operations. Documents are parsed in blocks of ``BLOCK`` characters that
each start a new phrase; every character of every document is parsed.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.training_split import held_out
from ledgerline.session import read_table

UNDETERMINED = "und"
BLOCK = 512
# Character classes below the alphabet: padding, anything but a letter, letters outside it.
PAD, GAP, OTHER = 0, 1, 2


class LanguageModel(NamedTuple):
    """languages; class of every code point; transitions of all automata, each entry
    ``2 * next row offset + 1 if a phrase ended``; start offsets; log2 of the text sizes."""

    languages: list[str]
    classes: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = links[p]
        if p != -1:
            q = moves[p][c]
            if lengths[q] == lengths[p] + 1:
                links[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
                links[q] = links[new] = copy
        last = new
    return moves


def symbols_of(text: str, classes: np.ndarray) -> np.ndarray:
    """Character classes of a lower-cased text; runs of non-letters count as one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    found = classes[points]
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = (found[1:] != GAP) | (found[:-1] != GAP)
    return found[keep]


def fit(texts: dict[str, list[str]], sample_chars: int = 40_000, max_alphabet: int = 120) -> LanguageModel:
    """Builds the automata from labelled texts, using ``sample_chars`` characters a language.

    Letters beyond the ``max_alphabet`` most frequent ones share one class.
    """
    languages = sorted(k for k, v in texts.items() if any(v))
    joined = {k: "\n".join(texts[k])[:sample_chars].lower() for k in languages}
    counts = Counter(c for t in joined.values() for c in t if c.isalpha())
    alphabet = sorted(sorted(counts), key=lambda c: -counts[c])[:max_alphabet]
    classes = np.full(0x110000, GAP, dtype=np.uint8)
    for i in range(0x110000):
        if chr(i).isalpha():
            classes[i] = OTHER
    for i, c in enumerate(alphabet):
        classes[ord(c)] = 3 + i
    width = 3 + len(alphabet)
    tables, starts, bits, base = [], [], [], 0
    for k in languages:
        symbols = symbols_of(joined[k], classes)
        moves = suffix_automaton([s for s in symbols.tolist() if s != OTHER])
        table = np.full((len(moves), width), -1, dtype=np.int64)
        for state, out in enumerate(moves):
            table[state, list(out)] = [base + v * width for v in out.values()]
        restart = np.where(table[0] >= 0, table[0], base)
        table = np.where(table >= 0, 2 * table, 2 * restart + 1)
        table[:, PAD] = 2 * (base + np.arange(len(moves)) * width)
        tables.append(table.astype(np.int32).ravel())
        starts.append(base)
        bits.append(math.log2(len(symbols) + 2))
        base += table.size
    return LanguageModel(languages, classes, np.concatenate(tables) if tables else np.zeros(0, np.int32),
                         np.array(starts, dtype=np.int32), np.array(bits))


def phrase_counts(blocks: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each language needs for each row of ``blocks``."""
    state = np.repeat(model.starts[:, None], len(blocks), axis=1)
    ended = np.ones_like(state)
    for column in np.ascontiguousarray(blocks.T):
        state += column
        step = model.steps[state]
        ended += step & 1
        state = step >> 1
    return ended


def entropies(texts: list[str | None], model: LanguageModel, lanes: int = 4096) -> np.ndarray:
    """Bits per character of each text under each language; NaN where there is no letter."""
    out = np.full((len(texts), len(model.languages)), np.nan)
    if not model.languages:
        return out
    waiting: list[tuple[int, np.ndarray]] = []
    size = 0

    def parse() -> None:
        rows = [-(-len(s) // BLOCK) for _, s in waiting]
        blocks = np.zeros((sum(rows), BLOCK), dtype=np.uint8)
        flat, at = blocks.ravel(), 0
        for (_, s), n in zip(waiting, rows):
            flat[at: at + len(s)] = s
            at += n * BLOCK
        ended = np.concatenate([phrase_counts(blocks[i: i + lanes], model) for i in range(0, len(blocks), lanes)], axis=1)
        first = np.concatenate([[0], np.cumsum(rows)[:-1]])
        totals = np.add.reduceat(ended, first, axis=1)
        for k, (i, s) in enumerate(waiting):
            out[i] = totals[:, k] * model.bits / len(s)
        waiting.clear()

    for i, text in enumerate(texts):
        symbols = symbols_of(text, model.classes) if text else np.zeros(0, np.uint8)
        if (symbols != GAP).any():
            waiting.append((i, symbols))
            size += -(-len(symbols) // BLOCK)
            if size >= lanes:
                parse()
                size = 0
    if waiting:
        parse()
    return out


def learn(docs: DataFrame, sample_docs: int = 64, sample_chars: int = 40_000) -> LanguageModel:
    """Fits a model on labelled documents (doc_id, text, lang).

    The sample is bounded: at most ``sample_docs`` whole documents a language, picked by a
    hash of the id and shorter ones first, and of those ``sample_chars`` characters. Rows
    that are held out, unlabelled or without text are not used.
    """
    order = [F.length("text") > sample_chars // 10, F.xxhash64("doc_id"), F.xxhash64("text")]
    rows = (
        docs.select("doc_id", "text", "lang")
        .where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("place") <= sample_docs)
        .select("lang", "place", F.substring("text", 1, sample_chars).alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: r["place"]):
        texts.setdefault(r["lang"], []).append(r["text"])
    return fit(texts, sample_chars)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``language`` struct<lang: string, score: double> to documents with a ``text``.

    A text that is null or has no letter gets ``und`` and 0. The score is the relative
    distance of the best language to the next (1 if the model knows one language only);
    equal estimates go to the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pd.Series) -> pd.DataFrame:
        m = shared.value
        bits = entropies(text.tolist(), m)
        known = ~np.isnan(bits).any(axis=1) if m.languages else np.zeros(len(bits), bool)
        lang = np.full(len(bits), UNDETERMINED, dtype=object)
        score = np.zeros(len(bits))
        if known.any():
            ranked = np.sort(bits[known], axis=1)
            lang[known] = np.array(m.languages, dtype=object)[bits[known].argmin(axis=1)]
            score[known] = 1 - ranked[:, 0] / ranked[:, 1] if len(m.languages) > 1 else 1.0
        return pd.DataFrame({"lang": lang, "score": score})

    return docs.withColumn("language", F.pandas_udf(predict, "lang string, score double")("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
