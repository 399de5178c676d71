"""Cleans the documents table for language-model training, in five stages.

Each stage takes the documents that the one before it kept. The stages return the columns
of the documents table; the last one returns token ids. Stages are written as Parquet and
read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, language_id, simhash, substring_dedup
from ledgerline.llm.storage import stored
from ledgerline.session import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text beside the whole row, so that no other column can clash with added ones."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without any letter, whose language can't be told.

    Where no document is labelled, no language is known and all documents with a letter stay.
    Null ids and repeated rows stay as they are.
    """
    model = language_id.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_packed(docs), model)
    return found.where(F.col("language.lang") != language_id.UNDETERMINED).select("_row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies; of repeated rows, one.

    A row with a null id only stays if no document with an id is near it.
    """
    return simhash.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds, and drops documents with nothing left.

    Rows with a null id stay whole, and rows that share an id don't cut each other.
    """
    cut = substring_dedup.drop_repeated_passages(_packed(docs), keep_space=True).where(
        "kept.n_removed < kept.n_words or kept.n_words = 0"
    )
    text = F.col("kept.text")
    new = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(
        F.when(F.col("kept.n_removed") > 0, new[c]).otherwise(F.col("_row")[c]).alias(c) if c in new else F.col("_row")[c].alias(c)
        for c in docs.columns
    ))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question; rows with a null id stay."""
    leaked = decontamination.leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return bpe.encoded_documents(docs, bpe.word_tokenizer())


STAGES = [
    ("language", with_known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
