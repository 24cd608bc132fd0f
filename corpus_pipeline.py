"""From raw documents to training tokens, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame; ``run`` writes each stage's result to the shared checkpoint folder and reads
it back for the next, so a lost executor never costs more than the stage at work. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.byte_bpe import VOCABULARY_FILE, encode_texts, read_ranks
from tickerlens.llm.decontamination import find_contamination
from tickerlens.llm.labelled import with_score
from tickerlens.llm.ngram_join import similar_texts
from tickerlens.llm.personal_data import find_personal_data, redact
from tickerlens.llm.toxicity import TOXIC_FROM, fit_toxicity
from tickerlens.llm.words import stored


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` as its text and one column of all others, so that no name clashes with what a stage adds."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("others"), "text")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made by ``_set_aside``."""
    return rows.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(with_score(_set_aside(docs), model.score).where(F.col("score") < TOXIC_FROM), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Where ids are NULL or repeated, rows are numbered instead, and the one with
    the smallest number stays.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    number = F.col("doc_id") if rows == ids else F.monotonically_increasing_id()
    numbered = docs.select(F.struct("*").alias("document"), "text", number.cast("long").alias("number"))
    if rows != ids:
        numbered = stored(numbered, "numbered-documents")  # numbers could change if they were made again
    kept = similar_texts(numbered, "number", "text").where("number = class_id").select("number")
    return numbered.join(kept, "number", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = find_contamination(_set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _restored(found.where("n_hit = 0"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs.select(F.struct("*").alias("document"), "text"), "document")
    text = redact(F.col("document")["text"], F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select([new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts, by the vocabulary in the folder that TOKENIZER_DIR names."""
    entries = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encode_texts(docs, entries).select("doc_id", "lang", "source", "token_ids", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
