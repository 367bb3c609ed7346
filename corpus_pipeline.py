"""From raw documents to training sequences, as stages that each read the last one's files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.quality import drop_low_quality, learn_rules
from roadwatch.llm.tables import stored
from roadwatch.llm.toxicity import drop_toxic, learn_lexicon
from roadwatch.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon finds toxic."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    return drop_low_quality(docs, learn_rules(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    extra = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048, and keep the tokens' ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("toxicity", keep_civil),
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
