"""From raw documents to training sequences.

Each stage takes all documents that the one before it kept:

1. quality rules: documents that the rules reject go;
2. quality classifier: documents that it rejects go;
3. near-duplicates: one document of each group stays;
4. source mix: sources are brought to their target weights, documents being left out
   or repeated;
5. packing: the documents are packed into fixed-length sequences.

The first four return the columns of the documents table, the last one a row for each
sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm.common import corpus_table, stored
from tickerflow.llm.mixing import mixed_documents
from tickerflow.llm.near_duplicates import keep_one_of_each
from tickerflow.llm.packing import pack_documents
from tickerflow.llm.quality_classifier import keep_accepted_documents
from tickerflow.llm.quality_rules import keep_good_documents


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The labels cover all documents; training uses those of documents still there."""
    return keep_accepted_documents(docs, corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
