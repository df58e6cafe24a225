"""Preparation of a document collection for training a language model.

Five stages, each on all documents that the one before has kept: documents
in no known language go, then exact copies, then near copies; sources are
mixed to their target weights, and the texts become token ids.  Each stage's
result is written as Parquet and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from itinera.llm.bpe import encode_texts, read_definition
from itinera.llm.exact_copies import drop_copies
from itinera.llm.language import reject_unreadable
from itinera.llm.mixture import mix
from itinera.llm.near_copies import drop_near_copies
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the collection's own labels teach."""
    return reject_unreadable(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return drop_near_copies(docs, words=5)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each document."""
    return encode_texts(docs, read_definition(spark))


STAGES: list[tuple[str, Stage]] = [
    ("language", readable),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the prepared collection in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), new_output_dir(spark, name.replace(" ", "-")))
    return docs
