"""From raw documents to packed token sequences for training a language model.

Each stage takes the documents that the one before it kept and passes its own
on with the same columns; the last returns where each piece of text is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.common import stored
from pitchside.llm.decontamination import drop_contaminated
from pitchside.llm.near_duplicates import drop_near_duplicates
from pitchside.llm.packing import pack_documents, ranks_path
from pitchside.llm.personal_data import mask_personal_data
from pitchside.llm.quality_rules import fit_quality_model, keep_ordinary_documents
from pitchside.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents."""
    return keep_ordinary_documents(docs, fit_quality_model(docs, read_table(spark, tables, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts into token sequences."""
    return pack_documents(docs, ranks_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each stored before the next begins."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
