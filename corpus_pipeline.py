"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it as Parquet to the
shared checkpoint folder and hands the written rows to the next stage. All stages but the last
return the columns of the documents they were given:

1. quality: documents that the quality classifier rejects go;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents with passages of the benchmark go;
4. secrets: passwords, keys and tokens in the texts are replaced, the documents stay;
5. packing: the remaining texts become training sequences, one row per piece with its token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm.decontamination import drop_contaminated
from freightlens.llm.frames import read_table
from freightlens.llm.packing import pack_documents
from freightlens.llm.quality import drop_low_quality
from freightlens.llm.secrets import redact_secrets
from freightlens.llm.simhash import drop_near_duplicates
from freightlens.session import shared_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, does not reject."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which benchmark passages make up less than one word in twenty."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed training sequences: one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    out = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
