"""Turn a table of raw documents into a training mix, stage by stage.

Each stage takes the session, the documents that the one before kept, and the folder of
tables, and returns documents with the same columns. ``run`` writes every stage to the
cluster's shared folder and reads it back, so a lost executor repeats one stage at most.
The last stage returns the mix: a row for each taken copy of a document, in training order,
with the columns ``mix_pass``, ``mix_words`` and ``mix_position``.

Documents without a letter, null and empty texts among them, go in the first stage. Of
repeated rows all but one go as near copies. A missing id, source or language is a value
like others. Further columns are kept, whatever their names. No documents give no mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import decontamination, language_id, line_dedup, mixing, ngram_join
from tagflow.llm.shared import written


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any language, and fill in missing languages."""
    found = language_id.identify(docs, language_id.learn_profiles(docs))
    language = F.col(found.columns[-2])
    return found.filter(language != language_id.UNKNOWN).withColumn("lang", F.coalesce("lang", language)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that three documents or more share from all but one of them."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies."""
    groups = ngram_join.near_duplicates(docs)
    copies = groups.filter("id <> component_id").select(F.col("id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source by its target weight and put the copies in training order."""
    return mixing.training_rows(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
