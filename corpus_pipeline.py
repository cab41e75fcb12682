"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source folder) and returns what the next one works on: the documents
that remain, with the columns of ``documents``, and in the end their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margincraft.llm.line_runs import drop_shared_lines
from margincraft.llm.quality_model import fit_quality_model, score_quality
from margincraft.llm.queries import held_out
from margincraft.llm.secret_scan import redact_secrets
from margincraft.llm.sequence_packing import pack_documents
from margincraft.llm.shared_tables import stored
from margincraft.llm.simhash_links import near_duplicate_groups

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length counted anew."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).where("score >= 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, except in the newest."""
    return _documents(drop_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group: that with the smallest doc_id, or any if none has one."""
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return rows.join(kept, "row_key", "left_semi").select(*COLUMNS)


def redact_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _documents(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``; each stage's result is written once."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
