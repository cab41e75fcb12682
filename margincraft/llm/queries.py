"""Corpus reports over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function reads its whole table and returns one row per document, piece or page, with digests in
place of long results so that two runs can be compared.  The operators return the results themselves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margincraft.llm.byte_bpe import decode_ids, encode_texts
from margincraft.llm.language_rules import judge_documents
from margincraft.llm.line_runs import drop_shared_lines
from margincraft.llm.page_text import extract_main_text
from margincraft.llm.personal_data import KINDS as PERSONAL_KINDS
from margincraft.llm.personal_data import find_personal_data
from margincraft.llm.quality_model import fit_quality_model, score_quality
from margincraft.llm.secret_scan import find_secrets
from margincraft.llm.sequence_packing import pack_documents
from margincraft.llm.shared_tables import stored
from margincraft.llm.simhash_links import near_duplicate_groups
from margincraft.llm.vector_codes import PARTS, compress_vectors
from margincraft.llm.weighted_sampling import compare_with_next


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _listed(spans: Column, kind) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def _number_of(spans: str, kind: str | int) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    compared = compare_with_next(_documents(spark, source_dir))
    return compared.select(
        "doc_id", "n_chars", _digest(F.col("edited")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal identifiers in each document."""
    name = F.array(*map(F.lit, PERSONAL_KINDS))
    found = find_personal_data(_documents(spark, source_dir))
    counts = [_number_of("base", k).alias(f"n_{n}") for k, n in enumerate(PERSONAL_KINDS)]
    base, spans = (_listed(F.col(c), lambda s: name[s.kind]) for c in ("base", "spans"))
    return found.select("doc_id", *counts, _digest(base).alias("base_sha256"), spans.alias("spans"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(_documents(spark, source_dir)).withColumn("fingerprint", fingerprint)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of each document and whether it is kept."""
    judged = judge_documents(_documents(spark, source_dir))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return pack_documents(_documents(spark, source_dir))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the bytes they decode to."""
    encoded = decode_ids(encode_texts(_documents(spark, source_dir).select("doc_id", "text")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _digest(ids).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = find_secrets(_documents(spark, source_dir).select("doc_id", "text"))
    counts = [_number_of("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = _listed(F.filter("secrets", lambda s: s.kind != "random"), lambda s: s.kind)
    return found.select("doc_id", *counts, _digest(base).alias("base_sha256"), _listed(F.col("secrets"), lambda s: s.kind).alias("spans"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the documents is held out."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, and what remains."""
    kept = drop_shared_lines(_documents(spark, source_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of each vector, its error, and the error of all vectors with its label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    code = F.concat(*[F.lpad(F.lower(F.hex(F.col("codes")[part])), 2, "0") for part in range(PARTS)])
    coded = stored(coded.select("vec_id", code.alias("code"), "error", "label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.entries.ravel().tolist())).encode()).hexdigest()
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
