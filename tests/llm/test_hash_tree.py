"""The tree of hashes over documents, against a plain version that builds it level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from margincraft.llm.hash_tree import folded, prove_documents, record_hash

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _plain_root(rows):
    leaves = defaultdict(list)
    for row in rows:
        leaves[row[2]].append(((row[0] is not None, row[0] or 0), _leaf(row)))
    languages = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    return _top([_top([leaf for _, leaf in sorted(leaves[lang])]) for lang in languages])


def _rows(languages):
    return [(i, "s", lang, i * 3, f"text {i} é", "own") for lang, ids in languages.items() for i in ids]


@pytest.mark.parametrize(
    "rows",
    [
        _rows({"en": range(700), "de": range(1000, 1257), None: range(2000, 2003), "": [3000], "é": [3001]}),
        _rows({"en": range(300)}),
        _rows({"en": [5]}),
        # made up for the test: nulls in every column, an empty and a long text, repeated rows and ids
        [(None, None, None, None, None, None), (1, "s", "en", 1, "", ""), (2, "s", "en", 9, "ab " * 400_000, "")]
        + [(3, "s", "en", 1, "same", "")] * 5 + [(3, "s", "en", 1, "other", "")],
    ],
)
def test_every_document_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proven = prove_documents(docs, keep=("tree",)).withColumn("reached", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(proven) == len(rows) and {r.tree for r in proven} == {r[5] for r in rows}
    assert {r.leaf for r in proven} == {_leaf(r) for r in rows}
    assert {r.root for r in proven} == {r.reached for r in proven} == {_plain_root(rows)}


def test_a_changed_document_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(_rows({"en": range(20), "fr": range(20, 27)}), SCHEMA)
    received = record_hash("doc_id", "source", "lang", F.when(F.col("doc_id") == 7, 0).otherwise(F.col("n_chars")), "text")
    proven = prove_documents(docs.withColumn("received", received), keep=("received",))
    changed = proven.where(folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [7]


def test_no_documents(spark):
    assert prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []
