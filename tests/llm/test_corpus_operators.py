"""Operators that compare documents, against brute force on the same rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from margincraft.llm.components import connected_components
from margincraft.llm.line_runs import drop_shared_lines
from margincraft.llm.sequence_packing import pack_documents, plan_packing
from margincraft.llm.simhash_links import cells, near_duplicate_groups, near_links, segment_points, simhash
from margincraft.llm.tokenizer_files import tokenizer_file
from margincraft.llm.weighted_sampling import compare_with_next, fingerprints, likeness

from .conftest import PROSE


def test_likeness_estimates_generalised_jaccard():
    words = [f"w{i}" for i in range(900)]
    a, b = " ".join(words[:600]), " ".join(words[:300] + words[600:])
    prints = fingerprints(pa.array([a, b, a, None, "", PROSE * 40, PROSE * 60]))
    assert abs(likeness(prints[:1], prints[1:2])[0] - 1 / 3) < 0.13
    assert (prints[0] == prints[2]).all() and (prints[3] == prints[4]).all()
    assert abs(likeness(prints[5:6], prints[6:7])[0] - 2 / 3) < 0.15


def test_each_document_meets_the_next(corpus, odd_rows):
    rows = [r for r in odd_rows if r[0] != 10] + [(i, f"{PROSE} {i}") for i in range(20, 60)]
    found = {r.doc_id: r for r in compare_with_next(corpus(rows), 2).collect()}
    ordered = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        assert found[doc_id].edited == text[: len(text) - third] + after[:third]
        assert found[doc_id].n_chars == len(text)
    assert compare_with_next(corpus([])).count() == 0 and compare_with_next(corpus(odd_rows[:1])).count() == 1


def test_simhash_uses_the_usual_hash(spark):
    text = "One two  THREE"
    plain = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert simhash(text) == plain % (1 << 64) and simhash(" \n") == 0


def _groups(prints, ids):
    """Smallest id of each fingerprint's component, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ one) <= 3):
            root[max(find(i), find(j))] = min(find(i), find(j))
    smallest = defaultdict(list)
    for i, doc_id in enumerate(ids):
        smallest[find(i)].append(doc_id)
    return [min((x for x in smallest[find(i)] if x is not None), default=None) for i in range(len(prints))]


def test_near_fingerprints_share_a_cell():
    random = np.random.default_rng(8)
    one = random.integers(0, 1 << 63, 5000, dtype=np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << random.integers(0, 64, len(one), dtype=np.uint64)
    assert (cells(one) == cells(other)).any(axis=1).all()
    far = one[::-1]

    def counts(prints):
        return np.stack([np.bitwise_count(prints >> np.uint64(at) & np.uint64(3)) for at in range(0, 64, 2)], axis=1).astype(int)

    assert (np.bitwise_count(segment_points(one) ^ segment_points(far)) == abs(counts(one) - counts(far)).sum(axis=1)).all()


def test_fingerprints_match_a_plain_count(corpus, odd_rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    texts = [text for _, text in odd_rows] + ["Two words", "One TWO\x0bthree\u00a0four  five\x1csix", "İ ß A B a b a b"]
    assert [simhash(text or "") for text in texts] == [plain(text) for text in texts]


def test_near_fingerprints_are_linked(spark):
    random = np.random.default_rng(4)
    center = random.integers(0, 1 << 63, 300, dtype=np.uint64)
    crowd = np.repeat(center[0], 3000) ^ (np.uint64(1) << random.integers(0, 64, 3000, dtype=np.uint64)) ^ (
        np.uint64(1) << random.integers(0, 64, 3000, dtype=np.uint64)
    )
    near = center ^ np.uint64(0b10101)
    prints = np.unique(np.concatenate([center, crowd, near]))
    frame = spark.createDataFrame(pa.table({"fingerprint": prints.view(np.int64)}))
    roots = {r.node: r.root for r in connected_components(near_links(frame)).collect()}
    expected = _groups(prints, list(range(len(prints))))
    found = defaultdict(set)
    for i, p in enumerate(prints.view(np.int64).tolist()):
        found[roots.get(p, p)].add(expected[i])
    assert all(len(groups) == 1 for groups in found.values()) and len(found) == len(set(expected))


def test_near_duplicate_groups(corpus, odd_rows):
    docs = corpus(odd_rows + [(70, PROSE * 30 + " end"), (71, PROSE * 30 + " stop")])
    rows = near_duplicate_groups(docs).collect()
    prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    assert [r.component_id for r in rows] == _groups(prints, [r.doc_id for r in rows])
    assert len(rows) == docs.count() and near_duplicate_groups(corpus([])).count() == 0


def test_one_row_of_each_group_stays(spark, corpus):
    other = "completely different words about rivers and mountains far away from any town"
    rows = [(None, PROSE), (None, PROSE), (3, other), (3, other), (5, "a text of its own"), (5, other), (None, "one more")]
    kept = drop_near_duplicates(spark, corpus(rows), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(PROSE, 0), (other, 3), ("a text of its own", 5), ("one more", 0)])


def test_shared_lines_stay_in_the_newest_document(corpus, odd_rows):
    line = "All of this text is free to use."
    rows = [(i, f"own line of document {i}\n  {line.upper() if i % 2 else line}\nshort\n") for i in range(20, 40)]
    kept = {r.doc_id: r for r in drop_shared_lines(corpus(rows + odd_rows[:5])).collect()}
    assert all(kept[i].text == f"own line of document {i}\nshort\n" and kept[i].n_dropped == 1 for i in range(20, 39))
    assert kept[39].text == rows[-1][1] and kept[39].n_lines == 4 and kept[39].row == "own"
    assert kept[1].text == "" and kept[1].n_lines == 1 and kept[4].text == PROSE
    assert drop_shared_lines(corpus([])).count() == 0


def test_shared_lines_match_a_plain_count(corpus, odd_rows):
    random.seed(5)
    lines = [f"{'  ' * (i % 3)}Line number {i} of twenty or more" for i in range(12)] + ["short", "", "\u00a0 twenty code points \u00a0", "É" * 20, "é" * 20]
    rows = [(i, "\n".join(random.choices(lines, k=random.randint(1, 6)))) for i in range(100, 130)] + odd_rows[:9]
    docs = {i: [(line, re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))) for line in (text or "").split("\n")] for i, text in rows}
    holders = defaultdict(set)
    for i, own in docs.items():
        for _, key in own:
            holders[key].add(i)
    clashing = corpus(rows).withColumnsRenamed({"row": "_id", "source": "lost"}).withColumn("kept", F.lit(7)).withColumn("line", F.lit(8))
    found = drop_shared_lines(clashing).collect()
    assert len(found) == len(rows)
    for r in found:
        stays = [line for line, key in docs[r.doc_id] if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(stays), len(docs[r.doc_id]), len(docs[r.doc_id]) - len(stays))
        assert (r["_id"], r["lost"], r["kept"], r["line"]) == ("own", "s", 7, 8)


def test_packing_is_gapless_and_whole(corpus, odd_rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = [r for r in odd_rows if r[0] != 10]
    packed = pack_documents(corpus(rows)).toPandas()
    for doc_id, text in rows:
        own = packed[packed.doc_id.isna() if doc_id is None else packed.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert own.start.tolist() == [2048 * i for i in range(len(own))]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert pack_documents(corpus([])).count() == 0


def test_plans_come_near_the_lower_bound():
    random.seed(3)
    counts = defaultdict(int)
    for _ in range(30000):
        counts[random.randint(1, 2048)] += 1
    plan = plan_packing(counts)
    assert (plan[:, 3] + plan[:, 2]).max() < 1.01 * sum(k * n for k, n in counts.items()) / 2048
    assert {k: int(plan[plan[:, 0] == k, 2].sum()) for k in counts} == counts
