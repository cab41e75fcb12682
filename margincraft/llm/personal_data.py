"""Finding personal identifiers by known forms and by the contexts these stand in.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual forms are the seeds.
The words before them are patterns: one whose known followers are mostly of one kind also says what an
unusual number or address after it is.  What it finds supports further patterns, so patterns and
instances are scored in turn until nothing new is found.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.shared_tables import stored
from margincraft.llm.text_arrays import texts_of

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 5
MIN_SHARE = 0.8

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS_LIKE = re.compile(r"(?<!\S)\S+@\S+")
_NUMBER_LIKE = re.compile(r"(?<![\w.@+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![\w@])")
_WORD_BEFORE = re.compile(r"(\w+)[^\w\n]{0,3}$")


def _emails(text: str) -> list[tuple[int, int]]:
    """Each run of address characters before an @, with the domain after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            found.append((at - name, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()] if len(match) < 40 else []
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(index in KINDS, start, end) of identifiers in their usual forms, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m.groups()))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _unknown_forms(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that look like an address or a long number and touch no known identifier."""
    found = [m.span() for m in _ADDRESS_LIKE.finditer(text)] if "@" in text else []
    found += [m.span() for m in _NUMBER_LIKE.finditer(text)]
    taken, at, free = sorted((s, e) for _, s, e in known), 0, []
    covered = 0
    for start, end in sorted(found):
        while at < len(taken) and taken[at][0] < end:
            covered = max(covered, taken[at][1])
            at += 1
        if covered <= start:
            free.append((start, end))
    return free


_FOUND = "array<struct<kind:int,start:int,end:int,before:string,instance:string>>"
_ARROW_FOUND = pa.struct(
    [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()), ("instance", pa.string())]
)


def _found(text: str) -> list[dict]:
    known = known_forms(text)
    spans = [*known, *((-1, *span) for span in _unknown_forms(text, known))]
    out = []
    for kind, start, end in spans:
        word = _WORD_BEFORE.search(text[max(0, start - 40) : start])
        out.append(dict(kind=kind, start=start, end=end, before=word[1].lower() if word else None, instance=text[start:end].lower()))
    return out


def _patterns(followers: DataFrame, known: DataFrame, min_seeds: int, min_share: float) -> DataFrame:
    """(before, kind) of the words that introduce one kind, by ``followers`` (before, instance) and ``known`` (instance, kind).

    Known followers of the kind speak for it and those of other kinds against it.  A follower that is
    not known yet counts as the other words before it suggest, each by the kinds of its own known
    followers; without such words it says nothing.
    """
    kinds = range(len(KINDS))
    labelled = followers.join(known, "instance", "left")
    counts = labelled.where("kind IS NOT NULL").groupBy("before").agg(
        F.count("*").alias("n"), *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n{k}") for k in kinds)
    )
    open_ones = labelled.where("kind IS NULL").select("before", "instance").join(counts, "before")
    votes = open_ones.groupBy("instance").agg(F.count("*").alias("voters"), *(F.sum(F.col(f"n{k}") / F.col("n")).alias(f"v{k}") for k in kinds))
    others = open_ones.join(votes.where("voters > 1"), "instance")
    others = others.groupBy("before").agg(
        *(F.sum((F.col(f"v{k}") - F.col(f"n{k}") / F.col("n")) / (F.col("voters") - 1)).alias(f"w{k}") for k in kinds)
    )
    scored = counts.join(others, "before", "left")
    weights = [F.col(f"n{k}") + F.coalesce(f"w{k}", F.lit(0.0)) for k in kinds]
    most = F.greatest(*weights)
    kind = F.coalesce(*(F.when(weight == most, F.lit(k)) for k, weight in enumerate(weights)))
    seeds = F.coalesce(*(F.when(weight == most, F.col(f"n{k}")) for k, weight in enumerate(weights)))
    return scored.where((seeds >= min_seeds) & (most >= min_share * sum(weights[1:], weights[0]))).select("before", kind.alias("kind"))


def find_personal_data(docs: DataFrame, min_seeds: int = MIN_SEEDS, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs`` (doc_id, text).

    ``base`` are the identifiers in their usual forms, ``spans`` these and the ones that contexts
    revealed; both hold (kind, start, end), by kind and start, counted in code points with exclusive
    ends, ``kind`` being an index in KINDS.  A word is a pattern once at least ``min_seeds`` different
    known identifiers of one kind follow it and they are ``min_share`` of what is known about all that
    follow it, see ``_patterns``.
    Null and empty texts have no spans; repeated rows are searched each.
    """

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([_found(t.as_py()) for t in texts_of(texts)], pa.list_(_ARROW_FOUND))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), search("text").alias("found"))
    rows = stored(rows, "identifiers")
    each = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    unknown = each.where("kind < 0 AND before IS NOT NULL").drop("kind")
    known = each.where("kind >= 0").groupBy("instance").agg(F.min("kind").alias("kind"))
    revealed = None
    if not unknown.isEmpty():
        followers = stored(each.where("before IS NOT NULL").select("before", "instance").distinct(), "followers")
        # an address can only be an e-mail address, and a number never is one
        fits = (F.col("kind") == 0) == F.col("instance").contains("@")
        known = stored(known, "known")
        patterns = stored(_patterns(followers, known, min_seeds, min_share), "patterns")
        while True:
            found = followers.join(patterns, "before").where(fits).join(known, "instance", "left_anti")
            found = stored(found.groupBy("instance").agg(F.min("kind").alias("kind")), "found")
            if found.isEmpty():
                break
            known = known.unionByName(found)
            # what was a pattern once stays one, so that all it revealed is reported
            further = _patterns(followers, known, min_seeds, min_share).join(patterns, "before", "left_anti")
            patterns = stored(patterns.unionByName(further), "patterns")
        revealed = unknown.join(patterns, "before").where(fits)
    span = F.struct("kind", "start", "end")
    base = F.transform(F.filter("found", lambda f: f.kind >= 0), lambda f: F.struct(f.kind, f.start, f.end))
    rows = rows.select("doc_id", "row", base.cast("array<struct<kind:int,start:int,end:int>>").alias("base"))
    if revealed is None:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    more = revealed.groupBy("row").agg(F.collect_list(span).alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return rows.join(more, "row", "left").select("doc_id", "base", spans.alias("spans"))
