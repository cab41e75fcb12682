"""Quality rules for documents, with a language model's perplexity as the last of them.

The model counts runs of four bytes in all texts of a language, each different run on its own, and smooths
them by modified Kneser-Ney.  Tasks look up the most frequent runs in memory; the others are joined.  Perplexity
is taken per letter, so signs between the letters add to it.  It is low for text that repeats itself and high for
text unlike the rest; what lies far outside the usual range of its language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.shared_tables import stored
from margincraft.llm.text_arrays import WORDS, TextBlock, mix, text_blocks, texts_of

ORDER = 4
SYMBOL_BITS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: How many interquartile ranges below the first and above the third quartile a language's texts may
#: lie.  Few good texts are far below.  Good texts of mixed languages lie as far above as most bad ones, so
#: there is more room above.  Short texts spread further: one of SHORT_WORDS words has the square root of
#: two times the room.
BELOW, ABOVE = 1.5, 6.0
SHORT_WORDS = 300
LEAST_RANGE = 0.02
COUNT_AT_ONCE = 1 << 23
#: How many runs each task holds in memory; rarer ones are joined.
AT_HAND = 1 << 21


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The run of ORDER bytes that ends at each byte, and whether it lies within one text."""
    symbols = block.data.astype(np.uint32)
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= symbols[:-back] << np.uint32(SYMBOL_BITS * back)
    whole = np.ones(len(grams), bool)
    for back in range(ORDER - 1):
        starts = block.offsets[:-1] + back
        whole[starts[starts < block.offsets[1:]]] = False
    return grams, whole


def _add(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    return grams[new], np.add.reduceat(counts, new) if len(new) else counts


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of bytes occurs in the texts of each language."""
    schema = "lang string, gram int, n long"
    arrow = arrow_schema(schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield as_batch({"lang": pa.array([lang] * len(grams)), "gram": grams.view(np.int32), "n": n}, arrow)
            waiting.clear()

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in text_blocks(texts_of(batch.column("text"))):
                grams, whole = _grams(block)
                text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
                for lang in set(langs[block.first : block.last]):
                    own = langs[block.first : block.last] == lang
                    waiting.setdefault(lang, []).append(grams[whole & own[text]])
                size += len(grams)
                if size > COUNT_AT_ONCE:
                    yield from flush()
                    size = 0
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return texts.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class KneserNey:
    """A language's model: for each order, hashes of runs in order and what each run is worth.

    ``runs[k]`` holds the sorted runs of k + 1 symbols and ``logs[k]`` the logarithm of their last symbol's
    probability after the others.  ``backoffs[k]`` is that of the weight which shorter runs have after
    each run of k symbols, for k = 0 after none.
    """

    runs: list[np.ndarray]
    logs: list[np.ndarray]
    backoffs: list[np.ndarray]

    @classmethod
    def fit(cls, grams: np.ndarray, n: np.ndarray, symbols: tuple | None = None, few: list | None = None) -> KneserNey:
        """A model of the runs ``grams`` that occur ``n`` times.

        If they are only those of a language with a certain symbol before the last, ``symbols`` are all its
        symbols with the number of different ones before each, and ``few`` tells for each order how many of
        all its runs have a count of 1 to 4.
        """
        tables = [_add(grams.astype(np.uint32), n.astype(float))]
        for shorter in range(ORDER - 1, 0, -1):
            # a shorter run counts as often as different symbols stand before it
            mask = np.uint32((1 << SYMBOL_BITS * shorter) - 1)
            tables.insert(0, _add(tables[0][0] & mask, np.ones(len(tables[0][0]))))
        if symbols is not None:
            tables[0] = symbols
        few = few or [[int((count == i).sum()) for i in range(1, 5)] for _, count in tables]
        runs, logs, backoffs = [], [], []
        lower = np.full(1, 1.0 / (1 << SYMBOL_BITS))
        for k, (run, count) in enumerate(tables):
            less = _discounts(few[k])[np.minimum(count, 3).astype(int)]
            context, at = np.unique(run >> np.uint32(SYMBOL_BITS), return_inverse=True)
            total = np.bincount(at, count)
            weight = np.bincount(at, less) / total
            if k:
                below = np.searchsorted(runs[-1], run & np.uint32((1 << SYMBOL_BITS * k) - 1))
                lower = np.exp(logs[-1])[below]
                reach = np.full(len(runs[-1]), 0.0)
                held = np.searchsorted(runs[-1], context)
                known = (held < len(runs[-1])) & (runs[-1][np.minimum(held, len(runs[-1]) - 1)] == context)
                reach[held[known]] = np.log(weight[known])
            else:
                reach = np.log(weight)
            backoffs.append(reach)
            runs.append(run)
            logs.append(np.log((count - less) / total[at] + weight[at] * lower))
        return cls(runs, [x.astype(np.float32) for x in logs], [x.astype(np.float32) for x in backoffs])

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each run's last symbol after the others."""
        out = np.zeros(len(grams), np.float32)
        left = np.arange(len(grams))
        for k in range(ORDER - 1, -1, -1):
            own = grams[left] & np.uint32((1 << SYMBOL_BITS * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(self.runs[k], own), len(self.runs[k]) - 1)
            found = self.runs[k][at] == own
            out[left[found]] += self.logs[k][at[found]]
            left, own = left[~found], own[~found]
            if not len(left):
                return out
            if k:
                context = own >> np.uint32(SYMBOL_BITS)
                at = np.minimum(np.searchsorted(self.runs[k - 1], context), len(self.runs[k - 1]) - 1)
                out[left] += np.where(self.runs[k - 1][at] == context, self.backoffs[k][at], 0)
        out[left] += self.backoffs[0][0] - np.log(1 << SYMBOL_BITS)
        return out


def _discounts(few: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n = [max(1, x) for x in few]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def run_scores(docs: DataFrame) -> DataFrame:
    """(lang, gram, n, log_p): each run in the texts of a language, how often it occurs and the logarithm of
    its last byte's probability after the others.  Rows without a ``lang`` share the language ''.
    """
    grams = stored(count_grams(docs), "runs")
    shorter, spreads = grams, []
    for k in range(ORDER - 1, -1, -1):
        few = F.array(*[F.count_if(F.col("n") == i) for i in range(1, 5)])
        spreads.append(shorter.groupBy("lang").agg(few.alias("few")).withColumn("k", F.lit(k)))
        if k:
            run = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * k) - 1)
            shorter = shorter.groupBy("lang", run.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    # for each language, ORDER rows and one for each of its at most 256 bytes
    few = {(r["lang"], r["k"]): r["few"] for r in reduce(DataFrame.unionByName, spreads).collect()}
    symbols: dict[str, list] = {}
    for r in shorter.orderBy("lang", "gram").collect():
        symbols.setdefault(r["lang"], []).append((r["gram"], r["n"]))

    schema = "lang string, gram int, n long, log_p float"
    arrow = arrow_schema(schema)

    def fit(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        runs, n = table["gram"].to_numpy().astype(np.int32).view(np.uint32), table["n"].to_numpy()
        single, before = np.array(symbols[lang]).T
        model = KneserNey.fit(runs, n, (single.astype(np.uint32), before.astype(float)), [few[lang, k] for k in range(ORDER)])
        columns = {name: table[name] for name in ("lang", "gram", "n")}
        return pa.Table.from_batches([as_batch(columns | {"log_p": model.score(runs)}, arrow)])

    # runs with the same byte before the last need no others for their model; a language has at most 2**24 of them
    context = F.shiftright("gram", SYMBOL_BITS).bitwiseAND((1 << SYMBOL_BITS) - 1)
    return stored(grams.withColumn("context", context).groupBy("lang", "context").applyInArrow(fit, schema), "run-scores")


def _least_at_hand(scores: DataFrame, at_hand: int) -> int:
    """A count that at most ``at_hand`` runs reach."""
    # one row for each number of binary digits
    rows = scores.groupBy(F.length(F.bin("n")).alias("digits")).count().collect()
    held = 0
    for digits, runs in sorted(rows, reverse=True):
        held += runs
        if held > at_hand:
            return 1 << digits
    return 1


_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_PARTS = f"{_MEASURES}, n_letters long, n_runs long, log_p double, others array<int>"
_LETTERS = np.array([chr(i).isalnum() if i < 128 else i >= 192 for i in range(256)])  # other letters count by their first byte
_SIGNS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    starts, ends, text = block.lines()
    first, last = block.stripped(starts, ends)
    starts, ends, text = (x[last > first] for x in (starts, ends, text))
    keys = mix(block.span_hashes(starts, ends) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def _repeated_words(block: TextBlock, size: int = REPEAT_WINDOW) -> np.ndarray:
    """For each text, its words within runs of ``size`` words that occur there more than once."""
    text = block.word_text()
    windows = block.windows(block.word_hashes(), size)
    ends = np.flatnonzero(windows)
    keys = mix(windows[ends] + text[ends].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, ends[repeated] - size + 1, 1)
    np.add.at(edges, ends[repeated] + 1, -1)
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(block))


def measure_texts(df: DataFrame, at_hand: int = AT_HAND) -> DataFrame:
    """``df`` without ``text``, with a column ``measures``: counts for the rules and the logarithm of the perplexity.

    Texts of fewer than ORDER bytes have no perplexity (null).  ``at_hand`` runs at most are held in memory.
    """
    scores = run_scores(df)
    least = _least_at_hand(scores, at_hand)
    frequent = scores.where(F.col("n") >= least).select("lang", "gram", "log_p").toArrow()
    models = {}
    for lang in frequent["lang"].unique().to_pylist():
        own = frequent.filter(pc.equal(frequent["lang"], lang))
        runs = own["gram"].to_numpy().astype(np.int32).view(np.uint32)
        order = np.argsort(runs)
        models[lang] = runs[order], own["log_p"].to_numpy()[order]
    arrow = arrow_schema(_PARTS)

    @F.arrow_udf(f"struct<{_PARTS}>")
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts, langs = [], np.array(langs.to_pylist(), object)
        for block in text_blocks(texts_of(texts)):
            grams, whole = _grams(block)
            logs = np.zeros(len(grams), np.float32)
            text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
            others = whole.copy()
            for lang in set(langs[block.first : block.last]) & set(models):
                runs, values = models[lang]
                chosen = np.flatnonzero(whole & (langs[block.first : block.last] == lang)[text])
                at = np.minimum(np.searchsorted(runs, grams[chosen]), len(runs) - 1)
                found = runs[at] == grams[chosen]
                logs[chosen[found]] = values[at[found]]
                others[chosen[found]] = False
            ends = np.concatenate([[0], np.cumsum(block.sums(others))])
            columns = {
                "n_words": block.n_words(),
                "word_chars": block.sums(((block.data & 0xC0) != 0x80) & (WORDS[block.data] > 0)),
                "n_symbols": block.sums(_SIGNS[block.data]),
                "n_dup_lines": _repeated_lines(block),
                "n_repeat_words": _repeated_words(block),
                "n_letters": block.sums(_LETTERS[block.data]),
                "n_runs": block.sums(whole),
                "log_p": np.bincount(text, logs, len(block)),
                "others": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), grams[others].view(np.int32)),
            }
            parts.append(pa.Table.from_batches([as_batch(columns, arrow)]))
        if not parts:
            return pa.array([], pa.struct(arrow))
        return pa.concat_tables(parts).to_struct_array().combine_chunks()

    measured = df.withColumn("_parts", measure(F.col("text"), F.coalesce("lang", F.lit("")))).drop("text")
    measured = stored(measured.withColumn("_row", F.monotonically_increasing_id()), "measures")
    log_p = F.col("_parts.log_p")
    if least > 1:
        others = measured.select("_row", F.coalesce("lang", F.lit("")).alias("lang"), F.explode("_parts.others").alias("gram"))
        others = others.join(scores.where(F.col("n") < least), ["lang", "gram"]).groupBy("_row").agg(F.sum("log_p").alias("_log_p"))
        measured = measured.join(others, "_row", "left")
        log_p = log_p + F.coalesce("_log_p", F.lit(0.0))
    perplexity = F.when(F.col("_parts.n_runs") > 0, -log_p / F.greatest("_parts.n_letters", F.lit(1)))
    counts = [F.col(f"_parts.{field.name}") for field in arrow_schema(_MEASURES)]
    return measured.select(*[c for c in df.columns if c != "text"], F.struct(*counts, perplexity.alias("log_perplexity")).alias("measures"))


def judge_documents(docs: DataFrame, below: float = BELOW, above: float = ABOVE) -> DataFrame:
    """(doc_id, lang, measures, base_failed, kept) for each row of ``docs`` (doc_id, text, lang).

    A document fails the base rules with fewer than MIN_WORDS words or with too many words in repeated
    passages.  Others are rejected if their perplexity lies outside the band of their language:
    ``below`` and ``above`` interquartile ranges from the quartiles of all texts that pass the base
    rules, and more for short texts.  A null text has no words and fails; repeated rows are judged each; without a
    perplexity the base rules decide.
    """
    measured = measure_texts(docs.select("doc_id", "text", "lang"))
    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measures.n_words")
    )
    measured = measured.withColumn("base_failed", failed).withColumn("_lang", F.coalesce("lang", F.lit("")))
    quartiles = F.percentile_approx("measures.log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000))
    bands = measured.where(~failed).groupBy("_lang").agg(quartiles.alias("_q"))
    room = F.sqrt(1 + SHORT_WORDS / F.greatest("measures.n_words", F.lit(1)))
    wide = room * F.greatest(F.lit(LEAST_RANGE), F.col("_q")[1] - F.col("_q")[0])
    usual = F.col("measures.log_perplexity").between(F.col("_q")[0] - below * wide, F.col("_q")[1] + above * wide)
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    # one row for each language
    return measured.join(F.broadcast(bands), "_lang", "left").select("doc_id", "lang", "measures", "base_failed", kept.alias("kept"))
