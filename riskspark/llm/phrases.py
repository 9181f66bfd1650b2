"""Phrases of two to four words that belong together, for every language.

Texts are a weighted graph: its nodes are three words in a row, its edges the four-word
sequences that lead from one to the next. Edges are counted; how often a shorter phrase
occurs follows from the flow through it, which is what leaves it plus what ends there. No
common phrase holds a rare pair or triple of words, so texts are cut at those first. What
remains in one piece stays one path, and equal paths (copied passages, boilerplate) are
summed before they are taken apart into edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.tables import documents, joined_facts, stored
from riskspark.llm.words import mix, span_hashes, text_blocks

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80  # a phrase goes if so much of it occurs inside one longer phrase
KEPT = 2000  # phrases of a language
NO_LANGUAGE = "und"

BLOCK_BYTES = 2 << 20
PATH_WORDS = 512  # longer paths are cut, with the words that their last edges need
FILTER_BITS = 1 << 27
HASH_BITS = 36

_ENDS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_BETWEEN = _ENDS | np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of text: the first row, the bytes and each text's bounds. A very long text comes
    in several, cut where a piece ends."""
    for first, last, data, bounds in text_blocks(column, BLOCK_BYTES):
        if len(data) <= 2 * BLOCK_BYTES or last > first + 1:
            yield first, data, bounds
            continue
        ends = np.flatnonzero(_ENDS[data])
        cuts = ends[np.minimum(np.searchsorted(ends, np.arange(BLOCK_BYTES, len(data), BLOCK_BYTES)),
                               len(ends) - 1)] if len(ends) else ends
        cuts = np.unique(np.concatenate([[0], cuts, [len(data)]]))
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield first, data[begin:end], np.array([0, end - begin])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, text and hash of every word, and whether the next follows in the same piece."""
    padded = np.ones(len(data) + 2, bool)
    padded[1:-1] = _BETWEEN[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(~padded[1:-1] & (padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(~padded[1:-1] & (padded[2:] | edge[1:])) + 1
    texts = np.searchsorted(bounds, starts, side="right") - 1
    pieces = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
    follows = (pieces[1:] == pieces[:-1]) & (texts[1:] == texts[:-1])
    return starts, ends, texts, span_hashes(data, starts, ends, lower=True, between=_BETWEEN), follows


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - HASH_BITS)


def _triples(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:]) >> np.uint64(64 - HASH_BITS)


def _passes(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(8 * len(common) - 1)
    return (common[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def common_sequences(docs: DataFrame, least: int, bits: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A filter of ``bits`` bits that lets every pair of words pass which occurs ``least``
    times or more, and few others; given the filter of ``pairs``, one of three words. The
    filter's size is fixed. Hashes that fall together count together, so nothing common is
    ever missed."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in _blocks(batch.column("text")):
                *_, words, whole = _words(data, bounds)
                hashes = _pairs(words)
                if pairs is not None:
                    whole = whole & _passes(hashes, pairs)
                    hashes, whole = _triples(words), whole[:-1] & whole[1:]
                found, counts = np.unique(hashes[whole], return_counts=True)
                yield pa.record_batch([found.view(np.int64), counts.astype(np.int32)], ["sequence", "n"])

    common = (docs.select("text").mapInArrow(counted, "sequence long, n int").groupBy("sequence")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    slot = F.col("sequence").bitwiseAND(F.lit(bits - 1))
    packed = common.groupBy(F.shiftright(slot, 3).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(sequence & 7 as int))")).alias("bits")).toArrow()
    found = np.zeros(bits // 8, np.uint8)
    found[packed.column("byte").to_numpy()] = packed.column("bits").to_numpy()
    return found


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
            last: np.ndarray) -> pa.Array:
    """The words from each first to before each last one, in lower case with a space between."""
    counts = last - first
    after = np.cumsum(counts)
    words = np.repeat(first - after + counts, counts) + np.arange(after[-1] if len(after) else 0)
    sizes = ends[words] - starts[words] + 1
    sizes[after - 1] -= 1  # no space after the last word
    stops = np.cumsum(sizes)
    text = np.append(_LOWER[data], np.uint8(32))[
        np.repeat(starts[words] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
    spaced = np.ones(len(words), bool)
    spaced[after - 1] = False
    text[stops[spaced] - 1] = 32
    offsets = np.append(0, stops[after - 1]) if len(after) else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text))


def _paths(words: np.ndarray, follows: np.ndarray, pairs: np.ndarray, triples: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first word of each path, the one after its last, and how many at its end begin
    the next path. Paths hold common pairs and triples only: two that meet in a rare triple
    share the word in its middle."""
    linked = follows & _passes(_pairs(words), pairs)
    rare = linked[:-1] & linked[1:] & ~_passes(_triples(words), triples)
    begins = np.ones(len(words) + 1, bool)
    begins[1:-1] = ~linked
    begins[1:-2] |= rare
    shared = np.zeros(len(words) + 1, np.int64)
    shared[1:-2] = rare
    first = np.flatnonzero(begins)
    first, after = first[:-1], first[1:]
    parts = -(-(after - first) // PATH_WORDS)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + number * PATH_WORDS
    own = np.minimum(first + PATH_WORDS, np.repeat(after, parts))
    last = np.minimum(own + LONGEST - 1, np.repeat(after + shared[after], parts))
    return first, last, last - own


def word_paths(docs: DataFrame, pairs: np.ndarray, triples: np.ndarray) -> DataFrame:
    """How often each path occurs in a language: words in a row of which any two and three
    neighbours pass their filter. The last ``extra`` words of a path begin the next one."""
    kept = docs.sparkSession.sparkContext.broadcast((pairs, triples))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            for row, data, bounds in _blocks(batch.column("text")):
                starts, ends, texts, words, follows = _words(data, bounds)
                if not len(starts):
                    continue
                first, last, extra = _paths(words, follows, *kept.value)
                found = pa.table({"lang": languages.indices.take(pa.array(row + texts[first])),
                                  "path": _joined(data, starts, ends, first, last), "extra": extra.astype(np.int32)})
                found = found.group_by(["lang", "path", "extra"], use_threads=False).aggregate([([], "count_all")])
                language, path, extra, n = (found[c].combine_chunks() for c in ("lang", "path", "extra", "count_all"))
                yield pa.record_batch([languages.dictionary.take(language), path.cast(pa.string()), extra, n],
                                      ["lang", "path", "extra", "n"])

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return (rows.mapInArrow(paths, "lang string, path string, extra int, n long")
            .groupBy("lang", "path", "extra").agg(F.sum("n").alias("n")))


def phrase_counts(paths: DataFrame) -> dict[int, DataFrame]:
    """By number of words, how often each phrase occurs (lang, words, n), from longest to
    shortest. Each word of a path begins one edge, or what is left of one at the path's end."""
    words = F.split("path", " ")
    begins = F.sequence(F.lit(1), F.size(words) - F.col("extra"))
    edges = stored(paths.select("lang", "n", F.explode(F.transform(
        begins, lambda at: F.slice(words, at, LONGEST))).alias("words")).groupBy("lang", "words").agg(
        F.sum("n").alias("n")), "edges")
    counts = {LONGEST: edges.where(F.size("words") == LONGEST)}
    for size in range(LONGEST - 1, 0, -1):
        ending = edges.where(F.size("words") == size)
        leaving = counts[size + 1].select("lang", F.slice("words", 1, size).alias("words"), "n")
        counts[size] = stored(leaving.union(ending).groupBy("lang", "words").agg(F.sum("n").alias("n")), "flows")
    return counts


# Exact also where the product passes 64 bits.
SCORE = "cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))"


def _scored(phrases: DataFrame, common: DataFrame) -> DataFrame:
    """Phrases at their weakest cut: l and r are the counts of what stands before and after
    it; the first cut counts among equals."""
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", "size", "a", "cut",
                     F.concat_ws(" ", F.slice("words", 1, F.col("cut"))).alias("before"),
                     F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.col("size"))).alias("after"))
    for part, count in (("before", "l"), ("after", "r")):
        facts = common.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))
        cut = joined_facts(cut, facts, ["lang", part], "phrase")
    weakest = F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("weakest")
    return cut.groupBy("lang", "phrase", "size", "a").agg(weakest).select(
        "lang", "phrase", "size", "a", "weakest.l", "weakest.r", "weakest.score")


def _promising(phrases: DataFrame, common: DataFrame, most: int) -> DataFrame:
    """The phrases that can be among a language's ``most`` best. What stands before or after a cut
    occurs at least as often as the phrase, so the counts of its first and last word alone bound its
    score. Where the bound is below all scores of the ``most`` phrases with the highest ones, no
    other cut can help."""
    words = common.where("size = 1")
    phrases = phrases.withColumns({"first": F.element_at("words", 1), "last": F.element_at("words", -1)})
    for part, count in (("first", "l"), ("last", "r")):
        phrases = joined_facts(phrases, words.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)),
                               ["lang", part], "phrase")
    bounded = stored(phrases.withColumn("l", F.greatest("l", "r")).withColumn("r", F.col("a")).select(
        "lang", "words", "phrase", "size", "a", F.expr(SCORE).alias("bound")), "bounded")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bound")))
    highest = bounded.withColumn("place", place).where(F.col("place") <= most)
    enough = _scored(stored(highest, "highest"), common).groupBy("lang").agg(F.min("score").alias("enough"))
    return bounded.join(F.broadcast(enough), "lang").where("bound >= enough")  # a row per language


def _inner(common: DataFrame) -> DataFrame:
    """The phrases inside longer ones, with the highest count of a longer one."""
    places = F.explode(F.expr("""flatten(transform(sequence(2, size - 1), length -> transform(
        sequence(1, size - length + 1), at -> array_join(slice(words, at, length), ' '))))"""))
    return (common.where("size > 2").select("lang", "a", places.alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = KEPT, bits: int = FILTER_BITS) -> DataFrame:
    """The ``most`` best phrases of each language (null: ``und``): lang, rank, phrase, its count
    ``a``, the counts ``l`` and ``r`` of its two parts, all words ``n``, and score.

    A-Z count as lower case, punctuation and line ends part pieces, and phrases lie within
    one. A phrase is taken if it occurs ``least`` times and isn't mostly part of one longer
    phrase; its score is 2,000,000 a / (l + r), rounded down, at its weakest cut. Null and empty texts
    have no words, and texts may be of any length. ``bits``, a power of two, bounds the
    filters of common words in a row; small ones cost time but change no result."""
    texts = docs.select("lang", "text")
    pairs = common_sequences(texts, least, bits)
    triples = common_sequences(texts, least, bits, pairs)
    counts = phrase_counts(stored(word_paths(texts, pairs, triples), "paths"))
    common = [table.where(F.col("n") >= least).select(
        "lang", "words", F.concat_ws(" ", "words").alias("phrase"), F.lit(size).alias("size"), F.col("n").alias("a"))
        for size, table in counts.items()]
    common = stored(reduce(DataFrame.union, common), "common")
    apart = (F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    phrases = common.where("size > 1").join(_inner(common), ["lang", "phrase"], "left").where(apart).drop("longer")
    phrases = _promising(stored(phrases, "phrases"), common, most)
    ranks = (_scored(stored(phrases, "promising"), common)
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
    words = counts[1].groupBy("lang").agg(F.sum("n").alias("n"))
    return ranks.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of all documents' languages."""
    return collocations(documents(spark, tables_dir))
