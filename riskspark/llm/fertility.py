"""Quality rules: repetition and length, and how a public vocabulary copes with a text.

Natural text of a language needs about the same number of characters per token, few
byte-fallback tokens and a steady variety of tokens. Texts outside the band of their
language are rejected. The bands come from all documents, not from fixed numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.encoding import WordIds, worker_tool
from riskspark.llm.tables import documents, stored
from riskspark.llm.words import WHITE, mix, span_hashes, text_blocks, word_bounds
from riskspark.operators.profile import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FENCE = 3.0  # band: the middle half of a language's texts, widened by so many times its width
LEAST_WIDTH = {"chars_per_token": 0.02, "fallback_share": 0.05, "token_entropy": 0.05}
MEASURES = list(LEAST_WIDTH)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_END = np.arange(256) == 10


def _pieces(model: str) -> tuple[WordIds, np.ndarray]:
    """A word table of a piece vocabulary, and which ids are raw bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    size = processor.get_piece_size()
    fallback = np.array([processor.is_byte(i) or processor.is_unknown(i) for i in range(size)])
    return WordIds(lambda texts: processor.encode(texts, num_threads=1)), fallback


def _first_of_kind(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group equal hashes of the same text: first members, each one's group, sizes."""
    keys = mix(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    return np.unique(keys, return_index=True, return_inverse=True, return_counts=True)[1:]


def measure(data: np.ndarray, bounds: np.ndarray, model: str) -> dict[str, np.ndarray]:
    """The counts and vocabulary measures of each text in a block; the measures of a text
    without words are 0."""
    count = len(bounds) - 1
    starts, ends = word_bounds(data, bounds)
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    tally = lambda texts, weights=None: np.bincount(texts, weights, count)
    n_words = tally(text_of)
    character = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    result = {"n_words": n_words, "word_chars": tally(text_of, character[ends] - character[starts]),
              "n_symbols": np.diff(np.append(0, np.cumsum(_SYMBOL[data]))[bounds])}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= data[line_ends - 1] == 10
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts, line_ends, between=_LINE_END)[worded]
    line_of = np.searchsorted(bounds, line_starts[worded], side="right") - 1
    result["n_dup_lines"] = tally(line_of) - tally(line_of[_first_of_kind(line_of, lines)[0]])

    words = span_hashes(data, starts, ends, between=WHITE)
    triples = mix(mix(words[:-2]) + mix(words[1:-1] + np.uint64(1)) + mix(words[2:] + np.uint64(2)))
    inside = np.flatnonzero(text_of[:-2] == text_of[2:])
    _, group, sizes = _first_of_kind(text_of[inside], triples[inside])
    again = inside[sizes[group] > 1]
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[again + k] = True
    result["n_repeat_words"] = tally(text_of[repeated])

    table, fallback = worker_tool(_pieces, model)
    ids, sizes = table.look_up(data, starts, ends, words)
    token_of = np.repeat(text_of, sizes)
    tokens = np.maximum(tally(token_of), 1)
    distinct, times = np.unique((token_of << 32) | ids, return_counts=True)
    surprise = tally(distinct >> 32, times * np.log2(times))
    result["chars_per_token"] = result["word_chars"] / tokens
    result["fallback_share"] = tally(token_of, fallback[ids]) / tokens
    # against the most that so many tokens could have, so that long and short texts compare
    result["token_entropy"] = (np.log2(tokens) - surprise / tokens) / np.maximum(np.log2(tokens), 1)
    return result


def measured(docs: DataFrame, model: str | None = None, with_text: bool = False) -> DataFrame:
    """The counts and measures of every whole text (null: none), beside its other
    columns, but for those of the same names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    clash = {*COUNTS, *MEASURES} & {*docs.columns}
    docs = docs.drop(*clash)
    others = [c for c in docs.columns if with_text or c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column("text")):
                found = measure(data, bounds, model)
                yield pa.record_batch(
                    [*(batch.column(c)[first:last] for c in others),
                     *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                     *(pa.array(found[c].astype(float)) for c in MEASURES)],
                    [*others, *COUNTS, *MEASURES])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    kinds += [f"{c} long" for c in COUNTS] + [f"{c} double" for c in MEASURES]
    return docs.mapInArrow(rows, ", ".join(kinds))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated phrases."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judged(measures: DataFrame, language: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents. Texts without a language
    share a band."""
    spoken = measures.withColumn("_language", F.coalesce(language, F.lit("")))
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 1000).alias(c) for c in MEASURES]
    bands = spoken.where(~base_failed()).groupBy("_language").agg(*quartiles)
    inside = F.lit(True)
    limits = []
    for name in MEASURES:
        low, high = F.col(name)[0], F.col(name)[1]
        width = F.greatest(high - low, F.lit(LEAST_WIDTH[name])) * FENCE
        limits += [(low - width).alias(f"_{name}_low"), (high + width).alias(f"_{name}_high")]
        inside &= F.col(name).between(F.col(f"_{name}_low"), F.col(f"_{name}_high"))
    bands = broadcast_if_small(bands.select("_language", *limits))  # a language may have most texts
    return (spoken.join(bands, "_language", "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select(*measures.columns, "base_failed", "kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts, measures and verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "text")
    return judged(stored(measured(docs), "measures")).select(
        "doc_id", *COUNTS, "base_failed", "kept", *MEASURES)
