"""Document fingerprints by consistent weighted sampling.

A document's terms are its words, weighted by how often they occur. For each of 64 positions
a word draws two gamma numbers and a uniform one, which depend on the word and the position
alone. They turn its weight into a level, one of a grid of weights, and a rank; the word with the
smallest rank is the position's sample, named by word and level. Two documents therefore agree
on a position as often as their generalised Jaccard similarity, the sum of the smaller weights
over the sum of the larger ones. Work follows distinct words, not their occurrences, and
built-in functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.tables import documents, id_range, partitions, stored

POSITIONS = 64
TOGETHER = 4  # positions a row; the code for many more is too long for Java to compile


def _uniform(bits: Column, size: int) -> Column:
    """Whole numbers of ``size`` bits as numbers between 0 and 1, both excluded."""
    return (bits + 0.5) / float(1 << size)


def _sample(position: Column, log_weight: str) -> Column:
    """A term's candidate for a position: its rank in the upper half, its name in the lower.
    Null for a term without weight."""
    one, two = F.xxhash64("term", 2 * position), F.xxhash64("term", 2 * position + 1)
    third = (1 << 21) - 1
    rate = -F.ln(_uniform(F.shiftrightunsigned(one, 43), 21)
                 * _uniform(F.shiftrightunsigned(one, 22).bitwiseAND(F.lit(third)), 21))
    shift = _uniform(one.bitwiseAND(F.lit(third)), 21)
    other = -F.ln(_uniform(F.shiftrightunsigned(two, 32), 32)
                  * _uniform(two.bitwiseAND(F.lit((1 << 32) - 1)), 32))
    level = F.floor(F.col(log_weight) / rate + shift)
    rank = F.ln(other) - rate * (level - shift + 1)  # between -120 and 8, the gamma draws' range
    return F.shiftleft(F.floor((rank + 120) * (1 << 24)), 32) + F.shiftrightunsigned(F.xxhash64("term", level), 32)


def fingerprints(texts: DataFrame, keys: list[str], columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """The fingerprint of each text column by the rows' keys, under the column's name: per
    position, 32 bits that name the winning word and its level. A text without words has none,
    null or no row at all. Texts of one row share their words' draws. Where rows already
    lie together by a key, nothing is shuffled."""
    words = texts.select(*keys, F.posexplode(F.array(*columns)).alias("version", "text")).select(
        *keys, "version", F.explode(F.split("text", "[ \\t-\\r]+")).alias("word"))
    terms = words.where("word != ''").groupBy(*keys, F.xxhash64("word").alias("term")).agg(
        *(F.ln(F.count_if(F.col("version") == v)).alias(f"_w{v}") for v in range(len(columns))))
    terms = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(POSITIONS - 1), F.lit(TOGETHER))).alias("first"))
    least = terms.groupBy(*keys, "first").agg(*(
        F.min(_sample(F.col("first") + k, f"_w{v}")).alias(f"_{v}_{k}")
        for k in range(TOGETHER) for v in range(len(columns))))
    found = []
    for v, column in enumerate(columns):
        names = F.array(*(F.shiftright(F.shiftleft(f"_{v}_{k}", 32), 32).cast("int") for k in range(TOGETHER)))
        parts = F.array_sort(F.collect_list(F.when(F.col(f"_{v}_0").isNotNull(), F.struct("first", names.alias("names")))))
        found.append(F.when(F.size(parts) > 0, F.flatten(parts["names"])).alias(column))
    return least.groupBy(*keys).agg(*found)


def likeness(one: Column, other: Column) -> Column:
    """The share of positions in which two fingerprints agree. It estimates the texts'
    similarity; two empty fingerprints are alike."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal))
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(same / POSITIONS)


def as_text(winners: Column) -> Column:
    """Eight hexadecimal digits a position."""
    return F.array_join(F.transform(winners, lambda w: F.right(F.lpad(F.hex(w), 16, "0"), F.lit(8))), "")


def in_order(texts: DataFrame) -> DataFrame:
    """Number the rows in the order of ``doc_id``, rows without one first, and add ``next_text``;
    after the last row comes the first. A row's number is its ``range`` of ids, whose rows
    stay together, and its ``row`` in it, from 1; ``next_range`` and ``next_row`` name the row
    after it. Rows of one id are ordered by their text."""
    parts = 4 * partitions(texts.sparkSession)
    order = ["doc_id", "tie"]
    keyed = texts.withColumns({"range": id_range(texts, "doc_id", parts), "tie": F.xxhash64("text")})
    within = Window.partitionBy("range").orderBy(*order)
    ranged = keyed.repartition(parts, "range").select(
        "*", F.row_number().over(within).alias("row"), F.lead("text").over(within).alias("_next"))
    everything = Window.partitionBy(F.lit(0))  # a row per range
    starts = keyed.groupBy("range").agg(F.min(F.struct(*order)).alias("_first"))
    following = F.struct(F.col("range").alias("next_range"), "_first")
    starts = starts.select("range", F.coalesce(
        F.lead(following).over(everything.orderBy("range")), F.min(following).over(everything)).alias("_to"))
    starts = starts.select("range", "_to.next_range", "_to._first.*")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"k.{c}")) for c in order]
    firsts = keyed.alias("k").join(F.broadcast(starts.alias("s")), same).select(
        "s.range", "next_range", F.col("k.text").alias("_after")).dropDuplicates(["range"])
    last = F.col("_next").isNull()
    return ranged.join(firsts, "range", "left").select(
        "range", "row", "doc_id", "text", F.when(last, F.col("next_range")).otherwise(F.col("range")).alias("next_range"),
        F.when(last, 1).otherwise(F.col("row") + 1).alias("next_row"), F.coalesce("_next", "_after").alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text (null: empty), and test the fingerprints: the same text
    with its last quarter replaced by the start of the next document should stay alike,
    the next document should not. Every row gives one, rows with equal or no ids too; they
    follow each other like others."""
    texts = in_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    length = F.char_length("text")
    changed = F.floor(length / 4).cast("int")
    texts = texts.withColumn("edited", F.concat(F.left("text", length - changed), F.left("next_text", changed)))
    keys = ["range", "row"]
    prints = fingerprints(texts, keys, ("text", "edited")).withColumnsRenamed({"text": "own"})
    facts = texts.select(*keys, "next_range", "next_row", "doc_id", length.cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    none = F.array().cast("array<int>")
    found = stored(facts.join(prints, keys, "left").withColumns(
        {c: F.coalesce(c, none) for c in ("own", "edited")}), "fingerprints")
    following = found.select(F.col("range").alias("next_range"), F.col("row").alias("next_row"),
                             F.col("own").alias("next_own"))
    return found.join(following, ["next_range", "next_row"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how it bears an edit."""
    return edited_fingerprints(documents(spark, tables_dir))
