"""Remove runs of lines that stand earlier in the corpus, found with a suffix array over line numbers.

The array is built by prefix doubling: lines get ranks, then runs of two, four,
eight lines from the ranks of their halves.  A rank is the place in the sorted
array where the suffixes with that beginning start, so rows of one rank are an
interval of suffixes whose common prefix is that long.  Suffixes that no other
one agrees with drop out at once, and with them most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwise.llm.arrow_map import BROADCAST_ROWS, saved

LEAST_WORDS = 50

_BLANKS = "[ \\t-\\r]+"


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a word: its document (id, key), place among these lines, number in the text, hashes and words."""
    lines = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    worded = F.filter(lines, lambda x: x["text"].rlike("[^ \\t-\\r]"))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.posexplode(worded).alias("place", "x")).select(
        "id", "key", "place", "x.line", F.xxhash64("x.text").alias("a"), F.crc32(F.col("x.text").cast("binary")).alias("b"),
        F.size(F.split(F.trim("x.text"), _BLANKS)).alias("words"),
    )


def starts_in_order(counted: DataFrame) -> DataFrame:
    """For each distinct (a, b) with its count ``n``, the number of rows before it in sorted order.

    Ranges of the order are added up apart; only one row for each range meets
    the others.
    """
    ranged = saved(counted.repartitionByRange("a", "b").withColumn("range", F.spark_partition_id()), "line-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.sum("n").alias("m")).select("range", F.coalesce(F.sum("m").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("range").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, "range").select("a", "b", "first", (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("rank"))


def later_copies(lines: DataFrame) -> DataFrame:
    """For each line that stands earlier in the corpus: id, key, place, line, words and ``reach``.

    ``reach`` is the end of the longest run of 1, 2, 4, ... lines from there
    that also begins at an earlier place.
    """
    here = F.struct("id", "key", "place")
    counted = lines.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(here).alias("first")).where("n > 1")
    active = lines.join(starts_in_order(counted), ["a", "b"]).dropDuplicates(["id", "key", "place"])
    active = saved(active.select("id", "key", "place", "line", "words", "rank", (here != F.col("first")).alias("later")), "line-ranks")
    found = active.where("later").select("id", "key", "place", "line", "words", F.lit(1).alias("length"))
    length = 1
    while not active.isEmpty():
        # Runs of twice the length: a rank and the rank that follows its end.
        halves = active.select("id", "key", (F.col("place") - length).alias("place"), F.col("rank").alias("after"))
        pairs = active.select("id", "key", "place", "line", "words", "rank").join(halves, ["id", "key", "place"])
        shared = pairs.groupBy("rank", "after").agg(F.count("*").alias("n"), F.min(here).alias("first")).where("n > 1")
        before = Window.partitionBy("rank").orderBy("after").rowsBetween(Window.unboundedPreceding, -1)
        shared = shared.withColumn("finer", F.col("rank") + F.coalesce(F.sum("n").over(before), F.lit(0)))
        length *= 2
        active = pairs.join(shared, ["rank", "after"]).select(
            "id", "key", "place", "line", "words", F.col("finer").alias("rank"), (here != F.col("first")).alias("later")
        )
        active = saved(active, "line-ranks")
        found = found.union(active.where("later").select("id", "key", "place", "line", "words", F.lit(length).alias("length")))
    return found.groupBy("id", "key", "place").agg(F.first("line").alias("line"), F.first("words").alias("words"), (F.col("place") + F.max("length")).alias("reach"))


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Stretches of lines to remove: id, key (hash of the text), first and last line number, and words.

    A stretch joins the repeated runs that overlap; it counts from
    ``least_words`` words.  The earliest copy, by id and place, is never in one.
    """
    in_order = Window.partitionBy("id", "key").orderBy("place")
    reached = F.max("reach").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = later_copies(text_lines(docs, id_col, text_col))
    rows = rows.withColumn("new", F.coalesce(F.col("place") >= reached, F.lit(True)).cast("int"))
    rows = rows.withColumn("stretch", F.sum("new").over(in_order))
    found = rows.groupBy("id", "key", "stretch").agg(F.min("line").alias("first"), F.max("line").alias("last"), F.sum("words").alias("words"))
    return found.where(F.col("words") >= least_words).drop("stretch")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, their texts without repeated stretches, and ``removed_lines``.

    Lines are compared whole; lines without a word never count and go if they
    lie inside a stretch.  Null texts stay null.  Repeated rows, equal in id
    and text, are one document and stay alike.  An older column
    ``removed_lines`` is replaced.
    """
    cuts = repeated_stretches(docs, id_col, text_col, least_words)
    cuts = saved(cuts.groupBy("id", "key").agg(F.collect_list(F.struct("first", "last")).alias("__cuts")), "cuts")
    cuts = cuts.withColumnsRenamed({"id": "__id", "key": "__key"})
    few = cuts.agg(F.sum(F.size("__cuts"))).first()[0] or 0
    joined = docs.join(
        F.broadcast(cuts) if few <= BROADCAST_ROWS else cuts,
        F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key")), "left",
    )
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists("__cuts", lambda c: i.between(c["first"], c["last"])))
    text = F.when(F.col("__cuts").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.aggregate("__cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1), F.lit(0))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_lines"], removed.alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line runs that stand in an earlier one."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
