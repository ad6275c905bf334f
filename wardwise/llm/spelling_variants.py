"""Group spelling variants of the corpus's words: exact neighbours at one edit, found by pairs of trie nodes.

A forward trie has a node for every beginning of a word, a reversed trie one
for every end.  Nodes are numbered by 64-bit hashes of their paths, so no table
of nodes has to be built or looked up.  A word with one position skipped is a
pair of numbers, the node before the gap and the one behind it; a word cut in
two is such a pair as well.  Words that share the pair of a gap differ by one
replaced character, and a cut that equals a gap by one inserted one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwise.llm.arrow_map import saved, slices
from wardwise.llm.words import mixed

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
RATIO = 10
#: One in so many runs of letters loses a character, which adds the misspellings of careless typing.
SLIP = 31
#: Distinct words that a task counts before it passes them on.
KEPT_WORDS = 200_000
#: Characters of words that a task turns into pairs at a time.
KEPT_LETTERS = 200_000

_LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256))
#: What an entry of a pair is: a word cut in two, a gap, or the last gap in a run of equal letters, whose gaps leave the same rest.
CUT, GAP, LAST_GAP = 0, 1, 2


def spellings(doc_id: object, text: str | None) -> Iterator[tuple[bytes, int]]:
    """Words of a text as Latin-1 bytes with their counts; only A to Z are lower-cased.

    A run of letters loses one character if SLIP divides its checksum with the
    document's id.
    """
    salt = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter((text or "").encode("latin-1", "replace").lower().translate(_LETTERS).split()).items():
        if len(run) < LEAST_LETTERS:
            continue
        h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), salt)
        if h % SLIP == 0:
            run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) < LEAST_LETTERS:
                continue
        yield run, n


def count_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every word with its number of occurrences, from LEAST_COUNT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for word, n in spellings(doc, text):
                    counts[word] += n
            if len(counts) > KEPT_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    rows = docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def node_pairs(ids: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All gaps and cuts of words whose letters follow each other.

    Returns the nodes before, the nodes behind, and the word's id times four
    plus what the entry is.
    """
    starts = np.cumsum(lengths) - lengths
    first = np.repeat(starts, lengths)
    place = np.arange(len(letters)) - first
    left = np.repeat(lengths, lengths) - 1 - place
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    values = mixed(letters.astype(np.uint64) + np.uint64(1))
    forward, backward = values * powers[place], values * powers[left]
    before, behind = np.cumsum(forward) - forward, np.cumsum(backward) - backward
    before, behind = before - before[first], behind - behind[first]
    whole, whole_back = (np.add.reduceat(x, starts) for x in (forward, backward))
    behind = np.repeat(whole_back, lengths) - behind  # from each letter to the end
    repeats = (left > 0) & (letters == np.append(letters[1:], 0))
    own = np.repeat(ids, lengths) * 4
    entries = (
        (before, behind - backward, own + np.where(repeats, GAP, LAST_GAP)),
        (before, behind, own + CUT),
        (whole, np.zeros_like(whole), ids * 4 + CUT),
    )
    a, b, c = map(np.concatenate, zip(*entries, strict=True))
    return mixed(a).view(np.int64), mixed(b).view(np.int64), c


def trie_entries(ranked: DataFrame) -> DataFrame:
    """One row for each gap and cut of each word: before, behind, entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            words = batch["word"].to_pylist()
            lengths = np.array([len(w) for w in words])
            part = np.cumsum(lengths) // KEPT_LETTERS
            for k in np.unique(part):
                a, b = np.searchsorted(part, [k, k + 1])
                letters = np.frombuffer("".join(words[a:b]).encode("latin-1"), np.uint8)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, node_pairs(ids[a:b], letters, lengths[a:b]))), names=["before", "behind", "entry"])

    return ranked.select("id", "word").mapInArrow(run, "before long, behind long, entry long")


def near_words(ranked: DataFrame) -> DataFrame:
    """For each word with a near one: id, n_near, and the least id among these and its own.

    All words with one gap in common differ in one character, so a pair of
    nodes has at most one gap for each letter of the alphabet and one cut.
    Counts and least ids of that small group tell all there is to know; pairs
    of words are never written out.
    """
    pair = Window.partitionBy("before", "behind")
    entries = trie_entries(ranked).select("before", "behind", F.shiftright("entry", 2).alias("id"), F.col("entry").bitwiseAND(3).alias("what"))
    is_cut, is_last = F.col("what") == CUT, F.col("what") == LAST_GAP
    gaps, last_gaps, cuts = (F.count(F.when(x, 1)).over(pair) for x in (~is_cut, is_last, is_cut))
    first_gap, first_last, cut = (F.min(F.when(x, F.col("id"))).over(pair) for x in (~is_cut, is_last, is_cut))
    met = entries.select(
        "id",
        F.when(is_cut, last_gaps).otherwise(gaps - 1 + F.when(is_last, cuts).otherwise(0)).alias("near"),
        F.when(is_cut, first_last).otherwise(F.least(first_gap, F.when(is_last, cut))).alias("best"),
    )
    return met.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def with_roots(formed: DataFrame) -> DataFrame:
    """For each (id, form) the end of its chain of forms.

    Every turn doubles the steps taken.  Counts grow by RATIO at each step, so
    a handful of turns reaches all ends.
    """
    now = saved(formed.select("id", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("id").alias("root"), F.col("root").alias("next"))
        now = saved(now.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("id", "root")
        now = now.select("id", "root")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each word: word, form, root, n, n_near and form_n.

    Words are runs of letters up to U+00FF, of seven letters or more, that
    occur twice or more.  Two are near if they differ by one inserted, deleted
    or replaced character.  The form is the most frequent near word, ties going
    to the first in code point order, if it is ten times as frequent as the
    word; the root is where forms end.  Null and empty texts have no words;
    repeated rows count as often as they occur.
    """
    # Ids follow falling counts, then the words, so the least id is the most frequent word.
    order = [F.desc("n"), F.asc("word")]
    counted = saved(count_words(docs, id_col, text_col), "words")
    ranked = saved(counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "ranked-words")
    near = saved(near_words(ranked), "near-words")

    best = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    # A near word with a greater id is not more frequent, and no form.
    candidates = near.where("best < id").join(ranked.select("id", "n"), "id").join(best, "best")
    forms = saved(candidates.where(F.col("form_n") >= RATIO * F.col("n")).select("id", "best", "form", "form_n"), "forms")
    ends = with_roots(forms.select("id", F.col("best").alias("form"))).join(ranked.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    found = ranked.join(near.select("id", "n_near"), "id", "left").join(forms.drop("best"), "id", "left").join(ends.drop("root"), "id", "left")
    return found.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in all documents."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
