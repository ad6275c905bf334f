"""Find passages of a benchmark in training documents, also where words were replaced."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.llm.arrow_map import map_rows, saved, without_ids
from wardwise.llm.id_filter import build_filter
from wardwise.llm.words import Words, alphanumeric, code_points, windows, words_of

#: Places of the words that count in each seed; the others may differ.  Of 13
#: words, any two may be replaced and one of these seeds still fits somewhere.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 4, 6), (0, 1, 3, 4, 5, 6))
#: The same for items of fewer words, of which one in five may be replaced.
SHORT_SEED = (0, 1, 2)
#: Items of fewer words occur in ordinary speech.
FEWEST_WORDS = 6
#: An overlap counts from this many words, or from the whole item if it is shorter.
LEAST_WORDS = 13
#: Share of equal words in an overlap.
LEAST_SAME = 0.8


def tokens(text: str | None) -> Words:
    """Lower-case runs of letters and digits, so that case and punctuation don't hide a copy."""
    text = text or ""
    low = text.lower()
    points = code_points(low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text))
    return words_of(points, alphanumeric()[points])


def seeds(hashes: np.ndarray, used: tuple[tuple[int, ...], ...]) -> Iterator[np.ndarray]:
    """For each seed, its hash at every place where it fits."""
    for places in used:
        yield windows(hashes, places)


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest stretch of ``doc`` that equals ``item``, laid ``shift`` words into it, in LEAST_SAME of its words.

    Returns its first word, its end and the number of equal words, or None if
    it is shorter than asked for.
    """
    start, end = max(0, shift), min(len(doc), shift + len(item))
    if end <= start:
        return None
    same = doc[start:end] == item[start - shift : end - shift]
    # A stretch has the share if equal words less their expected number don't sum to under zero.
    sums = np.concatenate(([0], np.cumsum(np.where(same, 100 - round(100 * LEAST_SAME), -round(100 * LEAST_SAME)))))
    lowest = np.minimum.accumulate(sums)
    first = np.searchsorted(-lowest, -sums, side="left")
    last = int(np.argmax(np.arange(len(sums)) - first))
    begin = int(first[last])
    if last - begin < min(LEAST_WORDS, len(item)):
        return None
    return start + begin, start + last, int(same[begin:last].sum())


def find_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every overlap of a benchmark item with a document.

    Returns doc_id, item_id, the overlap's place in the document (start and
    end, in code points), its n_words and n_same of these equal.  An overlap
    has at least 13 words, or the whole item if that is shorter, and four
    fifths of its words are equal.  Null and empty texts overlap nothing, nor
    do items of under six words, which occur in ordinary speech.  Rows
    without an id are left out.  Ids are whole numbers; repeated rows give one
    overlap.

    Seeds of documents are sent on only if a small filter built from the
    benchmark's seeds may hold them; a join then finds the items.
    """
    spark = docs.sparkSession

    def item_row(item, text):
        hashes = tokens(text).hashes
        own = () if len(hashes) < FEWEST_WORDS else SEEDS if len(hashes) >= LEAST_WORDS else (SHORT_SEED,)
        found = [(int(h), at) for values in seeds(hashes, own) for at, h in enumerate(values.view(np.int64))]
        yield item, hashes.view(np.int64).tolist(), [h for h, _ in found], [at for _, at in found]

    benchmark = saved(
        map_rows(
            items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long"), text_col),
            item_row,
            "item_id long, item_words array<long>, seeds array<long>, places array<int>",
        ),
        "benchmark-seeds",
    )
    seed_rows = benchmark.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    seed_rows = seed_rows.select("item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    known = spark.sparkContext.broadcast(build_filter(seed_rows, "seed"))
    # Short seeds fit in many places, so documents are searched for them only if an item needs them.
    any_short = not benchmark.where(F.size("item_words").between(FEWEST_WORDS, LEAST_WORDS - 1)).isEmpty()
    used = (*SEEDS, SHORT_SEED) if any_short else SEEDS
    longest = benchmark.agg(F.max(F.size("item_words"))).first()[0] or 0

    def regions(doc, text):
        words = tokens(text)
        hits: list[tuple[int, int]] = []
        for values in seeds(words.hashes, used):
            at = np.flatnonzero(known.value.may_hold(values))
            hits += zip(at.tolist(), values[at].view(np.int64).tolist(), strict=True)
        hits.sort()
        while hits:
            # Hits whose surroundings touch share one region.
            n = next((k for k in range(1, len(hits)) if hits[k][0] - hits[k - 1][0] > 2 * longest), len(hits))
            own, hits = hits[:n], hits[n:]
            a, b = max(0, own[0][0] - longest), own[-1][0] + longest
            yield (
                doc, words.hashes[a:b].view(np.int64).tolist(), words.starts[a:b].tolist(), words.ends[a:b].tolist(),
                [h for _, h in own], [at - a for at, _ in own],
            )

    near = saved(
        map_rows(
            docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col),
            regions,
            "doc_id long, words array<long>, starts array<int>, ends array<int>, seeds array<long>, places array<int>",
        ).withColumn("region", F.monotonically_increasing_id()),
        "seed-regions",
    )
    hits = near.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    hits = hits.select("region", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    aligned = hits.join(seed_rows, "seed").select("region", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    pairs = aligned.join(near.drop("seeds", "places"), "region").join(benchmark.select("item_id", "item_words"), "item_id")

    def verified(doc, item, shift, words, starts, ends, item_words):
        found = overlap(np.array(words), np.array(item_words), shift)
        if found:
            a, b, same = found
            yield doc, item, starts[a], ends[b - 1], b - a, same

    return map_rows(
        pairs.select("doc_id", "item_id", "shift", "words", "starts", "ends", "item_words"),
        verified,
        "doc_id long, item_id long, start long, end long, n_words int, n_same int",
    ).distinct()


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose document overlaps no benchmark item."""
    found = find_overlaps(docs, items, id_col=id_col, text_col=text_col)
    return without_ids(docs, saved(found.select(F.col("doc_id").alias(id_col)).distinct(), "leaks"), id_col)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of all documents with the benchmark."""
    return find_overlaps(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
