"""Audit how the sources of each language differ in their use of terms.

Terms are counted by sorting.  Most have up to 16 bytes and are packed into two
64-bit numbers, whose order is that of the bytes; numpy sorts these by radix and
counts runs.  Longer terms go to buckets of rows of equal width and are sorted
as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwise.llm.arrow_map import saved, slices

#: A term is kept if it occurs in so many documents of its language.
LEAST_DOCUMENTS = 3
#: Shares are counted in parts of this number.
PARTS = 1000**3
TOP_TERMS = 200
#: Bytes of text that a task packs and sorts at a time.
CHUNK = 4 << 20
#: Counted terms that a task holds before it passes them on.
HELD = 1_000_000

_INSIDE = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


class Runs(NamedTuple):
    """Counts of packed terms, by term, then group."""

    high: np.ndarray  # first eight bytes
    low: np.ndarray  # next eight bytes
    group: np.ndarray
    n: np.ndarray
    documents: np.ndarray


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """The stable order by unsigned keys, of which the last counts most: 16 bits a turn, which numpy sorts by radix."""
    order = np.arange(len(keys[0]))
    for key in keys:
        size = key.dtype.itemsize
        for digit in key.view(np.uint16).reshape(-1, size // 2).T:
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(changed)


def added(parts: list[Runs]) -> Runs:
    """Merge counts of the same term and group."""
    all_ = Runs(*map(np.concatenate, zip(*parts, strict=True)))
    all_ = Runs(*(c[radix_order(all_.group, all_.low, all_.high)] for c in all_))
    at = run_starts(all_.high, all_.low, all_.group)
    return Runs(all_.high[at], all_.low[at], all_.group[at], *(np.add.reduceat(c, at) if len(at) else c for c in all_[3:]))


def count_runs(texts: list[bytes], groups: np.ndarray) -> tuple[Runs, list[tuple[bytes, int, int, int]]]:
    """Count the terms of whole texts: packed ones, and long ones as (term, group, n, documents)."""
    data = b" ".join(texts) + b" " * 17
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_INSIDE[raw].view(np.int8), prepend=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    document = np.searchsorted(ends, starts, side="right")
    group = groups[document]

    # Eight bytes from any place; what lies behind the term is shifted out.
    eight = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))
    short = lengths <= 16
    at, size = starts[short], lengths[short]
    high, low = eight[at].astype(np.uint64), eight[at + 8].astype(np.uint64)
    spare = (8 * np.clip(8 - size, 0, 7)).astype(np.uint64)
    high = high >> spare << spare
    spare = (8 * np.clip(16 - size, 0, 7)).astype(np.uint64)
    low = np.where(size > 8, low >> spare << spare, np.uint64(0))
    keys = (group[short], document[short], low, high)
    order = radix_order(keys[0].astype(np.uint32), low, high)  # documents of a group stand in order
    group_, document_, low, high = (k[order] for k in keys)
    at = run_starts(high, low, group_)
    first = np.zeros(len(high), np.int64)
    first[run_starts(high, low, group_, document_)] = 1
    packed = Runs(high[at], low[at], group_[at].astype(np.uint32), np.diff(np.append(at, len(high))), np.add.reduceat(first, at) if len(at) else first)

    long: list[tuple[bytes, int, int, int]] = []
    width = 16
    while width < lengths.max(initial=0):
        places = np.flatnonzero((lengths > width) & (lengths <= 2 * width))
        width *= 2
        if not len(places):
            continue
        rows = np.array([data[starts[k] : starts[k] + lengths[k]] for k in places], f"S{width}")
        order = np.lexsort((document[places], group[places], rows))
        rows, group_, document_ = rows[order], group[places][order], document[places][order]
        at = run_starts(rows, group_)
        first = np.zeros(len(rows), np.int64)
        first[run_starts(rows, group_, document_)] = 1
        n = np.diff(np.append(at, len(rows)))
        long += zip(rows[at].tolist(), group_[at].tolist(), n.tolist(), np.add.reduceat(first, at).tolist(), strict=True)
    return packed, long


def count_terms(docs: DataFrame) -> DataFrame:
    """Counts of each task: lang, term, source, n and documents, from (text, lang, source)."""
    names = ["lang", "term", "source", "n", "documents"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        texts: list[bytes] = []
        owners: list[int] = []
        parts: list[Runs] = []
        size = 0

        def named(terms: pa.Array, group: np.ndarray, n: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
            lang, source = (pa.array(x, pa.string()).take(pa.array(group)) for x in zip(*groups, strict=True))
            return pa.RecordBatch.from_arrays([lang, terms.cast(pa.string()), source, pa.array(n, pa.int64()), pa.array(documents, pa.int64())], names=names)

        def sent(runs: Runs) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(runs.n), 50_000):
                part = Runs(*(c[k : k + 50_000] for c in runs))
                both = np.stack((part.high, part.low), axis=1).astype(">u8")
                yield named(pa.array(both.view("S16").ravel(), pa.binary()), *part[2:])

        def sort_chunk() -> Iterator[pa.RecordBatch]:
            nonlocal size, parts
            if not texts:
                return
            packed, long = count_runs(texts, np.array(owners))
            parts.append(packed)
            texts.clear(), owners.clear()
            size = 0
            if long:
                terms, *rest = zip(*long, strict=True)
                yield named(pa.array(terms, pa.binary()), *map(np.array, rest))
            if sum(len(p.n) for p in parts) > HELD:
                parts = [added(parts)]
                if len(parts[0].n) > HELD // 2:
                    yield from sent(parts.pop())

        for batch in slices(batches):
            for text, *group in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.append(text.encode("utf-8", "replace").lower())  # bytes: A to Z alone
                owners.append(groups.setdefault(tuple(group), len(groups)))
                size += len(texts[-1])
                if size > CHUNK:
                    yield from sort_chunk()
        yield from sort_chunk()
        if parts:
            yield from sent(added(parts))

    return docs.select("text", "lang", "source").mapInArrow(run, "lang string, term string, source string, n long, documents long")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * (counts + 1) / total), three digits a turn so that no product exceeds 64 bits."""
    digits, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        digits = digits * 1000 + more
    return digits + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Language(NamedTuple):
    sources: list[str]
    sizes: np.ndarray  # occurrences of kept terms in each source
    terms: int


def divergences(kept: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Of each task: the parts of every pair's sum, and the terms that may be among a group's first."""
    shared = kept.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                sources, sizes, n_terms = shared.value[lang]
                lists = rows["counts"]
                values = lists.flatten()
                counts = np.zeros((rows.num_rows, len(sources)), np.int64)
                column = pc.index_in(values.field(0), pa.array(sources)).to_numpy()
                counts[np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy()), column] = values.field(1).to_numpy()
                p = shares(counts, sizes + n_terms)
                total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for k in range(len(sources)):
                    total[:, k] += distance(p, p[:, k : k + 1]).sum(axis=0)
                whole = shares(rows["n"].to_numpy(), int(sizes.sum()) + n_terms)[:, None]
                far = np.where((counts > 0) & (p > whole), distance(p, whole), -1)
                terms = rows["term"].cast(pa.binary()).to_pylist()
                for k, source in enumerate(sources):
                    own = best.setdefault((lang, source), [])
                    at = np.flatnonzero(far[:, k] >= 0)
                    best[lang, source] = nsmallest(TOP_TERMS, own + [(-int(far[i, k]), terms[i]) for i in at])
        out = [(lang, g, "pair", s, int(total[a, b])) for lang, total in sums.items() for a, g in enumerate(shared.value[lang].sources) for b, s in enumerate(shared.value[lang].sources) if a != b]
        out += [(*group, "term", term.decode(), -value) for group, own in best.items() for value, term in own]
        columns = zip(*out, strict=True) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()], strict=True)], names=["lang", "source", "part", "item", "value"])

    return kept.mapInArrow(run, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """For each source of a language, its distance to every other one and the terms it overuses most.

    Returns lang, source, part (``pair`` or ``term``), item, value and rank.
    Terms are runs of ASCII letters and characters from U+0080, of which A to Z
    are lower-cased; those in LEAST_DOCUMENTS documents of the language count.
    A value is the squared difference of two shares by the second one, summed
    over all terms for a pair.  All arithmetic is in whole numbers.  Nulls
    count as empty strings, repeated rows as documents of their own.

    The driver holds one row for each source of each language, of which the
    result itself has all pairs.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    # One exchange by language and term serves both steps; tasks have added up their own counts before it.
    counted = count_terms(named).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = saved(terms.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")

    n_terms = dict(map(tuple, kept.groupBy("lang").count().collect()))
    found = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n")).collect()
    sizes = {(r[0], r[1]): r[2] for r in found}
    groups: dict[str, list[str]] = {}
    for lang, source in sorted(map(tuple, named.select("lang", "source").distinct().collect())):
        groups.setdefault(lang, []).append(source)
    languages = {lang: Language(own, np.array([sizes.get((lang, s), 0) for s in own]), n_terms.get(lang, 0)) for lang, own in groups.items()}

    parts = divergences(kept.select("lang", "term", "n", "counts"), languages)
    nothing = [(lang, g, "pair", s, 0) for lang, own in groups.items() if lang not in n_terms for g in own for s in own if g != s]
    parts = parts.union(docs.sparkSession.createDataFrame(nothing, parts.schema))
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
