"""Documents that share most of their five-word runs: an exact Jaccard join behind MinHash prefix trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.llm.arrow_map import groups_in_order, map_rows, saved, without_ids
from wardwise.llm.components import connected_components
from wardwise.llm.id_filter import build_filter
from wardwise.llm.words import code_points, mixed, not_blank, windows, words_of

WIDTH = 5
THRESHOLD = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.999
#: Rows of one group that a task compares with each other or with another block.
BLOCK = 1024
#: Estimates from TREES * DEPTH hashes that lie four deviations under the threshold are not looked at.
ESTIMATE = THRESHOLD - 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / (TREES * DEPTH))

_RANDOM = mixed(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FLIPS, _FACTORS = _RANDOM[: TREES * DEPTH], _RANDOM[TREES * DEPTH :] | np.uint64(1)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The prefix at which shortening may end: pairs at the threshold then meet in some tree often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of five lower-case words, as sorted hashes; a shorter text is one run."""
    points = code_points((text or "").lower())
    hashes = words_of(points, not_blank(points)).hashes
    return np.unique(windows(hashes, range(min(WIDTH, len(hashes))))) if len(hashes) else hashes


def signature(values: np.ndarray) -> np.ndarray:
    """The least of each of TREES * DEPTH hashes over a set, as 32 bits."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(values), 512):
        np.minimum(least, ((values[k : k + 512, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def prefixes(signed: np.ndarray, length: int) -> np.ndarray:
    """For each tree, the hash of its number and of the first hashes on its path."""
    paths = signed.reshape(TREES, DEPTH)[:, :length].astype(np.uint64)
    state = np.arange(TREES, dtype=np.uint64)
    for k in range(length):
        state = mixed(state * np.uint64(0x9E3779B97F4A7C15) + paths[:, k])
    return state.view(np.int64)


def in_cells(df: DataFrame, group: str, size: str) -> DataFrame:
    """Deal each group out in cells, so that every two of its rows meet in one and no cell exceeds two blocks.

    Adds cell (two block numbers) and block.  A group of up to BLOCK rows is
    one cell.
    """
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    df = df.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    df = df.withColumn("other", other)
    cell = F.least("block", "other") * F.lit(1 << 20) + F.greatest("block", "other")
    return df.withColumn("cell", cell.cast("long")).drop("other")


def by_cell(df: DataFrame, group: str, rest: tuple[str, ...], work: Callable[[list[tuple], bool], Iterator[tuple]], schema: str) -> DataFrame:
    """Call ``work`` with the rows of each cell (block, id and ``rest``) and whether it joins two blocks."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64()}[c.split()[1]] for c in schema.split(", ")]

    def run(batches):
        out: list[tuple] = []
        for (_, cell), rows in groups_in_order(batches, 2):
            out += work(rows, cell >> 20 != cell & ((1 << 20) - 1))
            if len(out) >= 10_000:
                yield as_batch(out)
                out = []
        yield as_batch(out)

    def as_batch(rows):
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return df.select(group, "cell", "block", "id", *rest).repartition(group, "cell").sortWithinPartitions(group, "cell").mapInArrow(run, schema)


def groups_of(ids: list[int], similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Each id that ``similar`` connects to a lesser one, with the least it is connected to.

    A row is compared only with rows not reached so far.
    """
    left = np.arange(len(ids))
    while len(left):
        group, left = [left[0]], left[1:]
        for at in group:  # grows on the way
            if not len(left):
                break
            found = similar(at, left)
            group += left[found].tolist()
            left = left[~found]
        root = min(ids[k] for k in group)
        yield from ((ids[k], root) for k in group if ids[k] != root)


def alike(rows: list[tuple], _: bool) -> Iterator[tuple]:
    """Rows whose signatures agree in enough places, tied to the least of them.

    The rows lie below one node of a tree.  Sorted by their paths, those with
    a long common prefix are neighbours.  The matched prefix starts at the
    tree's full depth and is shortened hash by hash up to that node, or until
    all rows are one family; each length compares only rows that it brings
    together and that are not tied yet.
    """
    signed = np.stack([np.frombuffer(r[2], np.uint32) for r in rows])
    first = rows[0][3] * DEPTH
    order = np.lexsort(signed[:, first : first + DEPTH].T[::-1])
    signed, ids = signed[order], np.array([r[1] for r in rows])[order]
    paths = signed[:, first : first + DEPTH]
    common = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    family = np.arange(len(rows))
    branch = family
    for length in range(DEPTH, common.min(initial=DEPTH) - 1, -1):
        starts = np.concatenate(([0], np.flatnonzero(common < length) + 1, [len(rows)]))
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if (family[a:b] != family[a]).any():
                tie(signed, family, branch, np.arange(a, b))
        if (family == family[0]).all():
            break
        branch = np.repeat(starts[:-1], np.diff(starts))
    least = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(least, family, ids)
    roots = least[family]
    yield from zip(ids[ids != roots].tolist(), roots[ids != roots].tolist(), strict=True)


def tie(signed: np.ndarray, family: np.ndarray, branch: np.ndarray, left: np.ndarray) -> None:
    """Make one family of those among the rows ``left`` that similar signatures connect; rows of one branch were compared before."""
    while len(left):
        own = family[left] == family[left[0]]
        group, left = left[own].tolist(), left[~own]
        for at in group:  # grows on the way
            if not len(left):
                break
            others = left[branch[left] != branch[at]]
            found = others[(signed[others] == signed[at]).mean(axis=1) >= ESTIMATE]
            if len(found):
                reached = np.isin(family[left], family[found])
                group += left[reached].tolist()
                left = left[~reached]
        family[group] = family[group[0]]


def verified(rows: list[tuple], across: bool) -> Iterator[tuple]:
    """Exact similarities within a cell: for each row the number of its links, and the least row that links connect it to.

    The last column tells whether the family has other cells, which may
    connect further rows.
    """
    block, ids = np.array([r[0] for r in rows]), [r[1] for r in rows]
    sets, weights = [np.frombuffer(r[2], np.uint64) for r in rows], np.array([r[3] for r in rows])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(rows)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
    often = np.bincount(column)[column] > 1
    column, owner = np.unique(column[often], return_inverse=True)[1], owner[often]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    step = 2048
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + step, step))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((len(rows), step), np.float32)
        part[owner[a:b], column[a:b] - k * step] = 1
        used = np.flatnonzero(part.any(axis=1))
        part = part[used, : column[b - 1] - k * step + 1] if b > a else part[:0]
        shared[np.ix_(used, used)] += part @ part.T
    linked = shared >= THRESHOLD * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if across:
        linked &= block[:, None] != block
    links = linked @ weights
    split = rows[0][4]
    yield from ((ids[k], ids[k], int(links[k]), split) for k in np.flatnonzero(links))
    yield from ((a, b, 0, split) for a, b in groups_of(ids, lambda at, left: linked[at, left]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their five-word
    runs is 0.8 or more.  ``n_links`` counts the other documents a document is
    linked to, copies included; ``class_id`` is the least id among all that
    links connect.  A null text or one without words is linked to nothing.
    Rows without an id get no class.

    Texts with equal runs become one row first.  The others meet where the
    paths of their signatures share a prefix in some sorted tree; signatures
    that agree in enough places form families, within which every pair is
    compared exactly.  Links are counted inside the tasks and never written as pairs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    length = prefix_length()

    def sketch(doc, text):
        values = shingles(text)
        if doc is None or not len(values):
            yield doc, None, None, None, None
            return
        signed = signature(values)
        yield doc, int(values.sum().view(np.int64)), int(mixed(values).sum().view(np.int64)), signed.tobytes(), prefixes(signed, length).tolist()

    sketches = saved(map_rows(rows, sketch, "doc_id long, set_a long, set_b long, signed binary, paths array<long>"), "sketches")
    worded = sketches.where("set_a is not null")
    texts = saved(worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "texts")

    firsts = worded.select(F.col("doc_id").alias("id"), "set_a", "set_b", "paths").join(texts.select("id", "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
    paths = firsts.select("id", F.posexplode("paths").alias("tree", "path")).distinct()
    crowded = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(paths.join(crowded, "path"), "paths")
    signatures = worded.select(F.col("doc_id").alias("id"), "signed").join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    rough = by_cell(in_cells(met.join(signatures, "id"), "path", "n"), "path", ("signed", "tree"), alike, "a long, b long")
    families = connected_components(rough)
    families = saved(families.union(families.select("root", "root").distinct()).toDF("id", "family"), "families")

    wanted = spark.sparkContext.broadcast(build_filter(families, "id"))

    def runs(doc, text):
        if wanted.value.may_hold(np.array([doc]))[0]:
            yield doc, shingles(text).tobytes()

    sets = map_rows(rows.where("doc_id is not null"), runs, "id long, runs binary").join(families, "id").dropDuplicates(["id"])
    sized = sets.join(families.groupBy("family").agg(F.count("*").alias("n")), "family").join(texts.select("id", "copies"), "id")
    sized = sized.withColumn("split", (F.col("n") > BLOCK).cast("long"))
    found = saved(by_cell(in_cells(sized, "family", "n"), "family", ("runs", "copies", "split"), verified, "a long, b long, links long, split long"), "links")
    links = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = found.where("split = 0 and a != b").select("a", "b").union(connected_components(found.where("split = 1").select("a", "b"))).toDF("id", "root")

    judged = texts.join(links, "id", "left").join(classes, "id", "left")
    judged = judged.select("set_a", "set_b", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("doc_id", "set_a", "set_b").join(judged, ["set_a", "set_b"], "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the least id of their class."""
    found = near_duplicates(docs, id_col, text_col).where("doc_id != class_id")
    return without_ids(docs, saved(found.select(F.col("doc_id").alias(id_col)).distinct(), "duplicates"), id_col)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
