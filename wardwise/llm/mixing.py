"""Mix sources to target weights by balanced sampling of whole documents (the cube method)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from wardwise.llm.arrow_map import groups_in_order, map_rows, saved, to_texts
from wardwise.llm.words import mixed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
#: Documents of one source that one task balances at a time.
BLOCK = 20_000
#: Settled documents of each source, on average, that may change places in the landing.
SPARE = 300
#: Documents of one source that the landing takes at most; while more are open, they fly again.
LANDING = 1_000
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """For each source its source_size, documents and the target number of words.

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times all words by them.  No target exceeds ``most`` times
    its source; what is over goes to the others by weight.  The table has one
    row for each source, so its windows are small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    table = table.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    table = table.withColumn("cap", most * F.col("source_size"))
    # A source is full if pouring until it is full takes no more than there is.
    every, up_to = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("w"))
    total = share * F.sum("source_size").over(every)
    poured = F.sum("cap").over(up_to) + F.col("cap") / F.col("w") * (F.sum("w").over(every) - F.sum("w").over(up_to))
    table = table.withColumn("total", total).withColumn("full", poured <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(every)
    shared = F.sum(F.when(~F.col("full"), F.col("w"))).over(every)
    return table.select("source", "source_size", "documents", F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("w") / shared).alias("target"))


def flight(units: list[tuple[int, float, int]]) -> Iterator[tuple[int, float]]:
    """Move chances to 0 or 1 while the expected numbers of words and of documents stay.

    ``units`` are (size, chance, random number).  Three open units always have
    a direction that changes neither total; a step along it, one way or the
    other, settles one of them at least.  Long documents come first, so that
    short ones stay open.  Yields each unit's place with its
    chance, which is open for the last two at most.
    """
    chance = [p for _, p, _ in units]
    pool: list[int] = []
    for k, p in enumerate(chance):
        if _NEAR < p < 1 - _NEAR:
            pool.append(k)
        if len(pool) < 3:
            continue
        a, b, c = (units[i][0] for i in pool)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        room = [((1 - chance[i]) / w if w > 0 else chance[i] / -w, chance[i] / w if w > 0 else (1 - chance[i]) / -w) for i, w in zip(pool, way, strict=True) if w]
        ahead, back = min(x for x, _ in room), min(x for _, x in room)
        step = ahead if units[k][2] * (ahead + back) < back * 2.0**64 else -back
        for i, w in zip(pool, way, strict=True):
            chance[i] += step * w
        pool = [i for i in pool if _NEAR < chance[i] < 1 - _NEAR]
    for k, p in enumerate(chance):
        yield k, p if k in pool else float(round(p))


def landing(units: list[tuple[int, float, int]]) -> Iterator[tuple[int, float]]:
    """Settle the last open units so that the number of words changes least.

    What rounding them adds or takes is then evened out by exchanging taken
    documents for others, which leaves the number of documents alone.
    """
    settled = dict(flight(units))
    expected = sum(size * p for size, p, _ in units)
    sizes = np.array([u[0] for u in units], float)
    taken = np.array([round(settled[k]) for k in range(len(units))]) > 0
    for _ in range(SPARE):
        over = sizes[taken].sum() - expected
        out, into = np.flatnonzero(taken), np.flatnonzero(~taken)
        if not len(out) or not len(into):
            break
        # For each taken document, the others whose sizes enclose the one that would even it out.
        into = into[np.argsort(sizes[into], kind="stable")]
        above = np.searchsorted(sizes[into], sizes[out] - over)
        near = np.stack([np.maximum(above - 1, 0), np.minimum(above, len(into) - 1)])
        after = np.abs(over - sizes[out] + sizes[into[near]])
        if after.min() >= abs(over):
            break
        side, i = np.unravel_index(after.argmin(), after.shape)
        taken[out[i]], taken[into[near[side, i]]] = False, True
    yield from enumerate(taken.astype(float).tolist())


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each row of ``docs``: doc_id, size, source_size, target, copies and taken.

    ``size`` is the text's number of words (null: 0), ``copies`` how often the
    mix takes the document, 0 to 2, and ``taken`` the words this makes.  The
    words taken from a source come within about a document of its target.
    The same rows give the same mix, however they are dealt to tasks.  A null
    source is a source of its own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(source_col).cast("string"), F.col(text_col))
    # Splitting bytes at blanks means U+0020 and U+0009 to U+000D.
    sizes = saved(map_rows(rows, lambda key, source, text: [(key, source, len((text or "").encode("utf-8", "replace").split()))], f"doc_id {id_type}, source string, size long"), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("doc_id", "size")
    units = (
        sizes.join(F.broadcast(targets) if targets.count() < 100_000 else targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(rate + _NEAR))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", draw)
        .withColumn("block", F.pmod(F.xxhash64("draw"), F.ceil(F.col("documents") / BLOCK)))
        .withColumn("spare", (F.col("chance") > 0) & (F.pmod(F.xxhash64("draw", F.lit("spare")), "documents") < SPARE))
        .select("source", "block", "draw", "doc_id", "size", "chance", "whole", "source_size", "target", "spare")
    )

    def settle(df: DataFrame, work) -> DataFrame:
        def run(batches):
            for (source, block), group in groups_in_order(batches, 2):
                random = [int(x) for x in mixed(np.array([u[0] for u in group], np.int64).view(np.uint64))]
                chances = work([(u[2], u[3], r) for u, r in zip(group, random, strict=True)])
                out = [(source, block, *group[k][:3], p, *group[k][4:]) for k, p in chances]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

        names, kinds = df.columns, [f.type for f in to_arrow_schema(df.schema)]
        return df.repartition("source", "block").sortWithinPartitions("source", "block", F.desc("size"), "draw", "doc_id").mapInArrow(run, df.schema)

    is_open = "spare or chance > 0 and chance < 1"
    settled, most = [], None
    while True:
        flown = saved(settle(units, flight), "flight")
        settled.append(flown.where(f"not ({is_open})"))
        units = flown.where(is_open)
        still_open = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        # Rows that repeat one document may all be spare; then another flight settles nothing more.
        if still_open <= LANDING or most is not None and still_open >= most:
            break
        most = still_open
        units = units.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(len(settled))), F.lit(-(-most // BLOCK))).cast("long"))
    landed = settle(units.withColumn("block", F.lit(0).cast("long")), landing)
    copies = (F.col("whole") + F.col("chance").cast("long")).cast("long")
    return reduce(DataFrame.union, settled, landed).select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix takes them.

    Rows that share an id are taken alike.
    """
    taken = mix(docs, id_col, text_col, source_col).where("copies > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    taken = to_texts(saved(taken, "taken"))
    times = F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("__time")
    return docs.join(taken, F.col(id_col).eqNullSafe(F.col("__id"))).select(*[docs[c] for c in docs.columns], times).drop("__time")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the default mix takes from every document."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
