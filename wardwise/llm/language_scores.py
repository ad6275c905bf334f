"""Score whole texts by a recurrent language model learned from the corpus.

Word counts cover every text that may teach.  The network knows the most
frequent words by codes; all others fall into a few classes by their spelling,
within which their counts decide.  A text's score is the logarithm of a proper
probability for any words, beside that of the counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardwise.llm import gated_network as gated
from wardwise.llm.arrow_map import saved, slices
from wardwise.llm.words import stretch_hashes

#: Words with codes, the end among them; the rest share SHAPES codes.
CODES = 1024
SHAPES = 8
#: The most frequent words, whose counts are sent to all tasks (4 MB); those of the others are joined.
KNOWN = 1 << 18
#: What every count is raised by.
ADDED = 0.1
#: Parts of the teaching texts, out of the sum; networks of all tasks are averaged after each.
ROUNDS = (1, 2, 4, 8)
#: Tokens that a task learns from at least, if there are so many.
LESSON = 1_000_000
#: Bytes of text, and tokens, that a task works on at a time.
CHUNK = 4 << 20
POOL = 2_000_000
#: Pieces of a network that are summed apart.
PIECES = 16

_INSIDE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit numbers of all words, whose last three bits tell the shape, and the number of words of each text.

    The shape tells whether a word
    is long, ends in a letter, and has letters beyond ASCII.
    """
    data = b" ".join(texts) + b" " * 9
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_INSIDE[raw].view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    beyond = np.append(0, np.cumsum(raw >= 0x80))
    shape = (ends - starts > 8) + 2 * _LETTER[raw[ends - 1]] + 4 * (beyond[ends] > beyond[starts])
    places = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return (stretch_hashes(data, starts, ends) & ~np.uint64(7) | shape.astype(np.uint64)).view(np.int64), np.diff(places)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Rows of a few megabytes of texts, without the text, which comes last, with their words."""
    rows: list[tuple] = []
    texts: list[bytes] = []
    size = 0
    for batch in slices(batches):
        for *row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows.append(tuple(row))
            texts.append((text or "").encode("utf-8", "replace").lower())  # bytes: A to Z alone
            size += len(texts[-1])
            if size > CHUNK:
                yield rows, *word_ids(texts)
                rows, texts, size = [], [], 0
    if rows:
        yield rows, *word_ids(texts)


def count_words(texts: DataFrame) -> DataFrame:
    """Every word's number and count, from a table with one column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def added() -> tuple[np.ndarray, np.ndarray]:
            words, counts = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(words)
            words, counts = words[order], counts[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
            return words[first], np.add.reduceat(counts, first) if len(first) else counts

        def sent() -> Iterator[pa.RecordBatch]:
            words, counts = added()
            for k in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[k : k + 100_000]), pa.array(counts[k : k + 100_000])], names=["word", "n"])

        for _, words, _ in chunks(batches):
            held.append(np.unique(words, return_counts=True))
            if sum(len(w) for w, _ in held) > POOL:
                held = [added()]
                if len(held[0][0]) > POOL // 2:
                    yield from sent()
                    held = []
        if held:
            yield from sent()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words by their numbers, and what the counts of all words sum to."""

    words: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    texts: int
    total: int  # tokens, ends included
    distinct: int
    code_counts: np.ndarray
    shape_words: np.ndarray  # distinct words of each shape that have no code

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's code and its count, or -1 where that must be looked up."""
        if not len(self.words):
            return CODES + (words & 7), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        codes = np.where(found, self.codes[at], 0)
        return np.where(codes > 0, codes, CODES + (words & 7)), np.where(found, self.counts[at], -1)


def vocabulary(counted: DataFrame, texts: int) -> Vocabulary:
    """Gather up to KNOWN of the most frequent words, all of a count or none, and the sums over all."""
    sums = {r[0]: r[1:] for r in counted.groupBy(F.col("word").bitwiseAND(7)).agg(F.sum("n"), F.count("*")).collect()}
    # Every count has a word at least, so no more than KNOWN counts matter.
    by_count = counted.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN).collect()
    least, words_so_far = math.inf, 0
    for n, more in by_count:
        words_so_far += more
        if words_so_far > KNOWN:
            break
        least = n
    top = counted.where(F.col("n") >= least).toArrow()
    words, counts = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((words, -counts))
    words, counts = words[order], counts[order]
    codes = np.where(np.arange(len(words)) < CODES - 1, np.arange(len(words)) + 1, 0)
    code_counts = np.zeros(CODES + SHAPES)
    code_counts[0] = texts
    coded = codes > 0
    code_counts[codes[coded]] = counts[coded]
    shapes, n_words = np.array([sums.get(k, (0, 0)) for k in range(SHAPES)], np.int64).T
    code_counts[CODES:] = shapes - np.bincount(words[coded] & 7, counts[coded], SHAPES)
    order = np.argsort(words)
    return Vocabulary(
        words[order], counts[order], codes[order], texts, int(shapes.sum()) + texts, int(n_words.sum()) + (texts > 0),
        code_counts, n_words - np.bincount(words[coded] & 7, minlength=SHAPES),
    )


def encoded_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each (id, learns, text): codes with the end, sums of logarithms, and the words still to be looked up.

    ``base`` is the part of the counts' own score that is known by now;
    ``within`` is what words without a code add to the network's.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    key, learns, _ = rows.schema
    schema = f"`{key.name}` {key.dataType.simpleString()}, {learns.name} boolean, n_tokens long, n_known long, base double, within double, codes binary, others array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        shape_total = np.log10(known.code_counts[CODES:] + ADDED * (known.shape_words + 1))
        total = math.log10(known.total + ADDED * (known.distinct + 1))
        end = math.log10(known.texts + ADDED)
        for own, words, sizes in chunks(batches):
            codes, counts = known.encode(words)
            text = np.repeat(np.arange(len(own)), sizes)
            found, rare = counts >= 0, codes >= CODES
            logs = np.where(found, np.log10(np.maximum(counts, 0) + ADDED), 0)
            base = np.bincount(text, logs, len(own)) + end - (sizes + 1) * total
            within = np.bincount(text[rare], logs[rare] - shape_total[codes[rare] - CODES], len(own))
            ends = np.cumsum(sizes)
            parts = np.split(np.insert(codes, ends, gated.END).astype(np.uint16), ends + np.arange(1, len(ends) + 1))[:-1]
            others = np.concatenate(([0], np.cumsum(np.bincount(text[~found], minlength=len(own)))))
            keys, flags = zip(*own, strict=True)
            columns = [
                pa.array(keys, batch_type), pa.array(flags, pa.bool_()), pa.array(sizes + 1), pa.array(np.bincount(text[found], minlength=len(own)) + (known.texts > 0)),
                pa.array(base, pa.float64()), pa.array(within, pa.float64()), pa.array([p.tobytes() for p in parts], pa.binary()), pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(words[~found])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    batch_type = to_arrow_type(key.dataType)
    names = [key.name, learns.name, "n_tokens", "n_known", "base", "within", "codes", "others"]
    return rows.mapInArrow(run, schema)


def averaged(lessons: DataFrame, net: gated.Network) -> gated.Network:
    """Let every task train the network on its own texts, and average what they learn by their tokens."""
    shared = lessons.sparkSession.sparkContext.broadcast(net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, tokens = gated.Learner(shared.value), 0
        held: list[np.ndarray] = []
        for batch in batches:
            held += [np.frombuffer(c, np.uint16) for c in batch["codes"].to_pylist()]
            if sum(map(len, held)) > POOL:
                tokens += sum(map(len, held))
                learner.read(np.concatenate(held))
                held = []
        if held:
            tokens += sum(map(len, held))
            learner.read(np.concatenate(held))
        if tokens:
            weights = np.concatenate([w.ravel() for w in learner.net]).astype(np.float64) * tokens
            pieces = [p.tobytes() for p in np.array_split(weights, PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES)), pa.array(pieces), pa.array([tokens] * PIECES)], names=["piece", "weights", "tokens"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        tokens: dict[int, int] = {}
        for batch in batches:
            for piece, weights, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(weights)
                tokens[piece] = tokens.get(piece, 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([w.tobytes() for w in sums.values()], pa.binary()), pa.array(list(tokens.values()), pa.int64())],
            names=["piece", "weights", "tokens"],
        )

    schema = "piece long, weights binary, tokens long"
    learned = saved(lessons.select("codes").mapInArrow(learn, schema), "networks")
    rows = learned.repartition("piece").mapInArrow(add, schema).orderBy("piece").collect()
    if not rows:
        return net
    flat = np.concatenate([np.frombuffer(r.weights) / r.tokens for r in rows]).astype(np.float32)
    edges = np.cumsum([w.size for w in net])[:-1]
    return gated.Network(*(p.reshape(w.shape) for p, w in zip(np.split(flat, edges), net, strict=True)))


def train(encoded: DataFrame, vocabulary: Vocabulary) -> gated.Network:
    """Read every teaching text once, in rounds that grow; each begins with the average of the one before."""
    net = gated.start(vocabulary.code_counts, CODES)
    draw = F.pmod(F.xxhash64("row"), F.lit(sum(ROUNDS)))
    before = 0
    for part in ROUNDS:
        lessons = encoded.where("learns").where((draw >= before) & (draw < before + part))
        tasks = max(1, vocabulary.total * part // sum(ROUNDS) // LESSON)
        net = averaged(lessons.coalesce(tasks), net)
        before += part
    return net


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, learns, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words between blanks, with A to Z lower-cased, then the text's
    end.  ``base_score`` sums the logarithms (to base 10) of their smoothed
    shares in the texts that teach; ``score`` is the network's for the same
    tokens.  Null texts are empty, repeated rows are texts of their own, and a
    null in ``learns`` counts as false.
    """
    rows = docs.select(F.col(id_col), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text_col).alias("text"))
    teaching = rows.where("learns").select("text")
    counted = saved(count_words(teaching), "word-counts")
    known = vocabulary(counted, teaching.count())
    encoded = saved(encoded_texts(rows, known).withColumn("row", F.monotonically_increasing_id()), "codes")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def scored() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            texts = [np.frombuffer(c, np.uint16) for c in table["codes"].to_pylist()]
            found = gated.score(shared.value, texts) / math.log(10) + table["within"].to_numpy()
            return table.drop(["codes", "within"]).append_column("score", pa.array(found)).to_batches()[0]

        for batch in batches:
            held.append(batch)
            size += batch["codes"].nbytes // 2
            if size > POOL:
                yield scored()
                held, size = [], 0
        if size:
            yield scored()

    columns = encoded.select("row", id_col, "learns", "n_tokens", "n_known", "base", "within", "codes")
    fields = columns.drop("within", "codes").schema.add("score", "double")
    found = columns.mapInArrow(run, fields)

    # Rarer words: their counts are joined, and add the same to both scores.
    others = encoded.select("row", F.explode("others").alias("word")).join(counted, "word", "left")
    count = F.coalesce("n", F.lit(0))
    others = others.groupBy("row").agg(F.sum(F.log10(count + ADDED)).alias("more"), F.count("n").alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    return found.join(others, "row", "left").select(
        id_col, "learns", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model learned from nine tenths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(docs, learns).select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
