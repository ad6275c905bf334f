"""Tell a text's language from the average of its letter groups' embeddings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.llm.arrow_map import map_rows
from wardwise.llm.words import code_points

BUCKETS = 1 << 15
SIZE = 16
#: Documents of each language to learn from, on average; the rest of a language is not needed.
SAMPLE = 400
#: Words in the snippets that stand for short texts beside each whole one.
SNIPPETS = (2, 6, 20)
EPOCHS = 6
RATE = 4.0
#: Share of right answers that accepted texts are to have.
PRECISION = 0.99
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _LETTERS[0]


def groups(text: str | None) -> np.ndarray:
    """Buckets of all groups of one to three letters within words, whose ends count as letters; empty without a letter."""
    points = code_points((text or "").lower())
    letters = np.concatenate(([0], np.where(_is_letter()[points], points, 0), [0])).astype(np.uint32)
    stream = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    if len(stream) < 3:
        return np.empty(0, np.int64)
    a, b, c = stream[:-2], stream[1:-1], stream[2:]
    first = b * np.uint32(0x9E3779B1)
    pair = first ^ (c * np.uint32(0x85EBCA77) + np.uint32(1))
    triple = (pair ^ (a * np.uint32(0xC2B2AE3D) + np.uint32(2)))[b != 0]
    mixed = np.concatenate((first[b != 0], pair, triple))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(17)).astype(np.int64)


class LanguageModel(NamedTuple):
    """The trained layers, folded into one table of each bucket's part of every language's score."""

    languages: list[str]
    table: np.ndarray  # BUCKETS x languages
    bias: np.ndarray
    least: float  # score from which an answer is accepted

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether it is accepted; UNKNOWN without a letter or without anything learned."""
        found = groups(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, False
        chances = softmax(self.table[found].mean(axis=0, dtype=np.float64) + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray, int]]) -> LanguageModel:
    """Train on (language, buckets, weights, document) by stochastic gradient descent.

    A fifth of the documents is kept apart, with all their snippets.  On these the scores are
    calibrated: divided by the temperature of the highest likelihood, and
    accepted from the least score above which PRECISION of the answers are
    right.
    """
    languages = sorted({e[0] for e in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    random = np.random.default_rng(7)
    documents = np.array([e[3] for e in examples])
    held_out = np.isin(documents, random.permutation(np.unique(documents))[::5])
    labels = np.array([languages.index(e[0]) for e in examples])
    apart, used = np.flatnonzero(held_out), np.flatnonzero(~held_out)
    embeddings = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    layer = random.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def averages(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids = np.concatenate([examples[k][1] for k in batch])
        weights = np.concatenate([examples[k][2] for k in batch])[:, None]
        sizes = np.array([len(examples[k][1]) for k in batch])
        return ids, weights, sizes, np.add.reduceat(embeddings[ids] * weights, np.cumsum(sizes) - sizes)

    steps = EPOCHS * -(-len(used) // 32)
    for step in range(steps):
        batch = random.choice(used, min(32, len(used)), replace=False) if len(used) else apart
        ids, weights, sizes, hidden = averages(batch)
        error = softmax(hidden @ layer + bias)
        error[np.arange(len(batch)), labels[batch]] -= 1
        rate = np.float32(RATE * (1 - step / steps) / len(batch))
        back = error @ layer.T
        layer -= rate * hidden.T @ error
        bias -= rate * error.sum(axis=0)
        np.subtract.at(embeddings, ids, rate * weights * np.repeat(back, sizes, axis=0))

    scores = np.concatenate([averages(apart[k : k + 256])[3] @ layer + bias for k in range(0, len(apart), 256)]).astype(np.float64)
    likelihood = {t: np.log(softmax(scores / t)[np.arange(len(apart)), labels[apart]] + 1e-12).sum() for t in np.geomspace(0.1, 10, 41)}
    heat = max(likelihood, key=likelihood.get)
    chances = softmax(scores / heat)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels[apart]
    falling = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[falling]) >= PRECISION * np.arange(1, len(apart) + 1))
    least = float(best[falling[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, (embeddings @ layer / heat).astype(np.float32), bias / heat, least)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn the languages of ``labelled``; rows without an id, a language or a letter teach nothing.

    A bounded sample is enough for this model: about ``sample`` documents of
    each language, chosen by their ids.  Tasks count their letter groups, and
    only the counts come to the driver.
    """
    labelled = labelled.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return fit([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def count(document, lang, text):
        words = (text or "").split()
        for part in [text, *(" ".join(words[len(words) // 3 :][:n]) for n in SNIPPETS)]:
            ids, counts = np.unique(groups(part), return_counts=True)
            if len(ids):
                yield lang, ids.tolist(), (counts / counts.sum()).tolist(), document

    chosen = labelled.where(draw < F.element_at(share, F.col(lang_col))).select(F.xxhash64(id_col), lang_col, text_col)
    rows = map_rows(chosen, count, "lang string, ids array<int>, weights array<float>, document long").toArrow()
    columns = (rows["lang"].to_pylist(), rows["ids"], rows["weights"], rows["document"].to_pylist())
    examples = [(lang, i.values.to_numpy().astype(np.int64), w.values.to_numpy(), d) for lang, i, w, d in zip(*columns, strict=True)]
    # The order of rows depends on which task ends first; training must not.
    return fit(sorted(examples, key=lambda e: (e[0], len(e[1]), e[1].tobytes(), e[2].tobytes(), e[3])))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, lang_pred, score and accepted.

    ``lang_pred`` is the most likely of the learned languages, or ``und`` for
    a null text or one without a letter.  ``accepted`` is false where the
    score is too low to be relied on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), lambda key, text: [(key, *shared.value.predict(text))], f"`{id_col}` {id_type}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
