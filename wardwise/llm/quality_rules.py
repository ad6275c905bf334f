"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardwise.llm.arrow_map import map_rows, slices
from wardwise.llm.words import code_points, covered, not_blank, repeated_runs, words_of

SYMBOLS = "#*$%&|<>"

#: Largest share of a text's word characters that repeated word runs of each length may cover.
NGRAM_SHARES = {5: 0.45, 7: 0.4, 10: 0.35}
#: Largest share of its characters in lines that repeat an earlier line.
LINE_SHARE = 0.3
#: Largest number of symbols for each word.
SYMBOLS_PER_WORD = 0.1


class Repetition(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_share: float
    ngram_shares: list[float]
    base_failed: bool
    kept: bool


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, ngram_shares array<double>, base_failed boolean, kept boolean"
)


def measure(text: str | None) -> Repetition:
    """Measure one whole text and judge it.

    A null text counts as empty, has no words and fails.  ``n_repeat_words``
    counts the words in three-word windows that occur twice or more; a text
    fails outright with under 50 words or with over half of them repeated so.
    Otherwise the shares of characters in repeated lines and in repeated runs
    of 5, 7 and 10 words decide, and the number of symbols.
    """
    text = text or ""
    points = code_points(text)
    words = words_of(points, not_blank(points))
    n, sizes = len(words.hashes), words.ends - words.starts
    chars = int(sizes.sum())

    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)

    widths = (3, *NGRAM_SHARES)
    inside = [covered(starts, width, n) for starts, width in zip(repeated_runs(words.hashes, widths), widths, strict=True)]
    n_repeat = int(inside[0].sum())
    shares = [float(sizes[x].sum()) / chars if chars else 0.0 for x in inside[1:]]
    line_share = dup_chars / len(text) if text else 0.0
    n_symbols = sum(map(text.count, SYMBOLS))
    failed = n < 50 or 100 * n_repeat > 50 * n
    kept = (
        not failed
        and line_share <= LINE_SHARE
        and all(share <= most for share, most in zip(shares, NGRAM_SHARES.values(), strict=True))
        and n_symbols <= SYMBOLS_PER_WORD * n
    )
    return Repetition(n, chars, n_symbols, dup_lines, n_repeat, line_share, shares, failed, kept)


def repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, the measures and the verdict ``kept``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), lambda key, text: [(key, *measure(text))], f"`{id_col}` {id_type}, {SCHEMA}")


def passing(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([measure(text).kept for text in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition(spark.read.parquet(f"{folder}/documents.parquet"))
