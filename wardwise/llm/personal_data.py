"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Mentions of numbers and addresses are the nodes of a chain; those that repeat
or resemble each other are also linked directly, however far apart they stand.
Messages along both kinds of links carry what a clear mention shows to unclear
ones of the same value.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.llm.arrow_map import map_rows

KINDS = ("email", "ip", "card", "phone")
#: Documents, on average, whose mentions train the field.
SAMPLE = 20_000
#: Probability from which the field's own finds count.
SURE = 0.9
TURNS = 30

_HINT = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]{0,2}[0-9][ ().0-9-]*[0-9](?![A-Za-z0-9])")
_HOST = re.compile(r"[A-Za-z0-9.-]*")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right counts double, as the sum of its digits; the total ends in 0."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def addresses(text: str, domain: re.Pattern[str]) -> list[tuple[int, int]]:
    """Runs around each @, from left to right and without overlap; each character is looked at once or twice."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = domain.match(text, at + 1)
        if start < at and match:
            done = match.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: e-mail addresses, IP addresses, card numbers that pass Luhn's test, and phone numbers."""
    if not _HINT.search(text):
        return []
    found = [Span("email", a, b, True) for a, b in addresses(text, _DOMAIN)]
    found += [Span("ip", *m.span(), True) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append(Span(kind, *m.span(), True))
    return found


class Mention(NamedTuple):
    start: int
    end: int
    features: int  # one bit each
    value: str  # equal for mentions that are linked
    label: int  # 0: unknown, else a kind's place in KINDS plus 1


FEATURES = 14


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """Numbers of seven digits or more and everything around an @, in order, labelled where a pattern found them."""
    places = [(a, b, True) for a, b in addresses(text, _HOST)]
    places += [(*m.span(), False) for m in _NUMBER.finditer(text) if sum(c.isdigit() for c in m[0]) >= 7]
    places.sort()
    spans, found, k = sorted(spans, key=lambda s: s.start), [], 0
    for start, end, address in places:
        while k < len(spans) and spans[k].end <= start:
            k += 1
        label = KINDS.index(spans[k].kind) + 1 if k < len(spans) and spans[k].start < end else 0
        value = text[start:end]
        digits = re.sub(r"[^0-9]", "", value)
        n = len(digits)
        shape = (
            True, address, address and "." in value.partition("@")[2], "+" in value, "(" in value, value.count(".") == 3,
            "-" in value, " " in value, n < 10, 10 <= n <= 11, 12 <= n <= 13, 14 <= n <= 19, n > 19, n > 0 and passes_luhn(digits),
        )
        key = "@" + value.partition("@")[0].lower() if address else digits[-7:]
        found.append(Mention(start, end, sum(1 << i for i, x in enumerate(shape) if x), key, label))
    return found


def links(nodes: list[Mention]) -> tuple[np.ndarray, int]:
    """Pairs of neighbours, then of each mention with the next one of its value, and the number of the former."""
    last: dict[str, int] = {}
    skips = []
    for k, node in enumerate(nodes):
        if node.value in last:
            skips.append((last[node.value], k))
        last[node.value] = k
    chain = [(k, k + 1) for k in range(len(nodes) - 1)]
    return np.array(chain + skips, int).reshape(-1, 2), len(chain)


class Field(NamedTuple):
    single: np.ndarray  # features x labels
    chain: np.ndarray  # labels x labels
    skip: np.ndarray

    def chances(self, nodes: list[Mention]) -> np.ndarray:
        """Each mention's label probabilities after loopy message passing; labels of the patterns stand fixed."""
        bits = (np.array([n.features for n in nodes])[:, None] >> np.arange(FEATURES)) & 1
        own = bits @ self.single
        for k, n in enumerate(nodes):
            if n.label:
                own[k] = -50.0
                own[k, n.label] = 0.0
        pairs, chained = links(nodes)
        if len(pairs):
            tables = np.where((np.arange(len(pairs)) < chained)[:, None, None], self.chain, self.skip)
            tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
            source, target = np.concatenate((pairs, pairs[:, ::-1])).T
            back = np.roll(np.arange(len(source)), len(pairs))
            sent = np.zeros((len(source), own.shape[1]))
            for _ in range(TURNS):
                belief = own.copy()
                np.add.at(belief, target, sent)
                new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tables, axis=1)
                new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
                change, sent = np.abs(new - sent).max(), (new + sent) / 2
                if change < 1e-3:
                    break
            np.add.at(own, target, sent)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def fit(singles: list[tuple[int, int, int]], pairs: list[tuple[int, int, int, int]]) -> Field:
    """Train on counts of (features, label) and of (skip or not, label, label).

    The layer of single mentions learns by gradient steps in which half of the
    features are hidden at random, so that none alone decides.  Links get the
    logarithm of how much more often two labels meet than by chance.
    """
    n_labels = len(KINDS) + 1
    weights = np.zeros((FEATURES, n_labels))
    if singles:
        bits, label, count = (np.array(x) for x in zip(*singles, strict=True))
        inputs = ((bits[:, None] >> np.arange(FEATURES)) & 1).astype(float)
        share, truth = (count / count.sum())[:, None], np.eye(n_labels)[label]
        random = np.random.default_rng(7)
        for _ in range(2000):
            shown = inputs * np.where(np.arange(FEATURES) == 0, 1, random.random(inputs.shape) < 0.5)
            scores = np.exp(shown @ weights)
            weights += 2.0 * shown.T @ (share * (truth - scores / scores.sum(axis=1, keepdims=True))) - 1e-4 * weights
    met = np.ones((2, n_labels, n_labels)) * 0.5 + np.eye(n_labels)
    for kind, a, b, n in pairs:
        met[kind, a, b] += n / 2
        met[kind, b, a] += n / 2
    met /= met.sum(axis=(1, 2), keepdims=True)
    chance = met.sum(axis=2)[:, :, None] * met.sum(axis=1)[:, None, :]
    # A value that is unclear to the patterns tells nothing about its like, so only labels attract each other.
    tables = np.clip(np.log(met / chance), -3, 3)
    tables[1, 0, :] = tables[1, :, 0] = 0
    return Field(weights, *tables)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Field:
    """Learn from what the patterns find in about ``sample`` documents, chosen by their ids; counts alone reach the driver."""
    share = min(1.0, sample / max(1, docs.count()))

    def count(text):
        nodes = mentions(text or "", pattern_spans(text or "")) if _HINT.search(text or "") else []
        yield from ((2, n.features, n.label) for n in nodes)
        pairs, chained = links(nodes)
        yield from ((int(k >= chained), nodes[a].label, nodes[b].label) for k, (a, b) in enumerate(pairs))

    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    rows = map_rows(docs.where(draw < share).select(text_col), count, "what int, a int, b int").groupBy("what", "a", "b").count().collect()
    rows = sorted(tuple(r) for r in rows)
    return fit([r[1:] for r in rows if r[0] == 2], [r for r in rows if r[0] < 2])


def may_be(kind: str, value: str) -> bool:
    """Whether a value has what every value of its kind has."""
    digits = re.sub(r"[^0-9]", "", value)
    return {
        "email": "@" in value,
        "ip": all(p.isdigit() and int(p) <= 255 for p in value.split(".")) and value.count(".") == 3,
        "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": 7 <= len(digits) <= 15 and "@" not in value,
    }[kind]


def find_spans(text: str | None, field: Field) -> list[Span]:
    """All personal data of a whole text by start, then kind: what patterns find, and what the field adds outside it."""
    found = pattern_spans(text or "")
    nodes = mentions(text or "", found) if _HINT.search(text or "") else []
    if any(not n.label for n in nodes):
        for node, chances in zip(nodes, field.chances(nodes), strict=True):
            best = int(chances.argmax())
            if not node.label and best and chances[best] >= SURE and may_be(KINDS[best - 1], text[node.start : node.end].strip()):
                found.append(Span(KINDS[best - 1], node.start, node.end, False))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and spans of (kind, start, end, base).

    Places count code points, ends are exclusive.  ``base`` marks what the
    patterns find; the field adds other mentions of which it is sure.  Null and
    empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(key, text):
        yield key, [s._asdict() for s in find_spans(text, shared.value)]

    return map_rows(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, spans array<struct<kind: string, start: int, end: int, base: boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of every document as text, with the counts and a digest of those that the patterns find."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(docs, train(docs))
    base = F.filter("spans", lambda s: s["base"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
