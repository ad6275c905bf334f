import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wardwise.llm import gated_network as gated
from wardwise.llm import language_scores


def plain_score(net, codes):
    """One text, one word and one number at a time."""
    def layer(x, w):
        return [sum(a * b for a, b in zip(x, column, strict=True)) for column in zip(*w.tolist(), strict=True)]

    def log_share(scores, k):
        return scores[k] - math.log(sum(map(math.exp, scores)))

    h, state, before, total = gated.HIDDEN, [0.0] * gated.HIDDEN, gated.END, 0.0
    for code in codes.tolist():
        x, s = net.inputs[before].tolist(), layer(state, net.states)
        z, r = ([1 / (1 + math.exp(-x[i] - s[i])) for i in range(k, k + h)] for k in (0, h))
        new = [math.tanh(x[2 * h + i] + r[i] * s[2 * h + i]) for i in range(h)]
        state = [z[i] * state[i] + (1 - z[i]) * new[i] for i in range(h)]
        n_classes = len(net.words) // gated.MEMBERS
        kind = code // gated.MEMBERS if code < len(net.words) else code - len(net.words) + n_classes
        total += log_share([a + b for a, b in zip(layer(state, net.classes), net.class_bias.tolist(), strict=True)], kind)
        if code < len(net.words):
            own = slice(kind * gated.MEMBERS, (kind + 1) * gated.MEMBERS)
            total += log_share([a + b for a, b in zip(layer(state, net.words[own].T), net.word_bias[own].tolist(), strict=True)], code % gated.MEMBERS)
        before = code
    return total


def test_network_learns_an_order_and_scores_like_a_plain_loop(monkeypatch):
    monkeypatch.setattr(gated, "BLOCK", 50)
    random_ = np.random.default_rng(1)
    texts = [np.append((random_.integers(1, 60) + np.arange(random_.integers(1, 40)) * 7) % 66 + 1, 0) for _ in range(3000)]
    stream = np.concatenate(texts)
    first = gated.start(np.bincount(stream, minlength=68).astype(float), 64)
    learner = gated.Learner(first)
    met = [learner.read(part) / len(part) for part in np.array_split(stream, 4)]
    assert met[-1] > met[0] + 0.5
    found = gated.score(learner.net, texts[:20])
    assert np.allclose(found, [plain_score(learner.net, t) for t in texts[:20]], rtol=1e-4)


def test_counts_equal_plain_ones_and_the_network_beats_them(spark, monkeypatch):
    """Made-up texts of two kinds, each with its own words, and some words that occur once."""
    monkeypatch.setattr(language_scores, "KNOWN", 1100)
    monkeypatch.setattr(language_scores, "POOL", 3000)
    source = random.Random(9)
    words = [[f"{kind}{'long' * (k % 4)}{k}é"[: 4 + k] for k in range(60)] for kind in ("a", "B")]
    rows = [(k, source.choice(" \n\t").join(source.choices(words[k % 2] + [f"once{k}", "ÀÉ", "w" * 70], k=source.randrange(60)))) for k in range(2000)]
    rows += [(2000, None), (2001, ""), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "'mine' as codes")
    found = language_scores.score_texts(docs, F.col("doc_id") % 10 != 0).collect()

    def tokens(text):
        return re.findall("[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + [None]

    counts = Counter(t for k, text in rows if k % 10 for t in tokens(text))
    total = sum(counts.values())
    texts = dict(rows)
    assert sorted(r.doc_id for r in found) == sorted(k for k, _ in rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learns) == (len(own), sum(counts[t] > 0 for t in own), total, r.doc_id % 10 != 0)
        assert abs(r.base_score - base) < 1e-6 * len(own)
    held_out = [r for r in found if not r.learns]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.1 * sum(r.n_tokens for r in held_out)


def test_odd_rows(odd_documents, no_documents):
    found = language_scores.score_texts(odd_documents, F.lit(True)).collect()
    assert len(found) == 12 and all(r.score <= 0 and r.base_score <= 0 for r in found)
    assert {r.train_tokens for r in language_scores.score_texts(odd_documents, F.lit(None).cast("boolean")).collect()} == {0}
    assert language_scores.score_texts(no_documents, F.lit(True)).count() == 0
