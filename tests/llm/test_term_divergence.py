import random
import re
from collections import Counter

from wardwise.llm import term_divergence


def plain(rows):
    """The same figures with dictionaries and whole numbers of any size."""
    rows = [(t or "", g or "", s or "") for t, g, s in rows]
    counts, documents = Counter(), Counter()
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text))
        counts.update((lang, source, t) for t in terms)
        documents.update((lang, t) for t in set(terms))
    out = []
    for lang in {r[1] for r in rows}:
        kept = [t for (g, t), n in documents.items() if g == lang and n >= 3]
        sources = {r[2] for r in rows if r[1] == lang}
        own = {s: {t: counts[lang, s, t] for t in kept} for s in sources}
        whole = {t: sum(own[s][t] for s in sources) for t in kept}

        def share(c):
            return {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()}

        def far(p, q):
            return (p - q) ** 2 // q

        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        for s in sources:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, far(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, k) for k, x in enumerate(items[: None if part == "pair" else 200], 1)]
    return sorted(out)


def test_equals_plain_counts(spark, monkeypatch):
    """Made-up terms of 1 to 70 bytes, some of which begin alike, over small chunks."""
    source = random.Random(6)
    terms = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 8, "é" * 9, "x" * 70, "x" * 40, "日本語"]
    terms += ["".join(source.choices("abcdeé", k=source.randrange(1, 20))) for _ in range(600)]
    rows = []
    for k in range(400):
        lang, origin = source.choice(["xa", "xb", None]), source.choice(["s", "t", "ü", None])
        rows.append((source.choice(" ,1@\n").join(source.choices(terms[: 50 + k], k=source.randrange(60))), lang, origin))
    rows += [(None, "xc", "s"), ("only, once", "xc", "t"), (None, "xd", None), *rows[:3]]
    monkeypatch.setattr(term_divergence, "CHUNK", 2000)
    monkeypatch.setattr(term_divergence, "HELD", 500)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "'mine' as term")
    assert sorted(map(tuple, term_divergence.source_divergence(docs).collect())) == plain(rows)


def test_shares_of_large_counts_are_exact():
    import numpy as np

    counts, total = [0, 5, 10**14, 9 * 10**14], 10**15 + 7
    assert term_divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_odd_rows(odd_documents, no_documents):
    found = term_divergence.source_divergence(odd_documents)
    assert found.where("part = 'pair'").count() == 4 and term_divergence.source_divergence(no_documents).count() == 0
