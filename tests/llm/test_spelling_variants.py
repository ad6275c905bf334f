import random
import re
import zlib
from collections import Counter

from wardwise.llm.spelling_variants import spelling_variants


def plain(rows):
    """Compare every two words."""
    counts = Counter()
    for k, text in rows:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{k}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    forms, found = {}, {w: [v for v in words if v != w and near(v, w)] for w in words}
    for w, others in found.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w], root(w), n, len(found[w]), words.get(forms[w])) for w, n in words.items())


def test_neighbours_and_forms_equal_all_pairs(spark):
    """Made-up words with slips, doubled letters, accents and chains of ever rarer forms."""
    source = random.Random(8)
    stems = ["balloonss", "ballloonss", "été\u00d7Àgrand", "letters", "lettters", "aaaaaaaa", "aaaaaaaaa", "abababab"]
    words = []
    for stem in stems:
        for power in (400, 30, 2):
            words += [stem] * source.randrange(power, 2 * power)
            for _ in range(12):
                at = source.randrange(len(stem))
                words += [stem[:at] + source.choice(["", "b", "é", stem[at] * 2]) + stem[at + 1 :]] * source.randrange(1, power // 8 + 3)
                stem = source.choice([stem, words[-1]])
    source.shuffle(words)
    rows = [(k, " ".join(w.upper() if w.isascii() and source.random() < 0.1 else w for w in words[k::40])) for k in range(40)]
    rows += [(None, "letters, words"), (50, None), (51, ""), (51, "x" * 30_000 + " " + "x" * 30_000), (7, rows[7][1])]
    found = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'mine' as word"))
    rows = [("" if k is None else k, t) for k, t in rows]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain(rows)


def test_odd_rows(odd_documents, no_documents):
    assert {r.word for r in spelling_variants(odd_documents).collect()} == set()
    assert spelling_variants(no_documents).count() == 0
