import random
import re
from collections import Counter

from wardwise.llm.quality_rules import measure, passing, repetition


def plain(text):
    """Words, symbols, repeated lines and words in repeated three-word runs, counted the slow way."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_plain_count():
    source = random.Random(1)
    for _ in range(300):
        text = "".join(source.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", " ", "a b a b"]) for _ in range(source.randrange(80)))
        assert measure(text)[:5] == plain(text)


def test_repetition_fails_and_plain_prose_is_kept():
    prose = " ".join(f"w{k * k % 997}" for k in range(300))
    assert measure(prose).kept
    assert measure(" ".join(f"w{k}" for k in range(49))).base_failed
    assert not measure(" ".join(f"w{k % 20}" for k in range(300))).kept
    block = " ".join(f"v{k}" for k in range(80))
    assert not measure(f"{prose}\n{block}\n{block}\n{block}\n{block}").kept


def test_every_row_gets_a_verdict(odd_documents, no_documents):
    rows = repetition(odd_documents).collect()
    assert len(rows) == 12 and not any(r.kept for r in rows)
    assert passing(odd_documents).columns == odd_documents.columns
    assert repetition(no_documents).count() == passing(no_documents).count() == 0
