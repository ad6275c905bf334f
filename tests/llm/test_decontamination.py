import random
from itertools import combinations

from wardwise.llm.decontamination import LEAST_WORDS, SEEDS, find_overlaps, without_leaks

#: Made-up benchmark items and documents.
ITEM = "What is the tallest of the seven hills, and who was it that first built a wooden tower on its western side?"


def test_some_seed_survives_any_two_replaced_words():
    for lost in combinations(range(LEAST_WORDS), 2):
        assert any(not {at + p for p in places} & set(lost) for places in SEEDS for at in range(LEAST_WORDS - places[-1]))


def test_leaks_are_found_with_replaced_words_and_others_are_not(spark):
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, ITEM)], "item_id long, text string")
    changed = ITEM.replace("tallest", "LOWEST").replace("wooden", "stone").upper()
    docs = [(1, f"Before this. {ITEM} After."), (2, f"{'more words ' * 90}{changed}"), (3, "What is the tallest of all?"), (4, None), (5, ""), (6, "too short")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'mine' as item_id", "1 as region")
    found = {r.doc_id: r for r in find_overlaps(docs, items).collect()}
    assert set(found) == {1, 2} and found[1].n_words == found[1].n_same == 22 and found[2].n_same == 20
    assert (found[1].start, found[1].end) == (13, 13 + len(ITEM) - 1)
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert find_overlaps(docs.limit(0), items).count() == find_overlaps(docs, items.limit(0)).count() == 0


def test_recall_at_every_length(spark):
    """Made-up items of 6 to 20 words, a fifth of them replaced at random places."""
    source = random.Random(5)
    items, docs = [], []
    for n in range(6, 21):
        for k in range(20):
            words = [f"w{source.randrange(10**6)}" for _ in range(n)]
            items.append((len(items), " ".join(words)))
            for at in source.sample(range(n), n // 5):
                words[at] = "other"
            docs.append((len(docs), f"{'before ' * 30}{' '.join(words)}{' after' * 30}"))
    found = find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert all(d == i for d, i in pairs)
    for first in range(0, len(docs), 20):
        assert sum((k, k) in pairs for k in range(first, first + 20)) >= 18, first


def test_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert without_leaks(odd_documents, items).count() == odd_documents.count()
