import random

import numpy as np
import pytest

from wardwise.llm import arrow_map
from wardwise.llm import near_duplicates as nd
from wardwise.llm.components import connected_components


def texts():
    """Made-up texts: originals, copies with a few words replaced, exact copies and unrelated ones."""
    source = random.Random(3)
    for _ in range(12):
        words = [f"w{source.randrange(5000)}" for _ in range(120)]
        yield " ".join(words)
        for _ in range(source.randrange(6)):
            other = list(words)
            for _ in range(source.randrange(4)):
                other[source.randrange(120)] = f"x{source.randrange(5000)}"
            yield " ".join(other)


def plain(rows):
    sets = {k: set(nd.shingles(t).tolist()) for k, t in rows}
    linked = {k: [j for j in sets if j != k and sets[j] and len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j])] for k in sets}
    root = dict(zip(sets, sets, strict=True))
    for _ in sets:
        root = {k: min([root[k], *(root[j] for j in linked[k])]) for k in sets}
    return sorted((k, root[k], len(linked[k])) for k in sets)


@pytest.mark.parametrize("block", [1024, 2])
def test_classes_and_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = list(enumerate(texts()))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(odd_documents).collect()}
    assert found[0] == (0, 0) and found[1] == (1, 0) and found[10][0] == 9
    kept = nd.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == set(range(10))
    assert nd.near_duplicates(no_documents).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(100, 99), (5, 5)], "a long, b long")
    assert dict(map(tuple, connected_components(edges).collect())) == {k: 0 for k in range(1, 41)} | {100: 99}


def test_walking_a_sorted_tree_ties_what_all_pairs_tie():
    source = np.random.default_rng(4)
    for tree in range(40):
        base = source.integers(0, 1 << 32, (3, nd.TREES * nd.DEPTH), dtype=np.uint32)
        signed = base[source.integers(0, 3, 30)]
        other = source.random(signed.shape) < source.choice([0.05, 0.15, 0.3], (30, 1))
        signed[other] = source.integers(0, 1 << 32, other.sum(), dtype=np.uint32)
        first = tree % nd.TREES * nd.DEPTH
        signed[:, first : first + 5] = 7  # the node that all of them share
        ids = source.permutation(30).tolist()
        rows = [(0, k, s.tobytes(), tree % nd.TREES) for k, s in zip(ids, signed, strict=True)]
        plain = nd.groups_of(ids, lambda at, left, signed=signed: (signed[left] == signed[at]).mean(axis=1) >= nd.ESTIMATE)
        assert sorted(nd.alike(rows, False)) == sorted(plain)


def test_classes_are_the_same_if_ids_do_not_travel_to_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    kept = sorted(nd.one_of_each(docs).collect())
    monkeypatch.setattr(arrow_map, "BROADCAST_ROWS", 0)
    assert sorted(nd.one_of_each(docs).collect()) == kept


def test_prefixes_are_shortened_to_the_recall():
    length = nd.prefix_length(0.8, 0.999)
    assert 1 - (1 - 0.8**length) ** nd.TREES >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** nd.TREES
