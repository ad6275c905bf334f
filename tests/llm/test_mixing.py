import random

from wardwise.llm import arrow_map, mixing


def targets(sizes, share=1.5, most=2.0):
    """Reshare what is over the limits until none is."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        now = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if now[s] > most * sizes[s]]
        if not over:
            return full | now
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_sources_meet_their_targets_and_reruns_agree(spark):
    source = random.Random(5)
    names = ["b", "a", "é", None, "c", "d"]
    rows = [(k, " ".join(["w"] * int(source.paretovariate(1.1) * 10)), source.choice(names[: 1 + k % 6])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in names}
    wanted = targets(sizes)
    for s in names:
        own = [found[k] for k, _, x in rows if x == s]
        assert abs(own[0].target - wanted[s]) < 1e-6 * wanted[s] and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - wanted[s]) < 0.01 * wanted[s] + 0.1 * max(r.size for r in own)
        assert abs(sum(r.copies for r in own) - len(own) * wanted[s] / sizes[s]) < 4
    assert all(r.taken <= 2 * r.size for r in found.values())
    again = mixing.mix(docs.repartition(7))
    assert sorted(again.collect()) == sorted(found.values())


def test_odd_rows(odd_documents, no_documents):
    assert mixing.mix(odd_documents).count() == 12 and mixing.mix(no_documents).count() == 0
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns


def test_open_documents_fly_again_until_few_are_left(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 20)
    monkeypatch.setattr(mixing, "SPARE", 5)
    monkeypatch.setattr(mixing, "LANDING", 15)
    landed = []
    saved = mixing.saved
    monkeypatch.setattr(mixing, "saved", lambda df, label: landed.append(label) or saved(df, label))
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('w ', int(1 + id * 7 % 90)) text", "if(id % 3 = 0, 'a', 'b') source")
    found = mixing.mix(docs).groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert landed.count("flight") > 1
    assert len(found) == 2 and all(abs(r["sum(taken)"] - r.target) < 90 for r in found)


def test_a_document_repeated_very_often_is_mixed(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANDING", 10)
    docs = spark.range(400).selectExpr("1L doc_id", "'a b c' text", "'s' source").union(spark.sql("select 2L, repeat('w ', 300), 't'"))
    assert mixing.mix(docs).count() == 401


def test_the_mix_is_the_same_if_ids_do_not_travel_to_the_texts(spark, monkeypatch, odd_documents):
    taken = sorted(mixing.mixed_documents(odd_documents).select("doc_id").collect())
    monkeypatch.setattr(arrow_map, "BROADCAST_ROWS", 0)
    assert sorted(mixing.mixed_documents(odd_documents).select("doc_id").collect()) == taken
