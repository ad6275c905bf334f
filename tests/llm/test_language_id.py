import random

from pyspark.sql import functions as F

from wardwise.llm import language_id

#: Syllables of two made-up languages.
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "ä"]}


def test_held_out_texts_are_told_apart(spark):
    source = random.Random(2)
    rows = []
    for k in range(400):
        lang = ("xa", "xb")[k % 2]
        words = ["".join(source.choices(SYLLABLES[lang], k=3)) for _ in range(source.randrange(3, 60))]
        rows.append((k, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 300"))
    found = language_id.identify(docs.where("doc_id >= 300"), model).join(docs, "doc_id")
    assert found.where(F.col("lang") == F.col("lang_pred")).count() >= 99
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows(odd_documents, no_documents):
    model = language_id.train(odd_documents)
    found = {r.doc_id: r for r in language_id.identify(odd_documents, model).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2, 5)] == ["und"] * 4 and found[3].lang_pred == "en"
    nothing = language_id.train(no_documents)
    assert {r.lang_pred for r in language_id.identify(odd_documents, nothing).collect()} == {"und"}
