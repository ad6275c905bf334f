from wardwise.llm.url_filter import judge_captures

#: Made-up list changes and captures.
CHANGES = [
    ("block", "bad.example", "add", 10), ("block", "bad.example", "add", 12), ("block", "BAD.example ", "remove", 20), ("block", "bad.example", "add", 30),
    ("allow", "www.bad.example/good", "add", 15), ("block", "odd.example", "add", 5), ("block", "odd.example", "remove", 5),
    (None, "x.example", "add", 1), ("block", None, "add", 1), ("block", "y.example", "add", None),
]
CAPTURES = [
    ("http://www.bad.example/a", 9, "none"), ("http://www.bad.example/a", 10, "block"), ("http://www.bad.example/a", 19, "block"),
    ("http://www.bad.example/a", 20, "none"), ("https://u:p@WWW.Bad.Example.:80/x?y", 31, "block"), ("http://www.bad.example/good/1", 14, "block"),
    ("http://www.bad.example/good/1", 15, "allow"), ("http://notbad.example/", 15, "none"), ("http://odd.example", 6, "none"),
    (None, 15, "none"), ("", 15, "none"), ("no url", 15, "none"), ("http://bad.example", None, "none"), ("http://bad.example", 15, "block"), ("http://bad.example", 15, "block"),
]


def test_entries_count_while_they_stand(spark):
    changes = spark.createDataFrame(CHANGES, "list string, entry string, action string, at int").selectExpr("list", "entry", "action", "timestamp_seconds(at) as changed_at")
    captures = spark.createDataFrame(CAPTURES, "url string, at int, entry string").selectExpr("url", "timestamp_seconds(at) as fetched_at", "entry")
    found = judge_captures(captures, changes)
    assert found.columns == ["url", "fetched_at", "entry", "verdict", "matched_entry"] and found.count() == len(CAPTURES)
    assert [tuple(r)[:2] for r in found.where("verdict != entry").collect()] == []
    assert judge_captures(captures, changes.limit(0)).where("verdict != 'none'").count() == judge_captures(captures.limit(0), changes).count() == 0
    again = judge_captures(found, changes)
    assert again.columns == found.columns and sorted(map(repr, again.collect())) == sorted(map(repr, found.collect()))
