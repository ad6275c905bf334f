import random

from wardwise.llm.line_runs import without_repeated_lines


def plain(docs, least):
    """Compare every place with every earlier one."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.strip(" \t\n\v\f\r")] for _, t in docs]
    out = []
    for d, own in enumerate(lines):
        stretches = []
        for p in range(len(own)):
            best = 0
            for e in range(d + 1):
                for q in range(p if e == d else len(lines[e])):
                    n = 0
                    while p + n < len(own) and q + n < len(lines[e]) and own[p + n][1] == lines[e][q + n][1]:
                        n += 1
                    best = max(best, n)
            if best and stretches and p < stretches[-1][1]:
                stretches[-1][1] = max(stretches[-1][1], p + best)
            elif best:
                stretches.append([p, p + best])
        cut = {i for a, b in stretches if sum(len(x.split()) for _, x in own[a:b]) >= least for i in range(own[a][0], own[b - 1][0] + 1)}
        out.append("\n".join(x for i, x in enumerate(docs[d][1].split("\n")) if i not in cut))
    return out


def test_cuts_equal_a_comparison_of_all_places(spark):
    source = random.Random(4)
    docs = [(k, "\n".join(source.choice(["a b", "c", "d e f", "", " ", "g", f"only {k} {source.random()}"]) for _ in range(source.randrange(1, 14)))) for k in range(25)]
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), least_words=4)
    assert [r.text for r in sorted(found.collect())] == plain(docs, 4)


def test_odd_rows(odd_documents, no_documents):
    found = without_repeated_lines(odd_documents)
    assert found.columns == [*odd_documents.columns, "removed_lines"]
    assert sorted(map(repr, found.drop("removed_lines").collect())) == sorted(map(repr, odd_documents.collect()))
    assert without_repeated_lines(no_documents).count() == 0
    assert without_repeated_lines(found).columns == found.columns
