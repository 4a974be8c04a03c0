import random
from collections import defaultdict

from tractwise.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, line_no string, dropped_lines string"
BOILER = "Please accept all cookies before you read on"


def test_variable_fields_and_first_lines(spark):
    rows = [
        (3, f"own words of the third text here\n{BOILER}\nshort"),
        (1, f"{BOILER}\n\nonly the first text says this line\nshort"),
        (2, f"  Please accept all  cookies before you read on\n{BOILER}"),
        (4, "Posted on 3 May by alice under the news section"),
        (5, "Posted on 17 May by bob under the news section\nshort"),
        (6, "Posted on a wall of the old town hall yesterday"),
        (7, None), (8, ""), (9, "12 34 56 78 90 11 12"), (10, "99 98 97 96 95 94 93"),
    ]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = drop_recurring_lines(frame.union(frame.where("doc_id = 3")))
    assert got.columns == frame.columns[:3] + ["dropped_lines"]
    found = sorted((r["doc_id"], r["text"], r["dropped_lines"]) for r in got.where("doc_id <> 7").collect())
    texts = dict(rows)
    third = (3, "own words of the third text here\nshort", 1)
    assert found == [
        (1, texts[1], 0), (2, "", 2), third, third, (4, texts[4], 0), (5, "short", 1), (6, texts[6], 0),
        (8, "", 0), (9, texts[9], 0), (10, texts[10], 0),
    ]
    assert [r["text"] for r in got.where("doc_id = 7").collect()] == [None]
    assert drop_recurring_lines(frame.limit(0)).count() == 0


def test_fields_whose_values_recur(spark):
    # Made-up lines: every name and every day occurs in several of them.
    line = "Posted by admin {} on {} in our regional news section today"
    rows = [line.format(name, day) for name in ("ann", "bob", "cleo", "dan") for day in ("monday", "tuesday", "friday", "sunday")]
    rows.append("Posted by admin ann without any of the usual words")
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["dropped_lines"]} == set(range(1, 16))


def test_exact_lines_equal_brute_force(spark):
    # Made-up lines without a word in common, so that only exact repeats share a template.
    rng = random.Random(8)
    pool = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + j)}" for j in range(rng.randrange(3, 9))) for k in range(120)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6)))) for i in range(60)]
    having = defaultdict(set)
    for i, text in docs:
        for n, line in enumerate(text.split("\n")):
            having[line].add((i, n))
    drop = {p for line, places in having.items() if len(line.split()) >= 5 and len({i for i, _ in places}) > 1 for p in places - {min(places)}}
    want = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in drop) for i, t in docs}
    got = drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want and drop
