"""The filter audit against running the filters one by one."""

import random
import re
from itertools import permutations

from logscope.llm import filter_audit, queries


def brute_force(docs, filters):
    """``docs`` lists (part, failed filters, marks); runs every order over all of them."""
    out = {}
    for part in {d[0] for d in docs}:
        mine = [d[1:] for d in docs if d[0] == part]
        total = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left, gone = mine, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(removed)
                marks = tuple(sum(d[1][i] for d in removed) for i in range(len(mine[0][1])))
                redundant = sum(name in d[0] for d in gone)
                only = sum(d[0] == {name} for d in mine)
                out[part, "".join(order), step] = [len(left), len(removed), redundant, only, *marks]
                gone = gone + removed
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


def test_orders_of_random_failures(spark):
    deal = random.Random(5)
    docs = [
        (deal.choice(["x", "y", None]), {f for f in "PQRS" if deal.random() < 0.4}, (deal.random() < 0.3, deal.random() < 0.1))
        for _ in range(200)
    ]
    rows = [(part, *(f in failed or None for f in "PQRS"), *marks, 1) for part, failed, marks in docs]
    schema = "lang string, " + ", ".join(f"{f} boolean" for f in "PQRS") + ", good boolean, bad boolean, failed int"
    frame = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in filter_audit.audit(frame, "PQRS", "lang", ["good", "bad"]).collect()]
    assert len(got) == 3 * 24 * 4 and set(got) == brute_force(docs, "PQRS")
    assert filter_audit.audit(frame.limit(0), "PQRS", "lang").count() == 0


def test_copies(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (1, "a"), (4, None), (None, "a"), (5, None)]
    marked = filter_audit.with_copies(spark.createDataFrame(rows, "id int, text string"), "id", "text")
    assert sorted((r.id, r.text) for r in marked.where("copy").collect()) == [(2, "a"), (3, "b")]
    assert marked.count() == len(rows)


def test_whole_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    seen, docs = set(), []
    for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        docs.append((r.lang or "", {f for f, fails in failed.items() if fails}, labels.get(r.doc_id, (False, False))))
    got = {tuple(r) for r in queries.quality_filter_audit(spark, folder).collect()}
    assert got == brute_force(docs, "ABCDE")
