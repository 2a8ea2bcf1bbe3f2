"""The fingerprint index of the benchmark search: what it finds and how much it leaves out. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logscope.llm import decontamination


def prints(spark, rows, name):
    frame = spark.createDataFrame(rows, f"{name} long, runs array<long>").withColumn("size", F.lit(40))
    return frame.withColumn("print", decontamination.fingerprint(F.col("runs")))


def test_index_finds_similar_sets_and_few_others(spark):
    draw = random.Random(5)
    sets = [[draw.getrandbits(62) for _ in range(40)] for _ in range(300)]
    changed = [[*s[:36], *(draw.getrandbits(62) for _ in range(4))] for s in sets]  # similarity 36 / 44
    tests = prints(spark, list(enumerate(sets)), "item")
    windows = prints(spark, list(enumerate(changed)), "doc").withColumn("start", F.lit(0))
    found = [(r.doc, r.item) for r in decontamination.candidates(windows, tests).collect()]
    assert len(found) == len(set(found)) and {(i, i) for i in range(300)} <= set(found)
    assert len(found) < 310  # of 90,000 pairs


def test_window_at_the_end_of_a_document(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame(
        [(1, " ".join(["x y z", *words[:-2]])), (2, " ".join([*words, *words])), (3, " ".join(["x", *words, "y"]))], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.start, round(r.similarity, 3)) for r in decontamination.find_leaks(docs, items).collect()}
    # The first document has 41 words, so its last window begins with the second of them.
    assert found == {1: (1, round(34 / 38, 3)), 2: (0, 1.0), 3: (1, 1.0)}
