"""The nearest vectors are exact however ids repeat, and their search is cut into even tasks."""

import numpy as np
from pyspark.sql import functions as F

from logscope.llm import top_scores


def nearest(vectors, k):
    """For each row that asks, the ids and scores of its best rows, worked out from all pairs."""
    return {
        i: sorted((-int(np.dot(v, w)), j) for j, w in vectors if j != i)[:k]
        for i, v in vectors if i % 7 == 0
    }


def test_exact_with_repeated_ids_and_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "RANGE_ROWS", 300)
    monkeypatch.setattr(top_scores, "QUERY_ROWS", 20)
    deal = np.random.default_rng(5)
    common = deal.integers(-9, 9, 6).tolist()
    for far in (1, 2**20, 2**27):  # sums that fit small, double and whole numbers only
        vectors = [(i, common if i % 5 == 0 else deal.integers(-9, 9, 6).tolist()) for i in range(900)]
        vectors += [(1, deal.integers(-9, 9, 6).tolist()) for _ in range(400)]
        vectors = [(i, [x * far for x in v]) for i, v in vectors]
        rows = spark.createDataFrame(vectors, "id long, v array<long>")
        found = top_scores.top_scores(rows, rows.where("id % 7 = 0"), "id", "v", 5).collect()
        best = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            best.setdefault(r.query_id, []).append((-r.score, r.id))
        assert best == nearest(vectors, 5)


def test_visits_are_even_tasks(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "RANGE_ROWS", 100)
    monkeypatch.setattr(top_scores, "QUERY_ROWS", 50)
    # One id holds most of the rows; yet each file, which makes a task with each file of queries, holds one range.
    rows = spark.range(360).select(F.greatest("id", F.lit(300)).alias("id"), F.array("id").alias("v"))
    found = top_scores.top_scores(rows, rows.where("id > 300"), "id", "v", 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "BroadcastExchange" not in plan
    files = found.inputFiles()
    assert spark.read.parquet(*files).count() == len(files) == 4 + 2
