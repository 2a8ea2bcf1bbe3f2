"""Leftover candidates that no hub of their band joins."""

import itertools

from logscope.llm import near_duplicates


def test_links_between_other_members_than_the_hubs(spark, monkeypatch):
    # Texts of 200 words that share 150 and come in chains: neighbours are similar, others are not.
    monkeypatch.setattr(near_duplicates, "CELL", 40_000)  # several cells for each group
    base = [f"w{i}" for i in range(150)]
    rows, expected = [], {}
    for chain, step in itertools.product(range(30), range(4)):
        key = 1000 - chain * 4 - step
        rows.append((key, " ".join(base + [f"c{chain}x{i}" for i in range(12 * step, 12 * step + 50)])))
        expected[key] = 1000 - chain * 4 - 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=1).collect()}
    assert found == expected
