"""Exact nearest vectors by inner product, with whole blocks of rows passed over.

Rows lie in ranges, and a range in blocks. For each block the largest and
smallest value of every component are known; with a query they give the highest
score that any of the block's rows could have. A query reads blocks from the
highest bound down and stops at the first that can't beat its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.storage import parts_for, stored

#: Rows of a range, of a block within it, and queries that visit a range together.
RANGE_ROWS, BLOCK_ROWS, QUERY_ROWS = 16_384, 256, 1_024

PACKED = "ids binary, width int, vectors binary"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * scale)))


def top_scores(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, its own row left out.

    Keys are long and never null, vectors are arrays of long; rows with a null
    vector take no part, and shorter vectors count as filled up with zeros.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id.
    """
    pick = lambda df: df.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    rows, queries = stored(pick(rows)), stored(pick(queries))
    # An id that comes often is cut by the row's place, so no range holds more rows than others.
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(parts_for(rows.count(), RANGE_ROWS), "id", "place").drop("place")
    ranges = stored(dealt.sortWithinPartitions("id").mapInArrow(_packer(RANGE_ROWS), PACKED))
    groups = queries.repartition(parts_for(queries.count(), QUERY_ROWS)).mapInArrow(_packer(QUERY_ROWS), PACKED)
    # Each group of queries visits each range; only their best rows come back. Visits are
    # tasks of their own, so more vectors make more tasks and not longer ones.
    names = [f"range_{c}" for c in ("ids", "width", "vectors")]
    visits = ranges.toDF(*names).join(stored(groups).hint("shuffle_replicate_nl"))
    found = visits.mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "id", "score").where(F.col("rank") <= k)


def _packer(most: int):
    """Rows packed into matrices of at most ``most`` rows each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch.column("id").to_pylist()
            vectors += [np.asarray(v.values, np.int64) for v in batch.column("vector")]
            while len(ids) >= most:
                yield _packed(ids[:most], vectors[:most])
                ids, vectors = ids[most:], vectors[most:]
        if ids:
            yield _packed(ids, vectors)

    return run


def _packed(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
    width = max(map(len, vectors))
    matrix = np.zeros((len(ids), width), np.int64)
    for row, v in zip(matrix, vectors):
        row[: len(v)] = v
    small = next(t for t in (np.int8, np.int16, np.int32, np.int64) if (matrix == matrix.astype(t)).all())
    # The type is told from the matrix's size.
    return pa.RecordBatch.from_arrays(
        [
            pa.array([np.array(ids, np.int64).tobytes()]),
            pa.array([width], pa.int32()),
            pa.array([matrix.astype(small).tobytes()]),
        ],
        ["ids", "width", "vectors"],
    )


def _unpacked(ids: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    size = len(vectors) // max(1, len(ids) * width)
    return ids, np.frombuffer(vectors, f"i{size or 1}").reshape(len(ids), width).astype(np.float64)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].as_py() for c in batch.schema.names}
                queries = _unpacked(row["ids"], row["width"], row["vectors"])
                rows = _unpacked(row["range_ids"], row["range_width"], row["range_vectors"])
                yield _best(*queries, *rows, k)

    return run


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's best rows of one range.

    All queries take their turns together: those that read the same block next are
    multiplied with it at once.
    """
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    # The smallest type that holds all sums exactly.
    most = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(rows).max(initial=0)
    exact = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    queries, rows = queries.astype(exact), rows.astype(exact)
    cuts = np.arange(0, len(ids), BLOCK_ROWS)
    largest, smallest = np.maximum.reduceat(rows, cuts), np.minimum.reduceat(rows, cuts)
    bounds = np.maximum(queries, 0) @ largest.T + np.minimum(queries, 0) @ smallest.T
    first_ids = np.minimum.reduceat(ids, cuts)
    # The best rows so far, as numbers of query and row; and each query's k-th best, once it has one.
    every = np.arange(len(queries))
    query, row, score = every[:0], every[:0], np.zeros(0, exact)
    last = np.full(len(queries), np.iinfo(np.int64).min if exact is np.int64 else -np.inf, exact)
    last_id = np.full(len(queries), np.iinfo(np.int64).max)
    for block in np.argsort(-bounds, axis=1, kind="stable").T:
        bound = bounds[every, block]
        reads = (bound > last) | ((bound == last) & (first_ids[block] < last_id))
        new = [(query, row, score)]
        for b in np.unique(block[reads]):
            readers = np.flatnonzero(reads & (block == b))
            scores = queries[readers] @ rows[cuts[b] : cuts[b] + BLOCK_ROWS].T
            q, r = np.nonzero(scores >= last[readers, None])
            new.append((readers[q], cuts[b] + r, scores[q, r]))
        if len(new) > 1:
            query, row, score = map(np.concatenate, zip(*new))
            order = np.lexsort((ids[row], -score, query))
            order = order[query_ids[query[order]] != ids[row[order]]]
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kth = place == k - 1
            last[query[kth]], last_id[query[kth]] = score[kth], ids[row[kth]]
            query, row, score = query[place < k], row[place < k], score[place < k]
    columns = [query_ids[query], ids[row], score.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])
