"""From raw documents to training shards, in five stages.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder. A
stage takes the session, the documents so far and the folder; it returns the
documents that go on, with the same columns. The last stage adds their place.
Rows without a ``doc_id`` are never taken for duplicates or leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import decontamination, language, mixing, near_duplicates, sharding
from logscope.llm.order import with_running_sums
from logscope.llm.queries import SHARDS, word_count
from logscope.llm.storage import sent, stored

#: Weights of the sources in turn, sorted by name.
WEIGHTS = (5, 2, 1)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language; texts without letters go.

    The language is filled in where it was missing, and replaced where the text is
    clearly in another one. It stays as it was if no document has one to learn from.
    """
    samples = language.corrected(language.learn(docs))
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row")
    judged = language.identify(docs.where(F.col("text").rlike(r"\p{L}")).select(others, "text"), samples)
    found = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    clear = language.certainty(F.col("score"), F.length("text")) >= language.CLEAR
    columns = {"text": F.col("text"), "lang": F.when(clear, found).otherwise(F.coalesce("row.lang", found))}
    return judged.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(sent(stored(copies)), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(sent(stored(leaks)), "doc_id", "left_anti").select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture needs them: not at all, once or twice.

    The mixture takes words. From documents in order of size, copies are taken as
    soon as their shares add up to the next whole one, so each source meets its
    target to within about one document. Documents without words come once.
    """
    size = word_count(F.col("text"))
    rows = stored(docs.select(F.struct("*").alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("id")))
    mixed = mixing.mix(rows.select("id", "row.doc_id", "row.source", "size"), "doc_id", "source", "size", WEIGHTS)
    taken = F.aggregate("taken", F.lit(0).cast("long"), lambda a, b: a + b)
    # In whole millionths of a document, which add up exactly.
    share = F.when(F.col("size") > 0, F.round(taken / F.col("size") * 1_000_000)).otherwise(1_000_000).cast("long")
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.xxhash64(F.lit("copies"), "doc_id"), F.col("id")]
    summed = with_running_sums(mixed.select("id", "doc_id", "source", "size", share.alias("share")), order, ["share"])
    whole = lambda parts: F.floor((parts + 500_000) / 1_000_000)
    copies = (whole(F.col("share_before") + F.col("share")) - whole(F.col("share_before"))).cast("int")
    counts = stored(summed.select("id", copies.alias("copies")).where("copies > 0"))
    return rows.join(sent(counts), "id").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``shard`` and ``slot``, along a curve through source, language and size.

    Columns that already have these names are replaced. Only what decides a document's
    place is sorted; the documents themselves get theirs by an id.
    """
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*others).alias("row")))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0))
    dims = {"source": sharding.label_step(F.col("row.source")), "lang": sharding.label_step(F.col("row.lang")), "size": sharding.size_step(size)}
    places = rows.select("id", "row.doc_id", *(step.alias(name) for name, step in dims.items()))
    placed = sharding.shard(places, [F.col(name) for name in dims], "doc_id", SHARDS).select("id", "shard", "slot")
    return rows.join(sent(stored(placed)), "id").select("row.*", "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixture", weighted_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
