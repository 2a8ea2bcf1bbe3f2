"""The operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import decontamination, filter_audit, language, mixing, near_duplicates, packing, ranked_search
from logscope.llm import repeats, secret_scan, sharding, top_scores, url_rules, warc
from logscope.llm.storage import stored
from logscope.operators.parse import computed_once

SHARDS = 40

#: Words of a text: runs of anything but ASCII white space.
GAPS = r"[\x20\x09-\x0D]+"

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    inner = F.regexp_replace(text, rf"^{GAPS}|{GAPS}\z", "")
    return F.coalesce(F.when(inner == "", 0).otherwise(F.size(F.split(inner, GAPS))), F.lit(0)).cast("long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out("doc_id")
    samples = language.learn(docs.where(~held_out))
    judged = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), samples)
    return judged.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards that follow source, language and size."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        sharding.label_step(F.col("source")).alias("source"),
        sharding.label_step(F.col("lang")).alias("lang"),
    )
    dims = [F.col("source"), F.col("lang"), sharding.size_step(F.col("size"))]
    return sharding.shard(docs, dims, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by kind and place."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold once they are written and read back."""
    archives = warc.write_archives(_table(spark, folder, "pages"), "page_id", "url", "html")
    return warc.read_archives(archives).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 20 words or more, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, folder, "pages"), rules, "page_id", "url")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture weighted 5, 2, 1 by source takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Stored, so that the texts' words are counted once and not for each pass over the sizes.
    mixed = mixing.mix(stored(docs), "doc_id", "source", "size", weights=(5, 2, 1), share=1.5)
    return mixed.select(
        "doc_id", "size", "source_size", "target", F.aggregate("taken", F.lit(0).cast("long"), lambda a, b: a + b).alias("taken")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    rows = _table(spark, folder, "embeddings").select("vec_id", top_scores.whole_numbers(F.col("embedding"), 64).alias("v"))
    found = top_scores.top_scores(rows, rows.where("vec_id % 20 = 0"), "vec_id", "v", 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each that stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each of both."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return ranked_search.top_documents(docs, items, k=10)


def quality_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of each language, in every order.

    A: under 100 words; B: under four fifths of the words distinct; C: over a tenth
    of the characters A-Z; D: any of ``#$%&*|``; E: the text of an earlier document.
    """
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    split = computed_once(texts, words=F.array_remove(F.split("text", GAPS), ""))
    words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    judged = split.select(
        "doc_id",
        "part",
        F.sha2("text", 256).alias("digest"),
        (words < 100).alias("A"),
        (F.size(F.array_distinct("words")) * 100 < words * 80).alias("B"),
        (capitals * 100 > F.length("text") * 10).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    judged = filter_audit.with_copies(stored(judged), "doc_id", "digest").withColumnRenamed("copy", "E")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit(judged.join(labels, "doc_id", "left"), list("ABCDE"), "part", ["good", "toxic"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of 4,096, with a digest of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer, length=4096, end=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
