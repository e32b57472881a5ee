"""The subpackage's runnable queries: each takes (spark, folder of the tables) and covers whole tables and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.archives import archived
from fieldledger.llm.byte_pairs import decode, encode, vocabulary
from fieldledger.llm.clustering import clustered
from fieldledger.llm.decontamination import benchmark_hits
from fieldledger.llm.licenses import license_notices
from fieldledger.llm.line_dedup import drop_shared_lines
from fieldledger.llm.near_duplicates import near_duplicate_groups
from fieldledger.llm.neighbours import nearest_neighbours
from fieldledger.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_beginnings
from fieldledger.llm.quality import fit, rejections
from fieldledger.llm.scoring import language_model_scores
from fieldledger.llm.sharding import curve_shards


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, by 3-word shingles and 85 percent overlap, and which one stays."""
    groups = near_duplicate_groups(spark, _table(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of the corpus, beside plain word frequencies."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model_scores(docs, held_out)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of BPE tokens, with digests of its ids and of the bytes they decode to."""
    ranks = vocabulary(spark)
    decoded = decode(encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that an earlier document already holds are gone."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and from which items."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return hits.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, and how likely a reviewer would reject each."""
    docs = _table(spark, folder, "documents")
    return rejections(spark, docs, fit(docs, _table(spark, folder, "labels")))


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its archive holds it: as a response of its own or as a revisit of an equal page."""
    return archived(spark, _table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, found among all of them."""
    return nearest_neighbours(spark, _table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds, so that texts under unsuitable terms can be set aside."""
    return license_notices(_table(spark, folder, "documents"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings, each with its spread and a digest of its centre, for balancing what is trained on."""
    found = clustered(spark, _table(spark, folder, "embeddings"), F.sha2(F.concat(F.lit("2:"), "vec_id"), 256))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document when 24 equally long shards follow language, source and length."""
    placed = curve_shards(spark, _table(spark, folder, "documents"), ["lang", "source", "n_chars"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that conversations share once those of each hundred begin alike, and what caching it would save."""
    return prefix_trie(spark, with_shared_beginnings(ordered_turns(_table(spark, folder, "conversations"))))
