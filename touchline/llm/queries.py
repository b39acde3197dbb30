"""Corpus jobs over a folder of tables: each reads its whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import (
    bpe, fill_in_middle, fingerprints, html_extraction, importance, near_duplicates, packing, piece_bpe, sharding, toxicity,
    vector_search, web_archive,
)
from touchline.llm.staging import stage_folder, stage_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    encoded = bpe.encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back: its payload's size and digest, and which page a revisit refers to."""
    path = stage_folder(spark, "archive")
    web_archive.write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    records = web_archive.read_archive(spark, path)
    page = F.regexp_extract("record_id", r"(-?\d+)>$", 1).cast("long")
    pages = records.select(
        page.alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload").isNotNull(), web_archive.base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
    )
    pages = stage_table(pages, "archived-pages")
    response, revisit = pages.where("record_type = 'response'"), pages.where("record_type = 'revisit'")
    origin = response.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisit = revisit.select("page_id", "record_type", "refers_to").join(origin, "refers_to", "left")
    return response.unionByName(revisit)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def held_out(doc_id: Column) -> Column:
    """Whether a labelled row is kept from learning, to measure scores on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    scores = toxicity.score_documents(docs, lexicon)
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_duplicates.near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


SHARDS = 40


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, alike in language and length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    dimensions = [F.pmod(F.xxhash64("lang"), F.lit(1_000)), F.log1p(F.length("text")), F.crc32(F.col("text").cast("binary"))]
    shards = sharding.shard_documents(docs, SHARDS, dimensions)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def next_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id) in falling order of ids; the first follows the last. Ids are ordered range by range."""
    ids = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    ids = stage_table(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "document-ids")
    # One row for each range: the largest id below it, or for the lowest range the largest of all.
    tops = ids.groupBy("range").agg(F.max("doc_id").alias("top"))
    ordered = Window.partitionBy(F.lit(0)).orderBy("range")
    below = tops.select("range", F.coalesce(F.lag("top").over(ordered), F.max("top").over(Window.partitionBy(F.lit(0)))).alias("below"))
    inner = F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.desc("doc_id")))
    found = ids.withColumn("inner", inner).join(below, "range")
    return found.select("doc_id", "n_chars", F.coalesce("inner", "below").alias("next_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited text whose last third comes from the next document, and how alike they are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = stage_table(next_documents(docs), "next-documents")
    # Each text is asked for the head that the document before it needs, so that only heads move to another key.
    third = F.floor(F.col("n_chars") / 3).cast("int")
    asked = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "n_chars", third.alias("third"))
    heads = docs.join(asked, "doc_id").select(
        F.col("for_id").alias("doc_id"), "n_chars", "third", F.substring(F.col("text"), F.lit(1), F.col("third")).alias("head")
    )
    kept = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - F.col("third")).cast("int"))
    both = docs.join(heads, "doc_id").select("doc_id", "n_chars", "text", F.concat(kept, "head").alias("edited_text"))
    versions = both.select("doc_id", F.posexplode(F.array("text", "edited_text")).alias("edited", "text"))
    prints = fingerprints.fingerprints(versions, ["doc_id", "edited"]).groupBy("doc_id").agg(
        F.max(F.when(F.col("edited") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    # Digests and fingerprints are made in one job, so that Spark can shuffle the texts once for both.
    digests = both.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"))
    prints = stage_table(digests.join(prints, "doc_id"), "fingerprints")
    of_next = following.select("doc_id", "next_id").join(
        prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following")), "next_id"
    )
    return prints.join(of_next, "doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_extraction.extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark; every document's weight and score."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text that they decode to, checked against the library."""
    encoded = piece_bpe.encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), check=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "agrees",
    )


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut and rearranged to learn filling in, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
