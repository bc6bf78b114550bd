"""Queries that apply each corpus operator, with its production parameters, to a full table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyworks.llm.conversation_repair import (
    repair_conversations,
    extract_repaired_turns,
)
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.embedding_dedup import find_similar_vectors
from tallyworks.llm.fingerprints import fingerprint_documents
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.main_text import extract_main_text, fit_extractor
from tallyworks.llm.minhash import find_near_duplicates
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.prefix_trie import build_prefix_trie
from tallyworks.llm.quality import score_corpus
from tallyworks.llm.sharding import Shard, ShardTree, assign_shards
from tallyworks.llm.suffix_dedup import find_repeated_passages
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.tokens import Tokenizer
from tallyworks.llm.toxicity import fit_toxicity_model


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality, using co-trained content and metadata views."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = score_corpus(docs, labels)
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).alias("kept"),
        "content_score",
        "metadata_score",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95 and select one to keep per cluster."""
    return find_similar_vectors(read_corpus_table(spark, folder, "embeddings"))


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates and select one to keep per cluster."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents")).drop(
        "text_digest"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the strictest one's category and Dice coefficient."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned.select("doc_id", "license", "category", "dice", "licenses")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards (two regions of two racks), and report their shards after adding a 17th."""
    tree = ShardTree.regular(regions=2, racks=2, shards=4)
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    expanded_tree = tree.grown(Shard(16, "region-0", "rack-0"))
    return assign_shards(manifest, tree).withColumn(
        "grown_shard", expanded_tree.shard_of("doc_id")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic, using a grammar fitted with 20% of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = fit_toxicity_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "patterns",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 13-gram, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, keeping different sources and near duplicates separate."""
    docs = read_corpus_table(spark, folder, "documents")
    return pack_documents(docs, Tokenizer(spark), clusters=find_near_duplicates(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes in each document covered by a repeated 200-byte passage, and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return find_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint: a one-in-eight sample of its shingles for estimating pairwise overlap."""
    return fingerprint_documents(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all turns after the minimum-cost edits that make user and assistant alternate in each conversation."""
    return extract_repaired_turns(
        repair_conversations(read_corpus_table(spark, folder, "conversations"))
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the characters saved by sharing it."""
    return build_prefix_trie(read_corpus_table(spark, folder, "conversations")).nodes
