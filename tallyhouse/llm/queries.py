"""Queries that run the operators with production settings. Each takes (spark, corpus_dir) and returns a DataFrame.

The corpus directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from tallyhouse.llm import (
    chat,
    decontamination,
    packing,
    quality,
    repeats,
    simhash,
    token_store,
    toxicity,
)
from tallyhouse.llm.pseudo_likelihood import train_masked_model
from tallyhouse.llm.tokens import get_tokenizer_path
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    learn_url_rules,
)
from tallyhouse.sources.deliveries import table_path
from tallyhouse.storage.scratch import scratch_location

SEQUENCE_TOKENS = 1_024
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 2
STREAM_TOKENIZER = "word_bpe_49k.json"
STREAM_END_ID = 1
TOXICITY_THRESHOLD = 0.7
URL_LIST = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus_dir, table))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with a checksum of its token ids."""
    chunks = packing.tokenize_and_split_documents(
        docs, get_tokenizer_path(SEQUENCE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and compute a digest of each from the formatted output."""
    messages = conversations.withColumn("parts", chat.text_to_parts(col("text")))
    return chat.compute_conversation_digests(
        chat.format_conversations(messages, get_tokenizer_path(SEQUENCE_TOKENIZER))
    )


def sequence_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk after best-fit packing."""
    return packing.pack(
        training_pieces(read_table(spark, corpus_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page by URL. Rules to block low-quality and toxic pages are learned from the labelled pages."""
    pages = read_table(spark, corpus_dir, "pages")
    labels_by_page = read_table(spark, corpus_dir, "labels").groupBy(
        col("doc_id").alias("page_id")
    )
    block_labels = labels_by_page.agg(
        expr("bool_or(quality = 0 OR toxic = 1)").alias("blocked")
    )
    return classify_urls(
        pages,
        URL_LIST,
        learn_url_rules(pages.select("page_id", "url").join(block_labels, "page_id")),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the retained bytes."""
    return repeats.remove_duplicate_spans(
        read_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as a compressed token stream, then read it back and summarize each document."""
    path = scratch_location(spark, "tokens").path
    docs = read_table(spark, corpus_dir, "documents")
    token_store.write_tokens(
        docs, path, get_tokenizer_path(STREAM_TOKENIZER), STREAM_END_ID
    )
    return (
        token_store.read_documents(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the filter."""
    docs = read_table(spark, corpus_dir, "documents")
    report = quality.fit_quality_rules(
        docs, read_table(spark, corpus_dir, "labels")
    ).report(docs)
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def fluency_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return train_masked_model(docs).score(docs)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs = read_table(spark, corpus_dir, "documents")
    return decontamination.detect_contamination(
        docs, read_table(spark, corpus_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the ids are held out for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, corpus_dir, "documents")
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity(
        docs, train_labels.filter("toxic = 1"), toxicity.estimate_prior(train_labels)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        model.score(docs.text).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
