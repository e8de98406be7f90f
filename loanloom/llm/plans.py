"""Ready-to-run corpus jobs, each taking a Spark session and a directory of input tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import quality_rules
from loanloom.llm.centroids import KMeans
from loanloom.llm.chat import format_chats, summarize_formatted_chats
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.filter_audit import audit_standard_filters
from loanloom.llm.line_chunks import remove_repeated_chunks
from loanloom.llm.pieces import encode_pieces
from loanloom.llm.simhash import simhash_components
from loanloom.llm.suffix_dedup import MIN_BYTES, remove_repeated_substrings
from loanloom.llm.tables import read_corpus
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.toxicity import ToxicityModel, score_toxicity
from loanloom.llm.url_filter import UrlClassifier, classify_urls
from loanloom.llm.url_rules import parse_host_and_path
from loanloom.llm.warc_reader import read_warc, resolve_revisits
from loanloom.llm.warc_writer import PAGE_ID_FIELD, write_warc
from loanloom.sources.folders import exists
from loanloom.sources.requests import JobRequest
from loanloom.workspace import resolve_output_dir, scratch_table

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.5

_log = logging.getLogger(__name__)


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return a path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding the held-out labels."""
    train_labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return ToxicityModel.fit(read_corpus(spark, data_dir, "documents"), train_labels)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    Archives that a previous run completed in ``output`` are reused without being rewritten. The
    directory is rejected if the pages have changed since that run.
    """
    output_dir = resolve_output_dir(spark, output)
    JobRequest.over_tables(spark, "warc_round_trip", data_dir, "pages").reserve(
        output_dir
    )
    warc_dir = f"{output_dir}/warc"
    if not exists(spark, warc_dir):
        write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).select(
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        scratch_table(records), ["page_id", *payload_columns]
    ).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing chunks of lines that already occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus(spark, data_dir, "documents"))


def chat_formatting(
    spark: SparkSession, data_dir: str, verify: bool = False
) -> DataFrame:
    """Format conversations as training text with loss flags.

    With ``verify``, parse the formatted output back and return its digests instead.
    """
    formatted = format_chats(read_corpus(spark, data_dir, "conversations"))
    return summarize_formatted_chats(formatted) if verify else formatted


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page using a rules table, falling back to a trained classifier.

    ``labels`` is the path of a Parquet table with ``url`` and ``blocked``, and ``rules`` of one
    with ``verdict``, ``host`` and ``path``. 20% of the labelled hosts are held out, and the
    accuracy on them is logged.
    """
    labelled_urls = spark.read.parquet(labels)
    held_out = F.crc32(parse_host_and_path(F.col("url"))[0]) % 5 == 0
    classifier = UrlClassifier.fit(labelled_urls.where(~held_out))
    _log.warning(
        "Accuracy on held-out hosts: %s",
        classifier.accuracy(labelled_urls.where(held_out)),
    )
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, classifier, spark.read.parquet(rules) if rules else ()
    ).drop("url")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_pieces(
        read_corpus(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    components = simhash_components(read_corpus(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer)
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes rules calibrated by language."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    text_stats = scratch_table(quality_rules.add_text_statistics(docs).drop("text"))
    thresholds = quality_rules.calibrate_rules(
        text_stats, read_corpus(spark, data_dir, "labels")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.apply_quality_rules(text_stats, thresholds)
    return results.select(
        "doc_id", *stat_columns, "base_failed", "kept", "failed_rules"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(spark, data_dir))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def filter_order_audit(
    spark: SparkSession, data_dir: str, part: str = "source"
) -> DataFrame:
    """Report what each of five common filters removes per source, for every filter ordering."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_standard_filters(docs, labels, part)


def substring_dedup(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove long repeated substrings and report each document's removed bytes and final digest."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, min_bytes, keep_first).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = KMeans.clusters,
    rounds: int = KMeans.rounds,
    dimensions: int = KMeans.dimensions,
) -> DataFrame:
    """Return each embedding's k-means cluster and distance, with inertia and centroid digest."""
    model = KMeans(clusters, rounds, dimensions).fit(
        read_corpus(spark, data_dir, "embeddings")
    )
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    cluster_stats = model.clusters.select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    enriched = model.assignments.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select("vec_id", "cluster", "distance", *cluster_stats.columns[1:])
