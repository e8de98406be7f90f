"""Tests for the predefined corpus jobs, using the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanloom import cli
from loanloom.errors import OtherRequestError
from loanloom.llm import plans, plans_sql
from loanloom.llm.tables import CORPUS_TABLES, read_corpus
from tests.comparing import assert_rows_equal
from tests.llm.test_line_chunks import reference_dedup
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_token_counts import reference_token_counts


@pytest.mark.parametrize("name", ["warc_round_trip", "benchmark_overlap"])
def test_job_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in CORPUS_TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = connection.sql(getattr(plans_sql, name.upper()))
    result = getattr(plans, name)(spark, small_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_run_interrupted_after_archiving_can_be_retried(
    spark, small_dir, tmp_path, stopped
):
    with stopped(after_publishing=2):
        plans.warc_round_trip(spark, small_dir, str(tmp_path))
    page_ids = plans.warc_round_trip(spark, small_dir, str(tmp_path)).select("page_id")
    assert_rows_equal(
        page_ids, read_corpus(spark, small_dir, "pages").select("page_id").collect()
    )


def test_rejects_archives_from_different_input(
    spark, small_dir, medium_dir, tmp_path, stopped
):
    with stopped(after_publishing=1):
        plans.warc_round_trip(spark, small_dir, str(tmp_path))
    with pytest.raises(OtherRequestError, match="input pages was"):
        plans.warc_round_trip(spark, medium_dir, str(tmp_path))


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


def test_line_dedup_matches_reference(spark, small_dir, texts):
    result = plans.line_chunk_dedup(spark, small_dir).drop("lang", "source", "n_chars")
    assert_rows_equal(result, reference_dedup(texts.items()))


def test_piece_ids_match_library(spark, small_dir, texts):
    library = SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.PIECE_MODEL)
    )
    result = plans.piece_encoding(spark, small_dir).select("doc_id", "token_ids")
    assert_rows_equal(result, zip(texts, library.encode(list(texts.values()))))


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir, texts):
    expected = [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        plans.simhash_groups(spark, small_dir).select("doc_id", "fingerprint"), expected
    )


def test_flags_only_texts_exceeding_token_limit(spark, small_dir, texts):
    counts = list(
        reference_token_counts(
            plans.resolve_tokenizer_path(plans.COUNTING_TOKENIZER), texts.values()
        )
    )
    result = plans.token_counts(spark, small_dir, limit=counts[0]).drop("n_bytes")
    assert_rows_equal(
        result,
        [(doc_id, count, count > counts[0]) for doc_id, count in zip(texts, counts)],
    )


def test_chat_formatting_runs_from_cli(spark, small_dir, tmp_path):
    argv = ["chat_formatting", small_dir, "--verify", "--save", f"{tmp_path}/chats"]
    cli.main(argv, cli.discover_jobs(plans))
    (n_turns,) = spark.read.parquet(f"{tmp_path}/chats").agg(F.sum("n_turns")).first()
    assert n_turns == read_corpus(spark, small_dir, "conversations").count()


def test_predicts_toxicity_for_held_out_documents(spark, medium_dir):
    labels = read_corpus(spark, medium_dir, "labels")
    held_out = plans.toxicity_scores(spark, medium_dir).where("held_out")
    rows = held_out.join(labels, "doc_id").collect()
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


def test_calibrated_rules_reject_low_quality_documents_missed_by_base_rules(
    spark, medium_dir
):
    labels = read_corpus(spark, medium_dir, "labels")
    base_passed_df = plans.quality_verdicts(spark, medium_dir).where(
        ~F.col("base_failed")
    )
    rejection_rate = F.avg((~F.col("kept")).cast("int"))
    rate_by_quality = dict(
        base_passed_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(rejection_rate)
        .collect()
    )
    assert rate_by_quality[1] <= 0.05 and rate_by_quality[0] >= 0.3
