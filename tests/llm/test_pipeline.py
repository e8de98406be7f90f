"""End-to-end corpus pipeline tests on synthetic documents, with bad records injected for each stage."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanloom.errors import OtherRequestError
from loanloom.llm.pieces import decode_pieces
from loanloom.llm.plans import PIECE_MODEL, resolve_tokenizer_path
from loanloom.llm.tables import CORPUS_TABLES, get_column_names
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_text, table

CLEAN_DOCS = {n: generate_text(n, 60) for n in range(150)}
CLEAN_DOCS |= {
    150: "\n".join(generate_text(n, 9) for n in range(500, 540)),
    151: generate_text(151, 100_000),
    152: None,
}
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} grumph snarg grumph {generate_text(-n, 5)}"
    for n in range(200, 225)
}
COPY, NEAR_COPY, LEAK = 300, 301, 302
INJECTED_DOCS = {
    COPY: CLEAN_DOCS[150],
    NEAR_COPY: f"{CLEAN_DOCS[151]} with another ending",
    LEAK: f"{generate_text(LEAK, 40)} {generate_text(900, 12).upper()}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    rows_by_table = {
        "documents": [
            (n, texts[n], None, None, len(texts[n] or "")) for n in (*texts, 1)
        ],
        "labels": [(n, None, int(n in TOXIC_DOCS)) for n in (*range(150), *TOXIC_DOCS)],
        "benchmark": [(1, generate_text(900, 30)), (None, None)],
    }
    for name, rows in rows_by_table.items():
        table(spark, rows, CORPUS_TABLES[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_its_injected_records(spark, corpus, tmp_path):
    encoded = corpus_pipeline.run(spark, corpus, str(tmp_path))

    stage_outputs = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    expected_ids_by_stage = {
        "toxicity": [*CLEAN_DOCS, *INJECTED_DOCS, 1],
        "line_dedup": [*CLEAN_DOCS, *INJECTED_DOCS, 1],
        "simhash_near_dedup": [*CLEAN_DOCS, LEAK],
        "decontamination": [*CLEAN_DOCS],
    }
    for name, ids in expected_ids_by_stage.items():
        assert stage_outputs[name].columns == get_column_names("documents")
        assert_rows_equal(stage_outputs[name].select("doc_id"), [(n,) for n in ids])
    assert_rows_equal(
        stage_outputs["line_dedup"].where(F.col("doc_id") == COPY),
        [(COPY, "", None, None, 0)],
    )
    decoded = decode_pieces(encoded, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "text"
    )
    assert_rows_equal(decoded, [(n, text or "") for n, text in CLEAN_DOCS.items()])
    assert (
        corpus_pipeline.run(spark, corpus, str(tmp_path)).inputFiles()
        == encoded.inputFiles()
    )
    with pytest.raises(OtherRequestError, match="input documents was"):
        corpus_pipeline.run(
            spark, str(shutil.copytree(corpus, tmp_path / "other")), str(tmp_path)
        )


def test_stages_accept_empty_input_with_conflicting_columns(spark, corpus):
    conflicting_columns = dict.fromkeys(
        ("score", "row", "text_hash", "contaminated", "token_ids"), F.lit("x")
    )
    docs = table(spark, [], CORPUS_TABLES["documents"]).withColumns(conflicting_columns)
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, docs, corpus).collect()
