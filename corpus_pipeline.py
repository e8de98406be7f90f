"""Document preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last return the columns of ``documents`` and drop
any others. Every stage handles nulls, duplicate rows and empty input, and processes the full text
without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import find_contamination
from loanloom.llm.line_chunks import remove_repeated_chunks
from loanloom.llm.pieces import encode_pieces
from loanloom.llm.plans import (
    PIECE_MODEL,
    TOXIC_FROM,
    fit_toxicity,
    resolve_tokenizer_path,
)
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.llm.tables import get_column_names, read_corpus
from loanloom.llm.toxicity import score_toxicity
from loanloom.sources.requests import JobRequest
from loanloom.workspace import resolve_output_dir

DOCUMENT_COLUMNS = get_column_names("documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data. Null texts are kept."""
    scored = score_toxicity(docs, fit_toxicity(spark, sf_dir))
    return scored.where(F.col("score") < TOXIC_FROM).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus. Rows are kept even if left empty."""
    return remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts are kept."""
    flagged = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged.where(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and a round-trip flag. Null texts have no ids."""
    return encode_pieces(
        docs.select(DOCUMENT_COLUMNS), resolve_tokenizer_path(PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet to ``<output>/<stage>`` and read back by the next. A rerun with
    the same ``output`` resumes after the last completed stage, or fails if the input tables have
    changed.
    """
    output_dir = resolve_output_dir(spark, output)
    request = JobRequest.over_tables(
        spark, "pipeline", sf_dir, "documents", "labels", "benchmark"
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = request.table(
            f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
