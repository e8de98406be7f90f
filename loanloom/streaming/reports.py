"""Market reports that are updated incrementally as loans arrive."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import OtherRequestError
from loanloom.functions.logic import all_not_null
from loanloom.jobs.totals import VERSION_COLUMNS, compute_replacement_deltas
from loanloom.operators.duplicates import newest_per_key
from loanloom.operators.joins import Lookup
from loanloom.operators.ranking import top_k_per_group
from loanloom.operators.reshape import sum_per_key, add_group_percentages
from loanloom.register import conforming_loans
from loanloom.schema import (
    LENDER_KEY,
    LENDER_NAME,
    LOAN_KEY,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    VERSION,
    YEAR,
    build_result_schema,
)
from loanloom.sources.journal import JournalEntry, IncrementalTable, Journal
from loanloom.sources.origins import compute_row_checksum
from loanloom.streaming.job import StreamJob
from loanloom.workspace import checkpoint


class StateShares(StreamJob):
    """Reports volume, amount and share per year and state, using each loan's latest version.

    Each batch adjusts the stored totals by the delta between the superseded versions and their
    replacements, so only the loans in that batch are compared.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = build_result_schema((*LOAN_KEY, *VERSION_COLUMNS))
        keep_latest = partial(newest_per_key, keys=LOAN_KEY, version=VERSION)
        self._versions = IncrementalTable(
            self.journal, "versions", schema, keep_latest, lookup_keys=LOAN_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(all_not_null(*LOAN_KEY)).select(
            self._versions.schema.names
        )

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        incoming_df = self._versions.add(entry, self._versions.combine(batch_df))
        existing_df = self._versions.increments_for(incoming_df)
        version = F.struct(*VERSION_COLUMNS)
        changes_df = (
            existing_df.select(
                *LOAN_KEY, version.alias("before"), version.alias("after")
            )
            .union(incoming_df.select(*LOAN_KEY, F.lit(None), version))
            .groupBy(*LOAN_KEY)
            .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        )
        with_deltas_df = (
            self.result()
            .drop("volume_percent")
            .union(compute_replacement_deltas(changes_df))
        )
        totals_df = sum_per_key(with_deltas_df, [YEAR, STATE]).where(
            F.col(TOTAL_VOLUME) > 0
        )
        entry.write(
            "report",
            add_group_percentages(totals_df, [YEAR], volume_percent=TOTAL_VOLUME),
        )

    def result(self) -> DataFrame:
        """Return the current report."""
        measures = f"{TOTAL_VOLUME} long, {TOTAL_AMOUNT} long, volume_percent double"
        return self.journal.latest(
            build_result_schema((YEAR, STATE), measures), "report"
        )


class TopLenders(StreamJob):
    """Ranks the ``top`` lender names in each state by distinct conforming loan count.

    Batches store counts per lender key, which are independent of ``institutions`` and ``top``.
    Restarting with corrected institutions or a larger ``top`` therefore recomputes the ranking over
    all loans received without rereading them. Each ranking is a journal entry under ``rankings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        institutions: DataFrame,
        top: int = 10,
    ) -> None:
        super().__init__(spark, output_dir)
        self.top = top
        self._names = institutions.where(all_not_null(LENDER_NAME)).select(
            *LENDER_KEY, LENDER_NAME
        )
        self._rankings = Journal(spark, f"{output_dir}/rankings")
        schema = build_result_schema((STATE, *LENDER_KEY), "loan_count long")
        sum_counts = partial(sum_per_key, keys=[STATE, *LENDER_KEY])
        self._counts = IncrementalTable(
            self.journal, "lender_counts", schema, sum_counts
        )
        if self.journal.last_with("counts") >= 0:
            raise OtherRequestError(
                f"{output_dir} holds counts by name; name another output folder"
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate by state and loan key, emitting each in the batch where it first appears.

        Unlike ``dropDuplicates``, an aggregation combines heavily repeated keys before the shuffle.
        ``current_timestamp`` returns the batch timestamp, which Spark preserves on replay.
        """
        return (
            conforming_loans(stream_df, STATE, *LOAN_KEY)
            .withColumn("batch", F.current_timestamp())
            .groupBy(STATE, *LOAN_KEY)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .where("is_new")
        )

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        lender_counts_df = batch_df.groupBy(STATE, *LENDER_KEY).agg(
            F.count("*").alias("loan_count")
        )
        self._counts.add(entry, lender_counts_df)

    def refresh(self) -> None:
        """Write a new ranking unless the last batch, lender names and ``top`` are all unchanged."""
        batch_ids = self.journal.numbers()
        if not batch_ids:
            return
        metadata = {
            "batch": batch_ids[-1],
            "roster": self._roster_digest,
            "top": self.top,
        }
        if self._rankings.note(max(self._rankings.numbers(), default=0)) == metadata:
            return
        with_names_df = (
            Lookup(checkpoint(self._counts.read()), LENDER_KEY)
            .matching(self._names)
            .distinct()
        )
        counts_df = sum_per_key(with_names_df.drop(*LENDER_KEY), [STATE, LENDER_NAME])
        order_by = [F.desc("loan_count"), LENDER_NAME]
        with self._rankings.entry() as entry:
            entry.write(
                "ranking",
                top_k_per_group(counts_df, [STATE], order_by, self.top, "lender_rank"),
            )
            entry.note(**metadata)

    def result(self) -> DataFrame:
        """Return the current ranking."""
        schema = build_result_schema(
            (STATE,), f"lender_rank int, {LENDER_NAME} string, loan_count long"
        )
        return self._rankings.latest(schema, "ranking")

    @cached_property
    def _roster_digest(self) -> str:
        return compute_row_checksum(self._names)
