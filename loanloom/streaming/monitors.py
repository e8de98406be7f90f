"""Streaming data quality monitors for incoming loans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import sum_or_zero
from loanloom.operators.distribution import VALUE, WEIGHT, Distribution, value_counts
from loanloom.operators.duplicates import newest_per_key
from loanloom.operators.joins import Lookup, null_safe_join
from loanloom.operators.outliers import (
    FENCE_COLUMNS,
    is_iqr_outlier,
    compute_iqr_fences,
)
from loanloom.schema import (
    AMOUNT,
    BATCH_DATE,
    FILED_AT,
    LOAN_KEY,
    STATE,
    TOTAL_AMOUNT,
    UPDATE_ID,
    build_result_schema,
)
from loanloom.sources.buckets import lookup_by_keys, in_buckets
from loanloom.sources.folders import write_table_if_absent
from loanloom.sources.journal import JournalEntry, IncrementalTable
from loanloom.streaming.job import StreamJob
from loanloom.workspace import checkpoint

# A row is late if it is delivered more than this many days after it was filed.
LATE_AFTER_DAYS = 7


class DuplicateKeys(StreamJob):
    """Reports incoming loan keys that already exist in ``loans`` or repeat within the stream.

    Key counts for ``loans`` are computed once and persisted. Each batch looks up only its own keys.
    """

    def __init__(self, spark: SparkSession, output_dir: str, loans: DataFrame) -> None:
        super().__init__(spark, output_dir)
        counts_df = loans.groupBy(*LOAN_KEY).agg(F.count("*").alias("stored_rows"))
        self._stored = write_table_if_absent(
            spark, f"{output_dir}/keys", partial(in_buckets, counts_df, LOAN_KEY)
        )
        schema = build_result_schema(
            LOAN_KEY,
            "stored_rows long, streamed_rows long, first_batch_date date, last_batch_date date",
        )
        keep_latest = partial(newest_per_key, keys=LOAN_KEY, version=["streamed_rows"])
        self._duplicates = IncrementalTable(
            self.journal, "duplicates", schema, keep_latest
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*LOAN_KEY).agg(
            F.count("*").alias("streamed_rows"),
            F.min(BATCH_DATE).alias("first_batch_date"),
            F.max(BATCH_DATE).alias("last_batch_date"),
        )

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        updated_df = checkpoint(batch_df)
        stored_df = lookup_by_keys(self._stored, updated_df.select(*LOAN_KEY))
        counts_df = null_safe_join(updated_df, stored_df, LOAN_KEY).fillna(
            {"stored_rows": 0}
        )
        is_duplicate = F.col("stored_rows") + F.col("streamed_rows") > 1
        self._duplicates.add(entry, counts_df.where(is_duplicate))

    def result(self) -> DataFrame:
        """Return duplicate keys with stored and streamed row counts and first/last batch dates."""
        return self._duplicates.read()


class OutlierAlerts(StreamJob):
    """Alerts on each incoming amount outside the IQR fences of its state's stored loans.

    Rows whose state has no stored amounts fall back to the global fences. The fences are
    persisted with the job, so the same thresholds apply after a restart.
    """

    def __init__(self, spark: SparkSession, output_dir: str, loans: DataFrame) -> None:
        super().__init__(spark, output_dir)
        fences_df = write_table_if_absent(
            spark, f"{output_dir}/fences", partial(_compute_outlier_bounds, loans)
        )
        self._by_state = Lookup(fences_df, [STATE])
        global_fences = (
            fences_df.where(~all_not_null(STATE)).select(*FENCE_COLUMNS).first()
        )
        self._overall = global_fences.asDict() if global_fences else {}
        self._schema = build_result_schema(
            (UPDATE_ID, STATE, AMOUNT), "lower_fence double, upper_fence double"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(UPDATE_ID, STATE, AMOUNT)

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        with_fences_df = self._by_state.attach(batch_df).fillna(self._overall)
        entry.write("alerts", with_fences_df.where(is_iqr_outlier(F.col(AMOUNT))))

    def result(self) -> DataFrame:
        """Return all alerts so far, each with the fences that triggered it."""
        return self.journal.read(self._schema, "alerts")


class DailyFilings(StreamJob):
    """Counts filings by filing date and state. Late rows count toward their filing date."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = StructType.fromDDL(
            f"filing_date date, {STATE} string, filing_count long, missing_amounts long, "
            f"{TOTAL_AMOUNT} long, late_count long"
        )
        keep_latest = partial(
            newest_per_key, keys=["filing_date", STATE], version=["filing_count"]
        )
        self._days = IncrementalTable(self.journal, "days", schema, keep_latest)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        filing_date = F.to_date(FILED_AT)
        return (
            stream_df.where(all_not_null(FILED_AT, STATE))
            .groupBy(filing_date.alias("filing_date"), STATE)
            .agg(
                F.count("*").alias("filing_count"),
                F.count_if(F.col(AMOUNT).isNull()).alias("missing_amounts"),
                sum_or_zero(AMOUNT).alias(TOTAL_AMOUNT),
                F.count_if(F.datediff(BATCH_DATE, filing_date) > LATE_AFTER_DAYS).alias(
                    "late_count"
                ),
            )
        )

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        self._days.add(entry, batch_df)

    def result(self) -> DataFrame:
        """Return the totals for each filing date and state."""
        return self._days.read()


def _compute_outlier_bounds(loans: DataFrame) -> DataFrame:
    """Compute per-state IQR fences and global fences (keyed by a null state) in a single scan."""
    group_key = F.explode(F.array_distinct(F.array(STATE, F.lit(None))))
    counts_df = value_counts(loans, AMOUNT, [STATE]).withColumn(STATE, group_key)
    return compute_iqr_fences(Distribution.of(counts_df, VALUE, [STATE], WEIGHT))
