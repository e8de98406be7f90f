"""Report the impact of deduplication and outlier replacement on market totals."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.jobs.intake import store_deduplicated
from loanloom.operators.outliers import replace_mad_outliers
from loanloom.operators.reshape import add_group_percentages
from loanloom.register import Register, conforming_loans, volume_and_amount
from loanloom.schema import AMOUNT, LOAN_KEY, STATE, TOTAL_AMOUNT, TOTAL_VOLUME, YEAR
from loanloom.sources.requests import JobRequest

REPAIRED_AMOUNT = "repaired_amount"


def check_and_report(
    register: Register, output_dir: str, request: JobRequest | None = None
) -> DataFrame:
    """Write ``checked_loans`` and a ``report`` of each state's market totals after each check.

    The stages are ``reported`` (joined to institutions, as in the market reports), ``filed`` (not
    joined), ``deduplicated`` (duplicates removed, and conflicting rows quarantined under
    ``deduplication``) and ``repaired`` (outlier amounts replaced with the median). If the
    register's ``request`` is given, existing tables built from different input raise an error.
    """
    request = request or JobRequest.of(
        register.loans.sparkSession, "check_and_report", inputs={}
    )
    request.reserve(f"{output_dir}/deduplication")
    deduplicated = store_deduplicated(
        register.loans, LOAN_KEY, f"{output_dir}/deduplication"
    ).table
    replace_outliers = partial(
        replace_mad_outliers, deduplicated, AMOUNT, REPAIRED_AMOUNT
    )
    checked = request.table(f"{output_dir}/checked_loans", replace_outliers)
    return request.table(
        f"{output_dir}/report", partial(_build_report, register, checked)
    )


def _build_report(register: Register, checked: DataFrame) -> DataFrame:
    def aggregate_by_year_and_state(loans: DataFrame) -> DataFrame:
        return (
            conforming_loans(loans, YEAR, STATE)
            .groupBy(YEAR, STATE)
            .agg(*volume_and_amount())
        )

    stages = {
        "reported": register.conforming().known_totals(YEAR, STATE),
        "filed": aggregate_by_year_and_state(register.loans),
        "deduplicated": aggregate_by_year_and_state(checked),
        "repaired": aggregate_by_year_and_state(
            checked.withColumn(AMOUNT, F.col(REPAIRED_AMOUNT))
        ),
    }
    columns = YEAR, STATE, TOTAL_VOLUME, F.col(TOTAL_AMOUNT).cast("double")
    stage_dfs = (
        totals.select(F.lit(name).alias("stage"), *columns)
        for name, totals in stages.items()
    )
    shares = {"volume_percent": TOTAL_VOLUME, "amount_percent": TOTAL_AMOUNT}
    return add_group_percentages(
        reduce(DataFrame.union, stage_dfs), ["stage", YEAR], **shares
    )
