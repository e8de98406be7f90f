"""Detect outliers in selected columns, and write the findings and the repaired loans."""

from functools import partial

from pyspark.sql import DataFrame

from loanloom.jobs.steps import write_tables
from loanloom.quality.screening import OutlierScreener
from loanloom.sources.requests import JobRequest


def screen_and_repair(
    screener: OutlierScreener, threshold: float, output_dir: str, request: JobRequest
) -> DataFrame:
    """Write the ``limits``, ``findings`` and ``repaired_loans`` tables, and return the findings.

    ``threshold`` is the number of median absolute deviations beyond which a value is repaired.
    """
    limits = request.table(f"{output_dir}/limits", partial(screener.limits, threshold))
    tables = {
        "findings": partial(screener.findings, limits),
        "repaired_loans": partial(screener.repaired, limits),
    }
    return write_tables(request, output_dir, tables)["findings"]
