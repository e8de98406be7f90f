"""Roll back bad deliveries from the stored loans or lenders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.merge import OUTCOME, PREVIOUS_UPDATE, MergedTable
from loanloom.schema import UPDATE_METADATA_COLUMNS, UPDATE_ID


def withdraw_deliveries(
    spark: SparkSession, table: str, dates: Sequence[str]
) -> DataFrame:
    """Roll back the deliveries for the given dates (YYYY-MM-DD) from a merged loan or lender table.

    Returns the current rows for each key those deliveries had set, with the ``withdrawn_update_id``
    and the ``outcome``: ``replaced`` by another delivery's version, ``restored`` to the table's
    initial rows, or ``removed``. The result is also stored with the table. Withdrawals are
    idempotent and can be applied in any order.
    """
    merged_table = MergedTable.open(spark, table.rstrip("/"))
    affected = merged_table.withdraw([date.fromisoformat(day) for day in dates])
    data_columns = (
        name
        for name in merged_table.schema.names
        if name not in UPDATE_METADATA_COLUMNS
    )
    withdrawn_update_id = F.col(PREVIOUS_UPDATE).alias("withdrawn_update_id")
    return affected.select(*data_columns, UPDATE_ID, withdrawn_update_id, OUTCOME)
