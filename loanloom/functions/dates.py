"""Column expressions for reporting years."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_start(year: Column) -> Column:
    """Return midnight on 1 January of ``year`` as ``timestamp_ntz``; null outside years 1-9999."""
    first_day = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    return first_day.cast("timestamp_ntz")
