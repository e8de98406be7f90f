"""Apply all three outlier rules to any numeric or numeric string columns of the loans."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loanloom.functions.numbers import finite, parse_number
from loanloom.operators.describe import numeric_value_counts
from loanloom.operators.distribution import VALUE, Distribution
from loanloom.operators.joins import typed_literal
from loanloom.operators.outliers import (
    MAD_THRESHOLD,
    OUTLIER_FLAG_COLUMNS,
    compute_default_bounds,
    outlier_flags,
)
from loanloom.operators.reshape import COLUMN_NAME
from loanloom.schema import LOAN_KEY


def resolve_screening_columns(loans: DataFrame, names: Sequence[str]) -> list[str]:
    """Resolve names case-insensitively to distinct numeric or string columns, in schema order."""
    eligible = [
        f.name
        for f in loans.schema
        if isinstance(f.dataType, (NumericType, StringType))
    ]
    requested = {name.lower() for name in names}
    if not requested:
        raise ValueError(f"name at least one of the columns {eligible}")
    if unknown := sorted(requested - {name.lower() for name in eligible}):
        raise ValueError(
            f"the loans have no numeric or text columns {unknown}, only {eligible}"
        )
    return [name for name in eligible if name.lower() in requested]


def to_finite_double(loans: DataFrame, column: str) -> Column:
    """Convert a column to double. NaN, infinities and unparseable strings become null."""
    value = F.col(f"`{column}`")
    is_string = isinstance(loans.schema[column].dataType, StringType)
    return parse_number(value) if is_string else finite(value.cast("double"))


@dataclass(frozen=True)
class OutlierScreener:
    """Detects outliers in each selected column independently, over all loans. Create with ``of``."""

    loans: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(cls, loans: DataFrame, names: Sequence[str]) -> Self:
        """Create a screener for the named columns.

        Raises ``ValueError`` if a name is not a numeric or string column, or if its
        ``<column>_repaired`` output would collide with an existing column.
        """
        columns = resolve_screening_columns(loans, names)
        repaired_names = {_repaired_column_name(column) for column in columns}
        if collisions := [
            name for name in loans.columns if name.lower() in repaired_names
        ]:
            raise ValueError(
                f"rename the columns {collisions}: their names are needed for repairs"
            )
        return cls(loans, columns)

    def limits(self, threshold: float = MAD_THRESHOLD) -> DataFrame:
        """Compute the median and each rule's bounds per lowercase ``column_name``.

        Columns with no numeric values are omitted. All columns share the same scans of the loans,
        so additional columns add little cost.
        """
        aliases = {f"c{i}": column for i, column in enumerate(self.columns)}
        aliased_df = self.loans.select(
            *(f"`{column}`" for column in self.columns)
        ).toDF(*aliases)
        names = {alias: column.lower() for alias, column in aliases.items()}
        counts = numeric_value_counts(aliased_df, list(aliases)).replace(
            names, subset=[COLUMN_NAME]
        )
        return compute_default_bounds(
            Distribution.from_counts(counts, [COLUMN_NAME]), threshold
        )

    def findings(self, bounds: DataFrame) -> DataFrame:
        """Return one row per loan and column flagged by any rule, with all three outlier flags."""
        results = self._with_figures().select(
            *LOAN_KEY, F.inline(F.array(*self._judged(bounds)))
        )
        return results.where(F.greatest(*OUTLIER_FLAG_COLUMNS))

    def repaired(self, bounds: DataFrame) -> DataFrame:
        """Return all loans with ``<column>_repaired`` added after each screened column.

        The new column holds the parsed value, with MAD outliers replaced by the median.
        """
        results = dict(zip(self.columns, self._judged(bounds)))
        output_columns = []
        for name in self.loans.columns:
            output_columns.append(f"`{name}`")
            if name in results:
                output_columns.append(
                    results[name]["repaired_value"].alias(_repaired_column_name(name))
                )
        return self._with_figures().select(*output_columns)

    def _with_figures(self) -> DataFrame:
        parsed_values = (
            to_finite_double(self.loans, column) for column in self.columns
        )
        return self.loans.withColumns(
            {f"_figure{i}": value for i, value in enumerate(parsed_values)}
        )

    def _judged(self, bounds: DataFrame) -> list[Column]:
        """Build a struct of the name, value, outlier flags and repaired value for each column.

        The bounds, one row per column, are inlined as literals to avoid shuffling the loans.
        """
        bounds_by_name = {row[COLUMN_NAME]: row for row in bounds.collect()}

        def build_result(name: str, value: Column) -> Column:
            column_bounds = typed_literal(bounds_by_name.get(name), bounds.schema)
            flags = outlier_flags(value, column_bounds)
            repaired = F.when(flags["mad_outlier"], column_bounds["median"]).otherwise(
                value
            )
            fields = {
                COLUMN_NAME: F.lit(name),
                VALUE: value,
                **flags,
                "repaired_value": repaired,
            }
            return F.struct(*(field.alias(alias) for alias, field in fields.items()))

        return [
            build_result(name.lower(), F.col(f"_figure{i}"))
            for i, name in enumerate(self.columns)
        ]


def _repaired_column_name(column: str) -> str:
    return f"{column.lower()}_repaired"
