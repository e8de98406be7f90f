"""Test data builders. All lenders, loans and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom import Register
from loanloom.schema import (
    INSTITUTIONS_SCHEMA,
    LOAN_KEY,
    LOANS_SCHEMA,
    TABLE_SCHEMAS,
    NUMERIC_STRING_COLUMNS,
)

FIRST_BATCH_DATE = date(2015, 3, 2)

_EDGE_CASE_NUMBERS = (
    *(
        "",
        "  ",
        "\t",
        "NA  ",
        " na ",
        "NaN",
        "N/A ",
        "1,200",
        "$85",
        "1d",
        "1_000",
        "inf",
        "-",
    ),
    *(
        "1e2",
        "1e999",
        "88.",
        ".5",
        "+75",
        "-5",
        "0",
        " 12 ",
        "12\n",
        "\v7\f",
        "１２０",
        "0x10",
    ),
)
_EDGE_CASE_NAMES = (
    "",
    "   ",
    "NA ",
    'The "Best" Bank',
    "Back\\slash, Inc.,",
    "信用組合",
    "😀 Bank",
    "￥",
)


def loan(
    year=2014,
    lender="001",
    number=1,
    state="VA",
    county="Alder",
    purpose="Purchase",
    flag="Y",
    amount=100,
    **columns,
) -> dict:
    """Build a loan row with valid defaults and optional overrides."""
    values = (
        year,
        lender,
        1,
        number,
        state,
        county,
        "Alder, VA",
        purpose,
        flag,
        amount,
        417.0,
    )
    return (
        dict(
            zip(
                LOANS_SCHEMA.names,
                (*values, "0050", "70000", "900", "101.5"),
                strict=True,
            )
        )
        | columns
    )


def lender(year=2014, lender="001", name="Alder Bank", **columns) -> dict:
    """Build an institution row that joins to ``loan()`` by default, with optional overrides."""
    return (
        dict(
            zip(
                INSTITUTIONS_SCHEMA.names, (year, lender, 1, name, "01234"), strict=True
            )
        )
        | columns
    )


def delivered(
    row: dict, update_id: int, week: int = 0, filed_on: int | None = 1
) -> dict:
    """Return the row as an update in the batch for ``week``, filed on February ``filed_on``."""
    filed_at = filed_on and datetime(2015, 2, filed_on, 23, 30)
    batch_date = FIRST_BATCH_DATE + timedelta(weeks=week)
    return {
        "update_id": update_id,
        "batch_date": batch_date,
        "filed_at": filed_at,
        **row,
    }


def get_batch_dates(*weeks: int) -> list[date]:
    """Return the batch dates for the given week offsets."""
    return [FIRST_BATCH_DATE + timedelta(weeks=week) for week in weeks]


def filter_by_weeks(updates: DataFrame, *weeks: int) -> DataFrame:
    """Filter updates to the batches for the given week offsets."""
    return updates.where(updates.batch_date.isin(get_batch_dates(*weeks)))


def make_line_rows(file_name: str, lines: Iterable[str]) -> list[dict]:
    """Build rows for a raw CSV lines table, numbering lines from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts, tuples or, for a single column, scalar values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = (row if isinstance(row, (dict, tuple)) else (row,) for row in rows)
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in tuples
    ]
    return spark.createDataFrame(_to_arrow_table(dicts, schema), schema)


def make_register(
    spark: SparkSession, loans: Iterable[dict], lenders: Iterable[dict] = ()
) -> Register:
    """Create a ``Register`` from loan and lender rows."""
    return Register(
        make_df(spark, loans, LOANS_SCHEMA),
        make_df(spark, lenders, INSTITUTIONS_SCHEMA),
    )


def write_parquet_file(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_parquet_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", rows, schema
            )
    return str(data_dir)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, invalid values, ties and duplicates.

    A third of the loans are copies of a single row.
    """
    rng = random.Random(seed)
    loans = [_generate_dirty_loan(rng) for _ in range(900)]
    loans += [loan(number=999, amount=None)] * 450 + rng.sample(loans, 20)
    loans.append(dict.fromkeys(LOANS_SCHEMA.names))
    lenders = [_generate_dirty_lender(rng) for _ in range(90)]
    lenders += [lender(2013, "005", f"Branch {n % 20}") for n in range(45)]
    lenders += [lender(), lender(), dict.fromkeys(INSTITUTIONS_SCHEMA.names)]

    corrections = [
        _generate_dirty_loan(rng) | {name: original[name] for name in LOAN_KEY}
        for original in rng.choices(loans, k=150)
    ]
    loan_updates = [*corrections, *(_generate_dirty_loan(rng) for _ in range(100))]
    return {
        "loans": loans,
        "institutions": lenders,
        "loan_updates": _generate_dirty_updates(rng, loan_updates),
        "institution_updates": _generate_dirty_updates(
            rng, [_generate_dirty_lender(rng) for _ in range(70)]
        ),
        "loan_csv_lines": _generate_dirty_lines(rng, "a", loans[:400])
        + _generate_dirty_lines(rng, "b", loans[:9]),
        "institution_csv_lines": _generate_dirty_lines(
            rng, "lenders.csv", lenders[:90]
        ),
    }


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _generate_dirty_key(rng: random.Random) -> dict:
    return {
        "year": rng.choice((0, 2010, *(2012, 2013, 2014) * 6)),
        "lender": rng.choice(("1", "001 ", *(f"{n:03d}" for n in range(1, 18)))),
        "agency_code": rng.choice((1, 1, 1, 2)),
    }


def _generate_dirty_loan(rng: random.Random) -> dict:
    numeric_strings = {
        name: (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else f"{rng.randint(20, 160):04d}"
        )
        for name in NUMERIC_STRING_COLUMNS
    }
    amount = (
        rng.choice((-1, 0, 99999, 4000))
        if rng.random() < 0.04
        else rng.randint(40, 500)
    )
    row = loan(
        **_generate_dirty_key(rng),
        number=rng.choice((rng.randint(1, 60), 2**40 + rng.randint(1, 9))),
        state=rng.choice(("va", "VA ", "", "a/b=c%", "07", "7", *("VA", "MD") * 9)),
        county=rng.choice(
            ("", "St. Mary's", "Río", " río", "`x`", "as_of_year", *"ABCDEFa")
        ),
        purpose=rng.choice(
            ("PURCHASE", "Refinance ", "", *("Purchase", "Refinance") * 6)
        ),
        flag=rng.choice(("y", "Y ", "N", *"Y" * 9)),
        amount=amount,
        conforming_limit_000=rng.choice(
            (417.0, 417.0, 250.5, float("nan"), float("inf"))
        ),
        msa_md_description=rng.choice(
            (" ", " ", *(f"Metro {n}, VA" for n in range(12)))
        ),
        **numeric_strings,
    )
    return _inject_nulls(rng, row)


def _generate_dirty_lender(rng: random.Random) -> dict:
    number = rng.randint(1, 40)
    regular_name = rng.choice(
        (f"Bank {number}, N.A.", f" BANK {number}, n.a.\t", f"Crédito {number}")
    )
    name = rng.choice(_EDGE_CASE_NAMES) if rng.random() < 0.2 else regular_name
    return _inject_nulls(rng, lender(**_generate_dirty_key(rng), name=name))


def _generate_dirty_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    update_ids = rng.sample(range(10 * len(rows)), len(rows))
    filing_days = (None, 1, 2, 23, 28)
    return [
        delivered(row, n, rng.randrange(4), rng.choice(filing_days))
        for row, n in zip(rows, update_ids)
    ]


def _generate_dirty_lines(
    rng: random.Random, file_name: str, rows: list[dict]
) -> list[dict]:
    corruptions = (
        lambda line: line + ",extra",
        lambda line: line[: len(line) // 2],
        lambda line: line.replace(",", ",  "),
        lambda line: line.replace("1", 'a"b', 1),
        lambda line: line.replace("20", "+020", 1),
        lambda line: line.replace("2", "99999999999", 1),
        lambda line: "   ",
        lambda line: "",
    )
    lines = [",".join(rows[0]).title()]
    for row in rows:
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        csv.writer(buffer, quoting=quoting).writerow(row.values())
        line = buffer.getvalue().removesuffix("\r\n").replace("\n", " ")
        lines.append(rng.choice(corruptions)(line) if rng.random() < 0.2 else line)
    return make_line_rows(file_name, lines)
