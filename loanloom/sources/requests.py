"""Provenance tracking for stored outputs, so an output is only reused for an identical request.

A restarted job resumes by reusing the outputs that an earlier run completed. That is only correct
if both runs had the same request. Each output is therefore published together with a
``_request.json`` that records the job, its arguments and a fingerprint of each input.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.errors import OtherRequestError
from loanloom.sources import folders
from loanloom.sources.tables import get_table_path

REQUEST_FILE = "_request.json"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class JobRequest:
    """A single job invocation. ``facts`` holds everything the job's outputs depend on."""

    spark: SparkSession
    facts: Mapping[str, object]

    @classmethod
    def of(
        cls, spark: SparkSession, job: str, inputs: Mapping[str, str], **arguments
    ) -> Self:
        """Build a request for ``job`` from the current state of its named input paths.

        Pass arguments in canonical form, such as sorted codes, so equivalent requests are equal.
        """
        fingerprints = {
            f"input {name}": value
            for name, value in fingerprint_inputs(spark, inputs).items()
        }
        return cls(
            spark, json.loads(json.dumps({"job": job, **arguments, **fingerprints}))
        )

    @classmethod
    def over_tables(
        cls, spark: SparkSession, job: str, data_dir: str, *tables: str, **arguments
    ) -> Self:
        """Build a request for ``job`` whose inputs are the given tables in ``data_dir``."""
        inputs = {name: get_table_path(data_dir, name) for name in tables}
        return cls.of(spark, job, inputs, **arguments)

    def is_answered(self, path: str) -> bool:
        """Return whether ``path`` holds this request's output. Raise if it holds anything else."""
        if not folders.exists(self.spark, path):
            return False
        stored_request = folders.read_json_file(self.spark, f"{path}/{REQUEST_FILE}")
        if stored_request != self.facts:
            raise OtherRequestError(
                f"{path} {self._contrast(stored_request)}; name another output folder"
            )
        return True

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Wrap ``folders.publishing``, adding the request metadata to the staged output."""
        with folders.publishing(self.spark, path) as staging_path:
            yield staging_path
            folders.write_json_file(
                self.spark, f"{staging_path}/{REQUEST_FILE}", self.facts
            )

    def reserve(self, output_dir: str) -> None:
        """Reserve a directory for this request, for outputs that cannot hold the metadata file."""
        if not self.is_answered(f"{output_dir}/_reserved"):
            with self.publishing(f"{output_dir}/_reserved"):
                pass

    def table(
        self, path: str, build: Callable[[], DataFrame], folder_per: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table at ``path``, building it unless an identical request already did."""
        if not self.is_answered(path):
            df = build()
            with self.publishing(path) as staging_path:
                df.write.parquet(
                    staging_path, mode="append", partitionBy=list(folder_per) or None
                )
                # An empty partitioned table has no data files to infer the schema from.
                folders.write_json_file(
                    self.spark, f"{staging_path}/{_SCHEMA_FILE}", df.schema.jsonValue()
                )
        schema = StructType.fromJson(
            folders.read_json_file(self.spark, f"{path}/{_SCHEMA_FILE}")
        )
        return self.spark.read.schema(schema).parquet(path)

    def _contrast(self, stored_request: dict | None) -> str:
        if stored_request is None:
            return "does not say what it was made from"
        return f"was made for another request: {describe_differences(stored_request, self.facts)}"


def describe_differences(
    previous: Mapping[str, object], current: Mapping[str, object]
) -> str:
    """Return a human-readable summary of the fields that differ between two mappings."""
    return ", ".join(
        f"{name} was {previous.get(name)} and is now {current.get(name)}"
        for name in sorted({*previous, *current})
        if previous.get(name) != current.get(name)
    )


def fingerprint_inputs(
    spark: SparkSession, inputs: Mapping[str, str]
) -> dict[str, str]:
    """Hash each input's file names, sizes and modification times, aggregating on the executors."""
    if not inputs:
        return {}
    listings = (
        folders.list_file_metadata(spark, path).withColumn("input", F.lit(name))
        for name, path in inputs.items()
    )
    digest = F.hex(F.bit_xor(F.xxhash64("file_name", "size", "modified")))
    fingerprint = F.format_string(
        "%d files of %d bytes (%s)", F.count("*"), F.sum("size"), digest
    )
    rows = reduce(DataFrame.union, listings).groupBy("input").agg(fingerprint).collect()
    return dict.fromkeys(inputs, "empty") | dict(rows)
