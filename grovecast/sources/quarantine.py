"""A sink that writes valid rows to a typed table and quarantines the rest with an error status."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"


@dataclass(frozen=True)
class Ingested:
    """The accepted and quarantined tables written for an input."""

    accepted: DataFrame
    quarantined: DataFrame

    def counts(self, total_key: str) -> dict[str, int]:
        """Return row counts: the total under ``total_key`` and quarantined under ``set_aside``."""
        n_quarantined = self.quarantined.count()
        return {
            total_key: self.accepted.count() + n_quarantined,
            "set_aside": n_quarantined,
        }

    def all_rows(self) -> DataFrame:
        """Return every input row with the accepted table's columns plus ``status``."""
        accepted_df = self.accepted.withColumn("status", F.lit(OK))
        combined_df = accepted_df.unionByName(
            self.quarantined, allowMissingColumns=True
        )
        return combined_df.select(*accepted_df.columns)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> Ingested:
    """Split rows by ``status`` into two Parquet tables in a new directory.

    ``ok`` rows go to ``<path>/table=accepted``, and all others, with their status, to
    ``<path>/table=quarantine``. A single partitioned write produces both, so the input is parsed
    once and the two tables are committed together.
    """
    is_ok = F.col("status") == OK
    quarantined_columns = [*quarantined_columns, "status"]

    def build_output_column(name: str) -> Column:
        if name in accepted_columns and name in quarantined_columns:
            return F.col(name)
        return F.when(is_ok if name in accepted_columns else ~is_ok, F.col(name)).alias(
            name
        )

    routed_df = df.select(
        *map(
            build_output_column,
            dict.fromkeys([*accepted_columns, *quarantined_columns]),
        ),
        F.when(is_ok, "accepted").otherwise("quarantine").alias("table"),
    )
    routed_df.write.partitionBy("table").parquet(path, mode="errorifexists")

    written_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return Ingested(
        accepted=written_df.filter(F.col("table") == "accepted").select(
            *accepted_columns
        ),
        quarantined=written_df.filter(F.col("table") == "quarantine").select(
            *quarantined_columns
        ),
    )
