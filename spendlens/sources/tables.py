"""Reading the workload's tables from a folder of Parquet files.

A folder holds one `<name>.parquet` per table (raw extracts, dimensions and
the stored lead and touch tables). Readers are lazy: Catalyst prunes the
columns each query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ad_reports",
    "ad_accounts",
    "cabinets",
    "campaigns",
    "project_map",
    "crm_leads",
    "crm_contacts",
    "crm_touches",
    "lead_store",
    "touch_store",
    "touch_visits",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` (a file `<name>.parquet` or a folder of that name)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
