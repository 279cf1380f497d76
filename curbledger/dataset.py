"""A folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbledger import schemas
from curbledger.operators.curate import CurationRules, curate
from curbledger.operators.lookup import Lookup
from curbledger.schemas import TEXT, build_schema

TABLE_SCHEMAS = {
    "raw_requests": schemas.RAW_SCHEMA,
    "prior_requests": schemas.RAW_SCHEMA,
    "request_updates": schemas.UPDATE_SCHEMA,
    "feed_records": schemas.FEED_SCHEMA,
    "next_feed_records": schemas.FEED_SCHEMA,
    "feed_pages": schemas.RESPONSE_SCHEMA,
    "zip_areas": schemas.ZIP_AREA_SCHEMA,
    "city_aliases": build_schema(spelling=TEXT, city=TEXT),
    "status_rules": build_schema(status_desc=TEXT, folded_status=TEXT),
    "channel_rules": build_schema(method_received_desc=TEXT, method_received=TEXT),
}


@dataclass
class Dataset:
    """Reads input tables from a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def lookup(self, name: str) -> Lookup:
        return Lookup.from_table(self.table(name))

    @cached_property
    def rules(self) -> CurationRules:
        table_names = ("city_aliases", "status_rules", "channel_rules")
        return CurationRules(
            *Lookup.from_tables([self.table(name) for name in table_names])
        )

    def curated(self) -> DataFrame:
        """Return the latest extract, curated as it would be for the main table."""
        return curate(self.table("raw_requests"), self.rules)
