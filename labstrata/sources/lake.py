"""Read a lake of date-partitioned CDC files as a single table, with schema evolution."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, StructType

from labstrata.operators.constraints import SchemaDrift
from labstrata.session import get_shuffle_partitions
from labstrata.warehouse.files import Folder

log = logging.getLogger(__name__)

DATE_COLUMN = "change_date"
PARQUET_FILE_GLOB = "*.parquet"
INPUT_PARTITIONS_PER_FILE = 4


def repartition_by_date(
    changes_df: DataFrame, timestamp_column: str = "cdc_timestamp"
) -> DataFrame:
    """Add the change date column and repartition for a date-partitioned write.

    Each date gets one file for every few input partitions that contain it. A small batch therefore
    writes a single file per date, while a full load's date is spread over as many tasks as needed.
    """
    with_date_df = changes_df.withColumn(
        DATE_COLUMN, col(timestamp_column).cast("date")
    )
    partition_group = expr(f"spark_partition_id() div {INPUT_PARTITIONS_PER_FILE}")
    return with_date_df.repartition(
        get_shuffle_partitions(changes_df.sparkSession), DATE_COLUMN, partition_group
    )


@dataclass(frozen=True)
class ChangeLake:
    """Parquet files in folders named ``change_date=<date>`` below ``root``.

    What earlier scans learned, the columns and the folders inspected, is recorded in ``catalog``.
    """

    spark: SparkSession
    root: str
    catalog: str

    def scan(self, expected_schema: StructType | None = None) -> DataFrame:
        """Update the stored schema, then use it to read all Parquet files.

        Columns in ``expected_schema`` that no file contains yet are included as nulls.
        """
        schema = self._widened(expected_schema or StructType(), self.update_schema())
        reader = self.spark.read.schema(schema.add(DATE_COLUMN, DateType()))
        return reader.parquet(self.root, pathGlobFilter=PARQUET_FILE_GLOB)

    def update_schema(self) -> StructType:
        """Inspect new partitions and merge their columns into the stored schema.

        Columns missing from the latest partition are logged but kept, as older files contain them.
        """
        catalog = Folder(self.spark, self.catalog)
        metadata_files = catalog.find("*.json")
        stored_schema, inspected_partitions = StructType(), set()
        if metadata_files:
            metadata = json.loads(catalog.read_bytes(metadata_files[-1]))
            stored_schema, inspected_partitions = StructType.fromJson(
                metadata["schema"]
            ), set(metadata["folders"])

        lake = Folder(self.spark, self.root)
        partitions = (path.rpartition("/")[2] for path in lake.find(f"{DATE_COLUMN}=*"))
        new_partitions = [
            name for name in partitions if name not in inspected_partitions
        ]
        new_partitions = [
            name for name in new_partitions if lake.find(f"{name}/{PARQUET_FILE_GLOB}")
        ]
        if not new_partitions:
            return stored_schema

        schema = self._widened(stored_schema, self._columns_in(new_partitions))
        if missing_columns := sorted(
            set(schema.names) - set(self._columns_in(new_partitions[-1:]).names)
        ):
            log.warning(
                "%s: columns %s are gone from %s",
                self.root,
                missing_columns,
                new_partitions[-1],
            )
        metadata = {
            "schema": schema.jsonValue(),
            "folders": sorted(inspected_partitions.union(new_partitions)),
        }
        catalog.create(
            f"{catalog.path}/{len(metadata_files):09d}.json", json.dumps(metadata)
        )
        return schema

    def _columns_in(self, partitions: list[str]) -> StructType:
        paths = [f"{self.root}/{name}" for name in partitions]
        options = {"pathGlobFilter": PARQUET_FILE_GLOB, "recursiveFileLookup": True}
        return self.spark.read.parquet(*paths, mergeSchema=True, **options).schema

    def _widened(self, base_schema: StructType, new_schema: StructType) -> StructType:
        for field in new_schema:
            if (
                field.name in base_schema.names
                and field.dataType != base_schema[field.name].dataType
            ):
                reason = f"changed its type to {field.dataType.simpleString()}"
                raise SchemaDrift(self.root, field.name, reason)
        return StructType(
            [
                *base_schema,
                *(field for field in new_schema if field.name not in base_schema.names),
            ]
        )
