"""Batch and streaming readers for the source tables, using their declared schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from labstrata.functions.times import instant
from labstrata.operators.constraints import SchemaDrift
from labstrata.sources.schemas import SOURCES
from labstrata.warehouse.files import Folder

FILES_PER_BATCH = 2000


@dataclass(frozen=True)
class Sources:
    """A folder in which each source table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source folder."""
        return bool(Folder(self.spark, self.root).find(f"{name}.parquet"))

    def require_columns(self, name: str) -> None:
        """Raise if a declared column is missing, since ``read`` would fill it with nulls."""
        actual_columns = self.spark.read.parquet(f"{self.root}/{name}.parquet").columns
        for column in StructType.fromDDL(SOURCES[name].ddl).names:
            if column not in actual_columns:
                raise SchemaDrift(name, column, "is missing")

    def version(self, name: str) -> str:
        """Hash the table's file paths, sizes and modification times without opening the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{self.root}/{name}.parquet")
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def as_sql(self, name: str) -> str:
        """Return a session-independent query that reads the table's rows at execution time."""
        path = Folder(self.spark, self.root).qualified(f"{name}.parquet")
        columns = StructType.fromDDL(SOURCES[name].ddl).names
        return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"

    def read(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """Read the table, optionally limited to rows that had arrived by ``as_of``."""
        source = SOURCES[name]
        df = self.spark.read.schema(source.ddl).parquet(f"{self.root}/{name}.parquet")
        if as_of and source.arrival:
            return df.filter(col(source.arrival) <= instant(as_of))
        return df.filter("false") if as_of and source.present_only else df

    def stream(
        self, name: str, files_per_batch: int = FILES_PER_BATCH, ddl: str = ""
    ) -> DataFrame:
        """Stream the table's files oldest first, splitting a large backlog across micro-batches.

        ``ddl`` provides the schema for a table that is not a declared source.
        """
        reader = self.spark.readStream.schema(ddl or SOURCES[name].ddl)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a folder, whereas a glob may also match a single file.
        return reader.parquet(f"{self.root}/{name}.{{parquet}}")
