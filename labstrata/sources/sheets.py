"""Ingestion of the two manually maintained spreadsheets from their CSV exports.

Each ingestion cleans one export, writes the result as CSV and reloads a landing table of raw
string values. The next build stages the new rows from that table.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from labstrata.functions.times import instant
from labstrata.operators.cleaning import SHEET_PLACEHOLDERS, any_populated, strip_cells
from labstrata.operators.rows import union_all
from labstrata.session import map_concurrently
from labstrata.sources.csv_files import (
    BadExport,
    list_csv_files,
    group_files_by_layout,
    keep_as_csv,
    read_csv_columns,
)
from labstrata.sources.schemas import LIMS_COLUMNS, SOURCES, TRACKING_COLUMNS
from labstrata.warehouse import Layer, Table, Warehouse
from labstrata.warehouse.files import Folder

LANDED_LIMS = Table(
    "lims_sheet", Layer.LANDING, f"{SOURCES['lims_sheet'].ddl}, sheet_name string"
)
LANDED_TRACKING = Table("tracking_sheet", Layer.LANDING, SOURCES["tracking_sheet"].ddl)

# The sequencing log's only tab and its header-to-column mapping.
LIMS_TAB = "Sheet1"
LIMS_HEADERS = {
    "IlluminaID": "illumina_id",
    "Run": "run",
    "Timestamp": "run_date",
    "SubjectID": "subject_id",
    "SampleID": "sample_id",
    "LibraryID": "library_id",
    "ExternalSubjectID": "external_subject_id",
    "ExternalSampleID": "external_sample_id",
    "ExternalLibraryID": "external_library_id",
    "SampleName": "sample_name",
    "ProjectOwner": "project_owner",
    "ProjectName": "project_name",
    "ProjectCustodian": "project_custodian",
    "Type": "library_type",
    "Assay": "assay",
    "OverrideCycles": "override_cycles",
    "Phenotype": "phenotype",
    "Source": "sample_source",
    "Quality": "quality",
    "Topup": "topup",
    "SecondaryAnalysis": "secondary_analysis",
    "Workflow": "workflow",
    "Tags": "tags",
    "FASTQ": "fastq",
    "NumberFASTQS": "number_fastqs",
    "Results": "results",
    "Trello": "trello",
    "Notes": "notes",
    "Todo": "todo",
}

# The tracking workbook's yearly tabs, all known header variants, and each tab's missing columns.
TRACKING_TABS = tuple(str(year) for year in range(2017, 2027))
TRACKING_HEADERS = {
    "LibraryID": "library_id",
    "SampleID": "sample_id",
    "ExternalSampleID": "external_sample_id",
    "SubjectID": "subject_id",
    "ExternalSubjectID": "external_subject_id",
    "ExperimentID": "experiment_id",
    "ProjectName": "project_name",
    "ProjectOwner": "project_owner",
    "Workflow": "workflow",
    "Phenotype": "phenotype",
    "Type": "library_type",
    "Assay": "assay",
    "Quality": "quality",
    "Source": "sample_source",
    "TruSeq Index, unless stated": "truseq_index",
    "IDT Index , unless stated": "truseq_index",
    "Index": "truseq_index",
    "Coverage (X)": "coverage",
    "OverrideCycles": "override_cycles",
    "Run#": "run",
    "Baymax run#": "run",
    "Comments": "comments",
    "rRNA": "r_rna",
    "SampleName": "sample_name",
    "Sample_ID (SampleSheet)": "samplesheet_sample_id",
    "qPCR ID": "qpcr_id",
    "Study": "study",
}
MISSING_COLUMNS_BY_TAB = {"2018": ("sample_name", "samplesheet_sample_id", "qpcr_id")}
DEFAULT_MISSING_COLUMNS = ("study",)


def get_missing_columns(tab: str) -> tuple[str, ...]:
    """Return the common columns that are missing from a tab of the tracking workbook."""
    return MISSING_COLUMNS_BY_TAB.get(tab, DEFAULT_MISSING_COLUMNS)


def _read_sheet(
    spark: SparkSession, export: str, names: Mapping[str, str], tab: str
) -> DataFrame:
    """Read one tab from a CSV file or folder and add its name as ``sheet_name``."""
    folder = Folder(spark, export)
    return union_all(
        read_csv_columns(spark, files, layout, names, f"'{tab}' AS sheet_name")
        for layout, files in group_files_by_layout(
            spark, folder, list_csv_files(folder)
        ).items()
    )


def _clean_export(
    rows: DataFrame, columns: Sequence[str], exported_at: datetime
) -> DataFrame:
    non_blank_df = rows.filter(any_populated(columns, SHEET_PLACEHOLDERS))
    cleaned_df = strip_cells(non_blank_df, columns, SHEET_PLACEHOLDERS)
    return cleaned_df.withColumn("exported_at", instant(exported_at))


def ingest_lims_export(
    warehouse: Warehouse, export: str, exported_at: datetime
) -> DataFrame:
    """Load a sequencing log export (CSV file or folder) and return the landing table's rows."""
    raw_df = _read_sheet(warehouse.spark, export, LIMS_HEADERS, LIMS_TAB)
    landing_table = warehouse.open(LANDED_LIMS)
    landing_table.reload(
        keep_as_csv(
            warehouse, LANDED_LIMS, _clean_export(raw_df, LIMS_COLUMNS, exported_at)
        )
    )
    return landing_table.read()


def list_workbook_tabs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map tab names to paths for a workbook exported as a folder of ``<tab>.csv`` files."""
    paths = Folder(spark, folder).find("*.csv")
    return {path.rpartition("/")[2].removesuffix(".csv"): path for path in paths}


def ingest_tracking_export(
    warehouse: Warehouse, export: Mapping[str, str], exported_at: datetime
) -> DataFrame:
    """Load a tracking workbook export and return the landing table's rows.

    ``export`` maps each tab name to its CSV file or folder. Only the yearly tabs are read, and
    years without a tab are skipped.
    """
    spark = warehouse.spark
    tab_observations = {tab: Observation() for tab in TRACKING_TABS if tab in export}
    if not tab_observations:
        raise BadExport(f"none of the tabs {sorted(export)} is a yearly one")

    def read_tab(tab: str) -> DataFrame:
        missing_columns = get_missing_columns(tab)
        column_mapping = {
            header: name
            for header, name in TRACKING_HEADERS.items()
            if name not in missing_columns
        }
        tab_df = _read_sheet(spark, export[tab], column_mapping, tab)
        return tab_df.observe(tab_observations[tab], expr("count(*) AS n"))

    blank_observation = Observation()
    is_blank = ~any_populated(TRACKING_COLUMNS, SHEET_PLACEHOLDERS)
    raw_df = union_all(map_concurrently(spark, read_tab, tab_observations))
    missing_from_all_tabs = [
        name for name in TRACKING_COLUMNS if name not in raw_df.columns
    ]
    raw_df = raw_df.withColumns(
        dict.fromkeys(missing_from_all_tabs, expr("CAST(NULL AS string)"))
    )
    raw_df = raw_df.observe(blank_observation, count_if(is_blank).alias("n"))
    combined_df = keep_as_csv(
        warehouse, LANDED_TRACKING, _clean_export(raw_df, TRACKING_COLUMNS, exported_at)
    )

    expected_count = (
        sum(observation.get["n"] for observation in tab_observations.values())
        - blank_observation.get["n"]
    )
    if (written_count := combined_df.count()) != expected_count:
        raise BadExport(
            f"the tabs hold {expected_count} rows, but {written_count} were combined"
        )

    landing_table = warehouse.open(LANDED_TRACKING)
    landing_table.reload(combined_df)
    return landing_table.read()
