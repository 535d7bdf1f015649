"""Historical loads that a new warehouse replays to reproduce the lab's warehouse history."""

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple


class LoadHistory(NamedTuple):
    """Past load timestamps mapped to the table names loaded, plus the current load timestamp."""

    earlier: Mapping[datetime, Collection[str]]
    present: datetime


# Snapshots of the metadata service were taken every quarter.
QUARTERLY_TABLES = frozenset({"sat_library_service"})

# Tables first loaded in October 2025. The remaining tables start with the current load.
HALF_YEARLY_TABLES = frozenset("""
    stage_lims_rows stage_tracking_changes stage_usage_rows
    hub_lab_entities hub_library hub_object hub_sequencing_run hub_workflow_run
    link_library_sequencing_run link_library_workflow_run
    sat_library_daily sat_library_run_association sat_library_run_daily sat_library_tracking
    sat_object_history sat_object_tombstones sat_object_versions sat_portal_workflow
    sat_run_comments sat_sample_sheets sat_sequencing_run_detail workflow_cost_entries
    """.split())

RECORDED_HISTORY = LoadHistory(
    earlier={
        datetime(2025, 7, 2): QUARTERLY_TABLES,
        datetime(2025, 10, 2): QUARTERLY_TABLES | HALF_YEARLY_TABLES,
        datetime(2026, 1, 2): QUARTERLY_TABLES,
    },
    present=datetime(2026, 4, 2),
)
