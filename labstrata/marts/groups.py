"""Research group marts: owned libraries, related libraries and FASTQ files."""

import re
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labstrata.marts.files import FASTQ, fastq_files
from labstrata.marts.lims import LIMS, SEQUENCING_KEY, flat_libraries
from labstrata.operators.joins import matching
from labstrata.plans.model import Model, full_refresh
from labstrata.vault.links import project_owner_link

DEFAULT_OWNER = "Velmorix"


def get_owned_libraries(
    lims: DataFrame, project_owners: DataFrame, owner: str
) -> DataFrame:
    """Return the LIMS rows where ``owner`` owns both the library and its project."""
    is_owner = col("owner_id") == owner
    return matching(
        lims.filter(is_owner),
        project_owners.filter(is_owner),
        ["project_id"],
        unique=True,
    )


def get_related_libraries(
    lims: DataFrame, project_owners: DataFrame, owner: str
) -> DataFrame:
    """Return all rows for libraries that ``owner`` owns on any run or whose project ID names it."""
    name_matches = lims.filter(lims.project_id.rlike(f"(?iu){re.escape(owner)}"))
    related = get_owned_libraries(lims, project_owners, owner).unionByName(name_matches)
    return matching(lims, related.filter("library_id IS NOT NULL"), ["library_id"])


def get_library_files(libraries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that match ``libraries`` on library ID and sequencing run ID."""
    return matching(
        files, libraries.dropna(subset=SEQUENCING_KEY), SEQUENCING_KEY, unique=True
    )


class GroupMarts(NamedTuple):
    """The three marts of one research group."""

    libraries: Model
    related: Model
    fastq: Model


def define_group_marts(owner: str, name: str) -> GroupMarts:
    """Declare ``mart_<name>_lims``, ``mart_<name>_related_lims`` and ``mart_<name>_fastq``."""
    ownership_inputs = [flat_libraries, project_owner_link]

    @full_refresh(replace(LIMS, name=f"mart_{name}_lims"), ownership_inputs)
    def libraries(lims: DataFrame, project_owners: DataFrame) -> DataFrame:
        """Return the sequenced libraries that a research group owns within its own projects."""
        return get_owned_libraries(lims, project_owners, owner)

    @full_refresh(replace(LIMS, name=f"mart_{name}_related_lims"), ownership_inputs)
    def related(lims: DataFrame, project_owners: DataFrame) -> DataFrame:
        """Return all runs of libraries owned by a research group or in a project named after it."""
        return get_related_libraries(lims, project_owners, owner)

    @full_refresh(replace(FASTQ, name=f"mart_{name}_fastq"), [libraries, fastq_files])
    def fastq(owned_libraries: DataFrame, files: DataFrame) -> DataFrame:
        """Return the live FASTQ files for a research group's own libraries and runs."""
        return get_library_files(owned_libraries, files)

    return GroupMarts(libraries, related, fastq)


DEFAULT_GROUP = define_group_marts(DEFAULT_OWNER, "group")
