"""Build a single table from the sources, using an isolated warehouse in shared scratch space."""

from collections import Counter
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from labstrata.plans.build import Build
from labstrata.plans.history import LoadHistory
from labstrata.plans.model import Model, resolve_lineage, with_reports
from labstrata.session import make_temp_path
from labstrata.sources.tables import Sources
from labstrata.warehouse import Warehouse


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, make_temp_path(spark, "warehouse"))


@cache
def with_shortcuts(model: Model) -> Model:
    """Return the model with each view in its lineage replaced by its ``shortcut``, if any."""
    model = model.shortcut or model
    inputs = (
        node if isinstance(node, str) else with_shortcuts(node) for node in model.inputs
    )
    return replace(model, inputs=tuple(inputs))


def replay_build(
    spark: SparkSession, source_dir: str, history: LoadHistory, *models: Model
) -> Build:
    """Replay the loads in ``history`` for ``models`` and return the final build.

    Upstream models are computed on the fly unless they have multiple consumers.
    """
    warehouse = create_temp_warehouse(spark)
    sources = Sources(spark, source_dir)
    targets = [with_shortcuts(model) for model in models]
    for load_time, table_names in sorted(history.earlier.items()):
        scheduled = with_reports(
            model for model in targets if model.name in table_names
        )
        Build(warehouse, sources, load_time, replayed=True).run(scheduled)

    ref_counts = Counter(
        node for consumer in resolve_lineage(targets) for node in consumer.upstream
    )
    build = Build(warehouse, sources, history.present)
    build.run(
        [
            *with_reports(targets),
            *(node for node, count in ref_counts.items() if count > 1),
        ]
    )
    return build


def replay(
    spark: SparkSession,
    source_dir: str,
    history: LoadHistory,
    model: Model,
    *extra_models: Model
) -> DataFrame:
    """Replay the loads in ``history`` for ``model`` and return the resulting table.

    ``extra_models`` lists upstream tables to load the same way. This matters most for tables that
    drop late-arriving rows, since their contents depend on earlier loads.
    """
    build = replay_build(spark, source_dir, history, model, *extra_models)
    return build.read(with_shortcuts(model))
