"""Load tables in dependency order with a shared load timestamp."""

import hashlib
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from datetime import datetime
from functools import cache, partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from labstrata.plans.load import LABEL_FORMAT, Load
from labstrata.plans.model import REPLACE, Model, resolve_lineage
from labstrata.session import CONCURRENT_JOBS, inherit_job_group
from labstrata.sources.schemas import SOURCES
from labstrata.sources.tables import Sources
from labstrata.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


class BuildFailed(RuntimeError):
    """Raised when one or more tables fail to load. Their downstream tables are skipped."""

    def __init__(self, errors: Mapping[str, BaseException], skipped: Sequence[str]):
        causes = "".join(f"\n  {name}: {error}" for name, error in errors.items())
        super().__init__(
            f"failed: {sorted(errors)}; skipped: {sorted(skipped)}{causes}"
        )
        self.errors, self.skipped = errors, skipped


class Build:
    """Loads and reads models at a single load timestamp.

    Tables already loaded at or after this timestamp are skipped, so an interrupted build can
    safely be rerun.

    Args:
        replayed: read the sources as of ``time`` instead of their current state.
        audited: validate that each source has its declared columns, and check each vault table's
            key before its load is committed.
        skip_unchanged: skip tables whose inputs have not changed since their last load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        time: datetime,
        replayed: bool = False,
        audited: bool = False,
        skip_unchanged: bool = False,
    ):
        self.warehouse = warehouse
        self.sources = sources
        self.time = time
        self._replayed, self._audited = replayed, audited
        # Replays use point-in-time reads, so unchanged files can yield different rows on each load.
        self._skip_unchanged = skip_unchanged and not replayed
        self._source_version = cache(
            lambda name: sources.has(name) and sources.version(name)
        )
        self._known: dict[tuple, DataFrame | None] = {}

    def read(
        self, node: Model | str, after_label: str | None = None
    ) -> DataFrame | None:
        """Read a source table or model, computing the model on the fly if it is not stored.

        With ``after_label``, stored tables and their views return only rows written by later loads.
        """
        if isinstance(node, str):
            after_label = None
        if (node, after_label) not in self._known:
            df = (
                self._source(node)
                if isinstance(node, str)
                else self._model(node, after_label)
            )
            self._known[node, after_label] = df
        return self._known[node, after_label]

    def run(self, models: Iterable[Model], refresh: Collection[Model] = ()) -> None:
        """Load all non-view models, running independent loads concurrently.

        Models in ``refresh`` get a full refresh, ignoring previously loaded data.
        """
        pending = {model: model in refresh for model in models if model.write}
        sorter = TopologicalSorter(
            {
                model: [m for m in resolve_lineage(model.upstream) if m in pending]
                for model in pending
            }
        )
        sorter.prepare()
        self._known.clear()
        self._source_version.cache_clear()
        running: dict[Future, Model] = {}
        errors: dict[str, BaseException] = {}
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            while (ready := sorter.get_ready()) or running:
                for model in ready:
                    load_fn = inherit_job_group(self.warehouse.spark, self._load)
                    running[pool.submit(load_fn, model, pending.pop(model))] = model
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    model = running.pop(future)
                    if error := future.exception():
                        errors[model.name] = error
                    else:
                        sorter.done(model)
        if errors:
            cause = next(iter(errors.values()))
            raise BuildFailed(errors, [model.name for model in pending]) from cause

    def _source(self, name: str) -> DataFrame | None:
        if SOURCES[name].optional and not self.sources.has(name):
            return None
        if self._audited:
            self.sources.require_columns(name)
        return self.sources.read(name, self.time if self._replayed else None)

    def _model(self, model: Model, after_label: str | None) -> DataFrame:
        table = self.warehouse.open(model.table)
        if table.exists:
            return table.written_after(after_label) if after_label else table.read()
        inputs = (
            self.read(node, None if model.write else after_label)
            for node in model.inputs
        )
        return model.rows(Load(self.time, self._replayed), *inputs)

    def _version(self, node: Model | str) -> str:
        if isinstance(node, str):
            return self._source_version(node)
        return self.warehouse.open(node.table).summary.version or self._inputs_digest(
            node
        )

    def _inputs_digest(self, model: Model) -> str:
        """Hash the model's table definition and input versions for change detection."""
        versions = [model.table.to_json(), *map(self._version, model.inputs)]
        return hashlib.sha256(repr(versions).encode()).hexdigest()

    def _load(self, model: Model, full_refresh: bool) -> None:
        check_key = self._audited and model.table.layer is Layer.VAULT
        digest = self._inputs_digest(model) if self._skip_unchanged else ""
        target = self.warehouse.open(model.table, check_key, digest)
        label = self.time.strftime(LABEL_FORMAT)
        load = Load(self.time, self._replayed)
        write = model.write
        read = self.read
        if full_refresh:
            write = REPLACE
        elif target.exists:
            if target.last_label >= label or (
                digest and digest == target.summary.inputs
            ):
                log.info("%s is up to date", model.name)
                return
            read_incremental = partial(self.read, after_label=target.last_label)
            load = Load(self.time, self._replayed, target, read_incremental)
            read = read_incremental if model.news_only else read
        write(target, model.rows(load, *map(read, model.inputs)), label)
        log.info("%s loaded as of %s", model.name, self.time)
