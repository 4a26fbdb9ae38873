"""Orchestrate stages by their table dependencies, with support for full, single-stage and resumed runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from reelkit.session import concurrent_actions
from reelkit.sources import filesystem
from reelkit.sources.inputs import Inputs
from reelkit.sources.scratch import scratch_scope
from reelkit.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job and the tables it overwrites and reads."""

    name: str
    job: Callable[[Inputs, Warehouse], object]
    writes: Sequence[Table]
    reads: Sequence[Table] = ()

    def run(self, inputs: Inputs, warehouse: Warehouse) -> None:
        """Run only this stage, using the latest stored outputs of its upstream stages."""
        log.info("Running %s", self.name)
        with scratch_scope(warehouse.spark):
            self.job(inputs, warehouse)


@dataclass(frozen=True)
class Flow:
    """A sequence of stages in topological order of their table dependencies."""

    name: str
    stages: Sequence[Stage]

    def stage(self, name: str) -> Stage:
        """Return the stage with the given name."""
        for stage in self.stages:
            if stage.name == name:
                return stage
        raise ValueError(
            f"No stage {name!r}; the {self.name} flow has {[stage.name for stage in self.stages]}"
        )

    def leading_to(self, *tables: Table) -> Flow:
        """Return a flow with only the stages required to build the given tables."""
        required_tables, stages = set(tables), []
        for stage in reversed(self.stages):
            if required_tables.intersection(stage.writes):
                required_tables.update(stage.reads)
                stages.insert(0, stage)
        return Flow(self.name, stages)

    def run(
        self, inputs: Inputs, warehouse: Warehouse, resume: bool = False
    ) -> list[str]:
        """Run each stage as soon as its input tables are ready, and return the names of the stages that ran.

        With ``resume``, a stage is skipped if all its outputs were committed during the interrupted run and
        are no older than its inputs. A partially written table has no commit, so its stage is rerun.
        """
        spark = warehouse.spark
        marker_path = f"{warehouse.root}/_started/{self.name}"
        resume = resume and filesystem.exists(spark, marker_path)
        if not resume:
            filesystem.touch(spark, marker_path)
        (started_at,) = filesystem.modification_times(spark, marker_path).values()

        def run_if_needed(stage: Stage, dependencies: list[Future]) -> bool:
            for dependency in dependencies:
                dependency.result()
            should_run = not (resume and _is_finished(stage, warehouse, started_at))
            if should_run:
                stage.run(inputs, warehouse)
            return should_run

        stage_futures: list[tuple[Stage, Future[bool]]] = []
        with concurrent_actions(spark, len(self.stages)) as submit:
            for stage in self.stages:
                dependencies = [
                    future
                    for upstream, future in stage_futures
                    if set(upstream.writes).intersection(stage.reads)
                ]
                stage_futures.append(
                    (stage, submit(partial(run_if_needed, stage, dependencies)))
                )
        return [stage.name for stage, future in stage_futures if future.result()]


def _is_finished(stage: Stage, warehouse: Warehouse, started_at: int) -> bool:
    commit_times = [warehouse.finished_at(table) for table in stage.writes]
    return None not in commit_times and min(commit_times) >= max(
        [started_at, *map(warehouse.finished_at, stage.reads)]
    )
