"""Pipeline orchestration: run Bronze, Silver and Gold in order, each reading the previous layer's stored output."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame

from tallyhouse.plans import bronze, gold, silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import DATASETS, VOTES
from tallyhouse.sources.deliveries import Load
from tallyhouse.sources.text_votes import load_text_votes
from tallyhouse.storage.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Callback invoked before each step with the step name (e.g. "silver.votes"). Returns True to stop the run.
StopCheck = Callable[[str], bool]


class RunStopped(Exception):
    """Raised when a stop is requested. No table is left partially written; resume with ``run_pending_loads``."""


def _never_stop(step: str) -> bool:
    return False


def _begin_step(step: str, should_stop: StopCheck) -> None:
    if should_stop(step):
        raise RunStopped(f"stopped before {step}")
    log.info("starting %s", step)


def run_bronze(lake: Lakehouse, load: Load, scope: Scope = DEFAULT_SCOPE) -> None:
    """Overwrite the Bronze year partitions of posts and votes with those in ``load``."""
    jobs = [
        partial(
            bronze.ingest, lake, dataset, load.rows[dataset.name], scope.source_years
        )
        for dataset in DATASETS
    ]
    run_concurrently(lake.spark, jobs)


def read_bronze_load(
    lake: Lakehouse, scope: Scope = DEFAULT_SCOPE, load_no: int | None = None
) -> Load:
    """Read Bronze as a ``Load``. Raises ``FileNotFoundError`` if either posts or votes have no files."""
    return Load(
        load_no,
        {
            dataset.name: bronze.read(lake, dataset, scope.source_years)
            for dataset in DATASETS
        },
    )


def run_silver(
    lake: Lakehouse,
    scope: Scope = DEFAULT_SCOPE,
    load_no: int | None = None,
    run_time: datetime | None = None,
    should_stop: StopCheck = _never_stop,
) -> None:
    """Merge Bronze into both Silver tables. If posts or votes have no files, neither table is written.

    The merges run concurrently. ``should_stop`` is checked for each merge up front, to avoid computing a cancelled
    one, and again before its commit is published.
    """
    _begin_step("silver", should_stop)
    cleaned_dfs = silver.clean_load(
        read_bronze_load(lake, scope, load_no), scope, run_time
    ).rows
    to_merge = {
        name: cleaned_dfs[name]
        for name in takewhile(
            lambda name: not should_stop(f"silver.{name}"), cleaned_dfs
        )
    }
    pending_commits = silver.stage_merges(lake, Load(load_no, to_merge))
    for name in cleaned_dfs:
        if name not in pending_commits:
            raise RunStopped(f"stopped before silver.{name}")
        _begin_step(f"silver.{name}", should_stop)
        pending_commits[name].publish()


def run_text_votes(
    lake: Lakehouse, text_votes: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Parse a text-format vote delivery, store it alongside the other Bronze datasets, and merge it into Silver."""
    typed_df = load_text_votes(lake, text_votes).select(VOTES.schema.names)
    silver.merge_load(lake, Load(None, {VOTES.name: typed_df}), scope)


def run_load(
    lake: Lakehouse,
    load: Load,
    scope: Scope = DEFAULT_SCOPE,
    should_stop: StopCheck = _never_stop,
) -> None:
    """Run one load through all three layers. Each layer is retried once; a second failure aborts the run."""
    run_time = datetime.now(timezone.utc)
    lake.prepare()
    _begin_step("bronze", should_stop)
    _with_one_retry("bronze", lambda: run_bronze(lake, load, scope))
    _with_one_retry(
        "silver", lambda: run_silver(lake, scope, load.number, run_time, should_stop)
    )
    _begin_step("gold", should_stop)
    _with_one_retry("gold", lambda: gold.refresh(lake, scope, load.number, run_time))


def run_pending_loads(
    lake: Lakehouse,
    loads: Iterable[Load],
    scope: Scope = DEFAULT_SCOPE,
    should_stop: StopCheck = _never_stop,
) -> None:
    """Run the ``loads`` not yet committed to Gold. Also used to resume a stopped or failed run."""
    for load in loads:
        is_processed = (
            lake.vote_stats.exists()
            if load.number is None
            else lake.vote_stats.has_load(load.number)
        )
        if not is_processed:
            run_load(lake, load, scope, should_stop)


def rebuild(lake: Lakehouse, load: Load, scope: Scope) -> None:
    """Fully refresh Silver and Gold from ``load`` alone under ``scope``, e.g. to widen the month filter."""
    run_time = datetime.now(timezone.utc)
    cleaned_dfs = silver.clean_load(load, scope, run_time).rows
    jobs = [
        partial(lake.silver_table(name).draft_replacement, df, load.number)
        for name, df in cleaned_dfs.items()
    ]
    for pending_commit in run_concurrently(lake.spark, jobs):
        pending_commit.publish()
    lake.vote_stats.replace(
        gold.with_lineage(gold.build_vote_stats(lake, scope), load.number, run_time),
        load.number,
    )


def _with_one_retry(layer: str, job: Callable[[], object]) -> None:
    try:
        job()
    except RunStopped:
        raise
    except Exception:
        log.warning("%s failed and is tried once more", layer, exc_info=True)
        job()
