"""Run pipeline stages in order, with retries and a journal for resuming interrupted runs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Lock

from vigia.session import run_concurrently
from vigia.sources.files import Folder
from vigia.sources.store import Store
from vigia.warehouse.quality import QualityError

log = logging.getLogger(__name__)

# A stage overwrites its tables in the given store and returns their row counts.
Stage = Callable[[Store], dict[str, int]]


def run_stages(
    store: Store,
    run_name: str,
    source_path: str,
    steps: Sequence[Mapping[str, Stage]],
    retries: int = 0,
) -> dict[str, dict]:
    """Run all stages on the input at ``source_path`` and return their row counts.

    Steps run sequentially, and the stages within a step run concurrently. The first stage to exhaust its
    retries fails the run. A previous run is resumed only if it is incomplete and neither its input nor any
    table it wrote has changed.
    """
    journal_name = f"diario/{run_name}"
    fingerprint = Folder(store.spark, source_path).fingerprint()
    last_run = store.notes(journal_name)
    versions_match = all(
        store.version(name) == version
        for name, version in last_run.get("versions", {}).items()
    )
    is_incomplete = any(
        name not in last_run.get("finished", {}) for step in steps for name in step
    )
    can_resume = (
        last_run.get("delivery") == fingerprint and is_incomplete and versions_match
    )
    finished, versions = (
        (last_run["finished"], last_run["versions"]) if can_resume else ({}, {})
    )
    journal_lock = Lock()

    def run_stage(name: str, stage: Stage) -> None:
        stage_store = Store(store.spark, store.root)
        counts = _run_with_retries(name, partial(stage, stage_store), retries)
        log.info("Stage %s finished: %s", name, counts)
        with journal_lock:
            finished[name] = counts
            versions.update(stage_store.written)
            store.save_notes(
                journal_name, delivery=fingerprint, finished=finished, versions=versions
            )

    for step in steps:
        pending = [
            partial(run_stage, name, stage)
            for name, stage in step.items()
            if name not in finished
        ]
        run_concurrently(store.spark, pending)
    return finished


def _run_with_retries(
    name: str, stage: Callable[[], dict[str, int]], retries: int
) -> dict[str, int]:
    for _ in range(retries):
        try:
            return stage()
        except QualityError:
            # Not retryable: the same stored rows would fail the same quality checks.
            raise
        except Exception:
            log.warning("Stage %s failed and is tried again", name, exc_info=True)
    return stage()
