"""Fault-injection and redelivery scenarios that reconcile the counter's output against ground truth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.strict_json import starts_with_bracket
from minutebook.functions.times import format_iso_timestamp
from minutebook.functions.wire import serialize_event
from minutebook.operators import dashboard, producers, reconcile
from minutebook.operators.dedupe import CONTENT_FIELDS, deduplicate_events
from minutebook.operators.ingest import validate_requests
from minutebook.operators.ordered import (
    assign_range_blocks,
    running_row_count,
    with_running_aggregates,
)
from minutebook.operators.rollups import fold
from minutebook.session import (
    SHUFFLE_CLEANUP_SETTING,
    run_concurrently,
    materialize,
    new_scratch_dir,
    scratch_tables,
    temporary_defaults,
)
from minutebook.sources.dataset import Commit
from minutebook.sources.event_log import IntakeLog
from minutebook.sources.feeds import MIN_REPLAY_BATCHES, replay
from minutebook.sources.store import Store, rollup_rows
from minutebook.streaming.counter import LogCounter, HandlerWrapper
from minutebook.streaming.runner import BatchHandler
from minutebook.streaming.service import (
    EVENTS_PER_BATCH,
    MAX_EVENTS_PER_SEGMENT,
    count_intake,
)

# Scenarios run concurrently only while their combined ground-truth event count is within this limit.
MAX_EVENTS_SIDE_BY_SIDE = 1_000_000
# A scenario stores each event several times: in its log, claims, claim index and shuffle files.
SCENARIO_DEFAULTS = {
    SHUFFLE_CLEANUP_SETTING: "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


class InjectedFault(RuntimeError):
    """An error raised deliberately for fault injection."""


class FlakyHandler:
    """A batch handler that fails on every `nth` attempt, either before or after the wrapped handler writes."""

    def __init__(self, handler: BatchHandler, after_write: bool, nth: int = 3):
        self.handler = handler
        self.after_write = after_write
        self.nth = nth
        self.attempts = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.attempts += 1
        should_fail = self.attempts % self.nth == 0
        if self.after_write or not should_fail:
            self.handler(batch, batch_id)
        if should_fail:
            raise InjectedFault(
                f"attempt {self.attempts}, at batch {batch_id}, fails on purpose"
            )


class UnavailableStore(Store):
    """Simulate an outage of an existing store by failing the next `failures` attempts to begin a commit."""

    def __init__(
        self,
        store: Store,
        failures: int,
        on_failure: Callable[[], object] = lambda: None,
    ):
        super().__init__(store.spark, store.root.path)
        self.failures = failures
        self.on_failure = on_failure

    def begin(self, scope: str | None = None) -> Commit:
        if self.failures:
            self.failures -= 1
            self.on_failure()
            raise InjectedFault(f"{self.root.path} is down on purpose")
        return super().begin(scope)


def once(events: DataFrame) -> DataFrame:
    """Return each event once, with `copy` set to 0."""
    return events.withColumn("copy", F.lit(0))


def twice(events: DataFrame) -> DataFrame:
    """Return each event twice, with `copy` set to 0 and 1."""
    return events.withColumn("copy", F.explode(F.lit([0, 1])))


def twice_and_every_tenth(events: DataFrame) -> DataFrame:
    """Return each event twice, plus a third copy of every tenth event in `seq` order, starting with the first."""
    numbered = with_running_aggregates(
        events,
        [],
        ["seq"],
        assign_range_blocks(events, ["seq"]),
        place=running_row_count(),
    )
    last_copy = F.when(F.col("place") % 10 == 1, 2).otherwise(1)
    return numbered.withColumn("copy", F.explode(F.sequence(F.lit(0), last_copy))).drop(
        "place"
    )


@dataclass(frozen=True)
class Scenario:
    """Configuration for event duplication (`copies`), publish `order` and the `fault` injected into the counter."""

    name: str
    copies: Callable[[DataFrame], DataFrame] = once
    order: Sequence[str] = ("copy", "seq")
    fault: HandlerWrapper | None = None
    batches: int = MIN_REPLAY_BATCHES


# Six batches trigger two faults, with a new batch following each recovery.
SCENARIOS = (
    Scenario("clean"),
    Scenario("redelivered", twice_and_every_tenth),
    Scenario("duplicates-within-batch", twice, order=("seq", "copy")),
    Scenario(
        "fail-before-commit", fault=partial(FlakyHandler, after_write=False), batches=6
    ),
    Scenario(
        "fail-after-commit", fault=partial(FlakyHandler, after_write=True), batches=6
    ),
)


def run_scenarios(
    deliveries: DataFrame,
    path: str | None = None,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Run each scenario to completion with its own JSON log, read offset and store, returning one row per scenario.

    These are retained under `path` if given. Otherwise they are scratch data, freed once the scenario is evaluated.
    """
    spark, results = deliveries.sparkSession, []

    def evaluate_scenario(scenario: Scenario, truth: DataFrame) -> DataFrame:
        with scratch_tables(spark) as retain_result:
            scenario_dir = (
                f"{path}/{scenario.name}"
                if path
                else new_scratch_dir(spark, "scenario")
            )
            return retain_result(_run_scenario(scenario, truth, scenario_dir))

    with temporary_defaults(spark, SCENARIO_DEFAULTS), scratch_tables(spark) as retain:
        truth = materialize(deduplicate_events(deliveries, "seq", *CONTENT_FIELDS))
        runs = [partial(evaluate_scenario, scenario, truth) for scenario in scenarios]
        max_concurrency = max(MAX_EVENTS_SIDE_BY_SIDE // max(truth.count(), 1), 1)
        for start in range(0, len(runs), max_concurrency):
            results += run_concurrently(spark, *runs[start : start + max_concurrency])
        return retain(reduce(DataFrame.unionByName, results).coalesce(1))


def check_ingest_load(requests: DataFrame, path: str) -> DataFrame:
    """Report ingest load metrics per request shape, and whether each shape's own store has the expected event count."""
    spark = requests.sparkSession

    def count_events_for_shape(shape: str, bracket: str) -> DataFrame:
        log = IntakeLog(spark, f"{path}/{shape}/log", MAX_EVENTS_PER_SEGMENT)
        store = Store(spark, f"{path}/{shape}/store")
        log.ingest(requests.filter(starts_with_bracket(F.col("body"), bracket)))
        count_intake(log, store, EVENTS_PER_BATCH)
        return dashboard.totals(store.rollups()).select(
            F.lit(shape).alias("shape"), F.col("events").alias("counted")
        )

    load_metrics, single_counts, batch_counts = run_concurrently(
        spark,
        partial(producers.load_by_shape, validate_requests(requests)),
        partial(count_events_for_shape, "single", "{"),
        partial(count_events_for_shape, "batch", "["),
    )
    report = load_metrics.join(
        single_counts.unionByName(batch_counts), "shape", "left"
    ).fillna({"counted": 0})
    return report.withColumn("is_exact", F.col("counted") == F.col("expected"))


def _run_scenario(scenario: Scenario, truth: DataFrame, path: str) -> DataFrame:
    spark = truth.sparkSession
    messages = scenario.copies(truth).select(
        *scenario.order,
        serialize_event(format_iso_timestamp("occurred_at")).alias("payload"),
    )
    log = replay(messages, scenario.order, f"{path}/log", scenario.batches)
    store = Store(spark, f"{path}/store")
    counter = LogCounter(store, dict(messages.drop("payload").dtypes))
    fault_count = counter.run(log.stream(spark), "log", wrap=scenario.fault)
    reconciliation = reconcile.verdict(
        reconcile.compare(fold(truth), rollup_rows(store.latest()))
    )
    return reconciliation.select(
        F.lit(scenario.name).alias("scenario"),
        log.read(spark).agg(F.count("*")).scalar().alias("published"),
        *reconciliation.drop("passed").columns,
        F.lit(fault_count).cast("long").alias("faults_injected"),
        "passed",
    )
