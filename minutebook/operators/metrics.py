"""Service counters and histograms, derived from stored records so that they stay accurate across restarts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import aggregate_rows, sum_or_zero
from minutebook.operators import ingest
from minutebook.operators.batches import summarize_batch_writes, has_failed
from minutebook.operators.skew import salted_join

METRIC_PREFIX = "minutebook_"

# Bucket upper bounds of the duration histograms in seconds, formatted as their `le` labels.
INGEST_BOUNDS = (
    "0.0005",
    "0.001",
    "0.0025",
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "1",
    "+Inf",
)
BATCH_APPLY_BOUNDS = (
    "0.001",
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "1",
    "2.5",
    "+Inf",
)
BOUNDS = {"ingest": INGEST_BOUNDS, "batch_apply": BATCH_APPLY_BOUNDS}


def format_prometheus_text(
    metric_values: Mapping[str, int], durations: Mapping[str, int]
) -> str:
    """Format a running service's metrics as Prometheus text. `durations` holds summed `duration_counters`."""
    lines = []
    for metric, value in metric_values.items():
        name = _sample_name(metric)
        lines += [
            f"# TYPE {name} {'counter' if name.endswith('_total') else 'gauge'}",
            f"{name} {value}",
        ]
    for metric, bounds in BOUNDS.items():
        name = f"{METRIC_PREFIX}{metric}_duration_seconds"
        lines.append(f"# TYPE {name} histogram")
        lines += [
            f'{name}_bucket{{le="{bound}"}} {durations.get(metric + bound, 0)}'
            for bound in bounds
        ]
        lines.append(f"{name}_sum {durations.get(metric + '_us', 0) / 1e6:.6f}")
        lines.append(f"{name}_count {durations.get(metric + bounds[-1], 0)}")
    return "\n".join(lines) + "\n"


def parse_prometheus_text(lines: DataFrame) -> DataFrame:
    """Parse `format_prometheus_text` lines (`value`) into one row of counters, lag and cumulative `batch_durations`."""

    def extract_sample(name: str) -> Column:
        return F.max(
            F.when(
                F.col("value").startswith(f"{name} "),
                F.substring_index("value", " ", -1).cast("long"),
            )
        )

    scalar_metrics = (
        "events_ingested",
        "events_processed",
        "events_duplicate",
        "consumer_lag",
        "batch_failures",
    )
    buckets = (
        f'{METRIC_PREFIX}batch_apply_duration_seconds_bucket{{le="{bound}"}}'
        for bound in BATCH_APPLY_BOUNDS
    )
    histogram = F.array(*map(extract_sample, buckets)).alias("batch_durations")
    return lines.agg(
        *(
            extract_sample(_sample_name(metric)).alias(metric)
            for metric in scalar_metrics
        ),
        histogram,
    )


def duration_counters(metric: str, seconds: float) -> dict[str, int]:
    """Return the histogram counter increments for one observed duration."""
    bucket_increments = {
        metric + bound: 1 for bound in BOUNDS[metric] if seconds <= float(bound)
    }
    return bucket_increments | {metric + "_us": round(seconds * 1e6)}


def build_cumulative_histogram(
    timings: DataFrame, metric: str, bounds: Sequence[str]
) -> DataFrame:
    """Return one row per bound with the count of `duration_s` values at or below it, using a single aggregation."""
    bucket_rows = (
        {
            "metric": metric,
            "le": bound,
            "cumulative_count": F.count_if(F.col("duration_s") <= float(bound)),
            "observations": F.count("duration_s"),
            "sum_s": sum_or_zero("duration_s"),
        }
        for bound in bounds
    )
    return aggregate_rows(timings, bucket_rows)


def duration_histograms(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build the request and batch duration histograms, including rejected requests and failed attempts."""
    return build_cumulative_histogram(requests, "ingest", INGEST_BOUNDS).unionByName(
        build_cumulative_histogram(attempts, "batch_apply", BATCH_APPLY_BOUNDS)
    )


def counters(
    requests: DataFrame, deliveries: DataFrame, attempts: DataFrame, lag: Column
) -> DataFrame:
    """Return one row per counter and one for the lag gauge. A batch's deliveries count once per write."""
    processed_counts = salted_join(
        deliveries, summarize_batch_writes(attempts), ["batch_id"], ["seq"]
    ).agg(
        F.count_distinct("event_id").alias("ids"), sum_or_zero("writes").alias("rows")
    )
    metric_exprs = {
        "events_ingested": ingest.validate_requests(requests)
        .agg(sum_or_zero(ingest.accepted_count()))
        .scalar(),
        "events_processed": F.col("ids"),
        "events_duplicate": F.col("rows") - F.col("ids"),
        "batch_failures": attempts.agg(F.count_if(has_failed())).scalar(),
        "consumer_lag": lag,
    }
    return processed_counts.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "metric", "amount"
    )


def build_exposition(metric_values: DataFrame, histograms: DataFrame) -> DataFrame:
    """Format `counters` and `duration_histograms` as Prometheus text, with one `text` row per metric `family`."""
    is_gauge = F.col("metric") == "consumer_lag"
    name = F.concat(
        F.lit(METRIC_PREFIX), "metric", F.when(is_gauge, "").otherwise("_total")
    )
    metric_type = F.when(is_gauge, "gauge").otherwise("counter")
    scalar_families = metric_values.select(
        name,
        F.format_string("# TYPE %1$s %2$s\n%1$s %3$d", name, metric_type, "amount"),
    )

    name = F.concat(F.lit(METRIC_PREFIX), "metric", F.lit("_duration_seconds"))
    line = F.format_string(
        '%s_bucket{le="%s"} %d', "family", "le", "cumulative_count"
    ).alias("line")
    lines = F.array_join(
        F.sort_array(F.collect_list(F.struct(F.col("le").cast("double"), line)))[
            "line"
        ],
        "\n",
    )
    template = "# TYPE %1$s histogram\n%2$s\n%1$s_sum %3$.6f\n%1$s_count %4$d"
    histogram_families = (
        histograms.withColumn("family", name)
        .groupBy("family")
        .agg(
            F.format_string(
                template, "family", lines, F.max("sum_s"), F.max("observations")
            )
        )
    )
    return scalar_families.union(histogram_families).toDF("family", "text")


def _sample_name(metric: str) -> str:
    return METRIC_PREFIX + (metric if metric == "consumer_lag" else f"{metric}_total")
