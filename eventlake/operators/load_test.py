"""Load-test report: throughput, exact and approximate latency percentiles, health, verdicts.

``load_samples`` holds one row per send or receipt; exact repeated rows are
counted once. ``load_runs`` holds one row per run, so it is joined with a
broadcast.

Exact percentiles use the exclusive method (Python's ``statistics.quantiles``
default). For cut ``i`` of ``q`` over sorted ``x[1..n]``: ``m = i(n+1)``,
``j = min(max(floor(m/q), 1), n-1)``, ``d = m - jq`` and the value is
``(x[j](q-d) + x[j+1]d)/q``. So ``10, 20, 30, 40, 50`` gives P95 = 57. Only
``x[j]`` and ``x[j+1]`` are needed. Equal values are counted first, so ties cost
one row, and the counts are summed up within blocks of neighbouring values and
then over the blocks, so no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cuts (i of q) for the reported percentiles.
CUTS = [(1, 2, "p50"), (19, 20, "p95"), (99, 100, "p99")]
ACCURACY = 10_000
# Latencies are ranked in blocks of 1/16 ms.
BLOCKS_PER_UNIT = 16
ROLES = ["producer", "consumer"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.distinct()


def successful_latencies(samples: DataFrame) -> DataFrame:
    return distinct_samples(samples).filter(F.col("ok") & F.col("latency_ms").isNotNull())


def run_role_grid(runs: DataFrame) -> DataFrame:
    """Every run with both roles."""
    return runs.select("run_id", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role"))


def exact_percentiles(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, samples, p50, p95, p99`` by the exclusive method, per group present."""
    counts = values.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("equal"))
    counts = counts.withColumn("block", F.floor(F.col("v") * BLOCKS_PER_UNIT))
    group = Window.partitionBy(*keys)
    before = group.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*keys, "block").agg(F.sum("equal").alias("size")).select(
        *keys, "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), F.sum("size").over(group).alias("n")
    )
    upto = Window.partitionBy(*keys, "block").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("equal").over(upto)).join(blocks, [*keys, "block"])
    ranked = ranked.withColumn("last", F.col("start") + F.col("upto"))

    def place(i: int, q: int) -> Column:
        return F.greatest(F.least(F.floor(i * (F.col("n") + 1) / q), F.col("n") - 1), F.lit(1))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("last") - F.col("equal") < rank) & (rank <= F.col("last")), F.col("v")))

    found = ranked.groupBy(*keys, "n").agg(
        *[at(place(i, q) + k).alias(f"{name}_{k}") for i, q, name in CUTS for k in (0, 1)]
    )

    def between(i: int, q: int, name: str) -> Column:
        d = i * (F.col("n") + 1) - place(i, q) * q
        mixed = (F.col(f"{name}_0") * (q - d) + F.col(f"{name}_1") * d) / q
        return F.when(F.col("n") == 1, F.col(f"{name}_0")).otherwise(mixed).alias(name)

    return found.select(*keys, F.col("n").alias("samples"), *[between(*cut) for cut in CUTS])


def latency_percentiles(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Exact P50, P95, P99 per run and role; a role with no successful samples gets zeros."""
    exact = exact_percentiles(successful_latencies(samples), ["run_id", "role"], "latency_ms")
    return run_role_grid(runs).join(exact, ["run_id", "role"], "left").select(
        "run_id",
        "role",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        *[F.coalesce(F.col(name), F.lit(0.0)).alias(name) for _, _, name in CUTS],
    )


def approx_latency_percentiles(samples: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """P50, P95, P99 per run and role from a GK sketch: rank error at most n/accuracy.

    One map-side-combinable aggregation; each group keeps a sketch of bounded
    size however many samples it has.
    """
    pct = F.percentile_approx(F.col("latency_ms"), [i / q for i, q, _ in CUTS], accuracy)
    return (
        successful_latencies(samples)
        .groupBy("run_id", "role")
        .agg(F.count(F.lit(1)).alias("samples"), pct.alias("p"))
        .select("run_id", "role", "samples", *[F.col("p")[k].alias(name) for k, (_, _, name) in enumerate(CUTS)])
    )


def latency_histogram(samples: DataFrame) -> DataFrame:
    """Successful samples per run, role and power-of-two millisecond bucket (0 for under 1 ms)."""
    lat = F.col("latency_ms")
    k = F.floor(F.log2(lat))
    # log2 in floating point can land a hair off an exact power of two; step back into range.
    k = F.when(F.pow(F.lit(2.0), k + 1) <= lat, k + 1).when(F.pow(F.lit(2.0), k) > lat, k - 1).otherwise(k)
    bucket = F.when(lat < 0, F.lit(None)).when(lat < 1, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), k))
    return (
        successful_latencies(samples)
        .groupBy("run_id", "role", bucket.cast("double").alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def worker_throughput(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Successes, errors and events per second per (run, role, worker) and per (run, role)."""
    rows = distinct_samples(samples)
    counts = rows.groupingSets(
        [["run_id", "role", "worker_id"], ["run_id", "role"]], "run_id", "role", "worker_id"
    ).agg(F.count_if(F.col("ok")).alias("successes"), F.count_if(~F.col("ok")).alias("errors"))
    return counts.join(F.broadcast(runs.select("run_id", "duration_s")), "run_id").select(
        "run_id",
        "role",
        "worker_id",
        "successes",
        "errors",
        (F.col("successes") / F.col("duration_s")).alias("events_per_second"),
    )


def _run_counts(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: sent, errors, received, consumed (received without an error), success_rate and data_loss."""
    producer, ok = F.col("role") == "producer", F.col("ok")
    counts = distinct_samples(samples).groupBy("run_id").agg(
        F.count_if(producer & ok).alias("sent"),
        F.count_if(producer & ~ok).alias("errors"),
        F.count_if(F.col("role") == "consumer").alias("received"),
        F.count_if((F.col("role") == "consumer") & ok).alias("consumed"),
    )
    sent, errors = F.col("sent"), F.col("errors")
    return runs.join(counts, "run_id", "left").fillna(0, ["sent", "errors", "received", "consumed"]).select(
        *runs.columns,
        *counts.columns[1:],
        F.when(sent > 0, (sent - errors) / sent * 100).otherwise(F.lit(0.0)).alias("success_rate"),
        F.greatest(sent - F.col("received"), F.lit(0)).cast("bigint").alias("data_loss"),
    )


def delivery_health(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Success rate, attempt success rate, estimated end-to-end P95 and data loss per run."""
    p95 = latency_percentiles(samples, runs).groupBy("run_id").agg(F.sum("p95").alias("e2e_p95"))
    attempts = F.col("sent") + F.col("errors")
    return _run_counts(samples, runs).join(p95, "run_id", "left").select(
        "run_id",
        "sent",
        "errors",
        "received",
        "success_rate",
        F.when(attempts > 0, F.col("sent") / attempts * 100).otherwise(F.lit(0.0)).alias("attempt_success_rate"),
        F.coalesce("e2e_p95", F.lit(0.0)).alias("e2e_p95"),
        "data_loss",
    )


def _verdicts(throughput: Column, target: Column, producer_p95: Column, success_rate: Column) -> list[Column]:
    return [
        F.when(throughput >= target * 0.9, F.lit("met")).otherwise(F.lit("not met")).alias("throughput_verdict"),
        F.when(producer_p95 < 100, F.lit("acceptable")).otherwise(F.lit("high")).alias("latency_verdict"),
        F.when(success_rate > 99.9, F.lit("excellent"))
        .when(success_rate > 99, F.lit("good"))
        .otherwise(F.lit("poor"))
        .alias("reliability_verdict"),
    ]


def _percentile_columns(samples: DataFrame, runs: DataFrame) -> DataFrame:
    pct = latency_percentiles(samples, runs)
    return pct.groupBy("run_id").agg(
        *[
            F.max(F.when(F.col("role") == role, F.col(name))).alias(f"{role}_{name}")
            for role in ROLES
            for _, _, name in CUTS
        ]
    )


def assess_run(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Throughput, latency and reliability verdicts per run against fixed thresholds."""
    report = load_test_report(samples, runs)
    return report.select(
        "run_id",
        F.col("producer_eps").alias("throughput"),
        "target_eps",
        "throughput_verdict",
        "latency_verdict",
        "reliability_verdict",
    )


def load_test_report(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: rates, percentiles of both roles, health and verdicts."""
    joined = _run_counts(samples, runs).join(_percentile_columns(samples, runs), "run_id", "left")
    producer_eps = F.col("sent") / F.col("duration_s")
    return joined.select(
        "run_id",
        "label",
        "target_eps",
        producer_eps.alias("producer_eps"),
        (F.col("consumed") / F.col("duration_s")).alias("consumer_eps"),
        *[F.col(f"{role}_{name}") for role in ROLES for _, _, name in CUTS],
        "success_rate",
        "data_loss",
        *_verdicts(producer_eps, F.col("target_eps"), F.col("producer_p95"), F.col("success_rate")),
    )


def end_to_end_delivery(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Every message of a run from its first successful send to its first arrival: losses, repeats and measured latency.

    One aggregation finds both ends of each message. Two arrivals differ in worker or time, so repeated rows change nothing.
    ``unconfirmed`` counts received ids that no successful send explains.
    """
    arrival = F.when(F.col("role") == "consumer", F.struct("ts", "worker_id"))
    messages = samples.groupBy("run_id", "event_id").agg(
        F.min(F.when((F.col("role") == "producer") & F.col("ok"), F.col("ts"))).alias("sent_at"),
        F.min(arrival).alias("first"),
        F.max(arrival).alias("last"),
    )
    sent, arrived = F.col("sent_at").isNotNull(), F.col("first").isNotNull()
    counts = messages.groupBy("run_id").agg(
        F.count_if(sent).alias("sent"),
        F.count_if(sent & arrived).alias("delivered"),
        F.count_if(sent & ~arrived).alias("lost"),
        F.count_if(sent & arrived & (F.col("first") != F.col("last"))).alias("redelivered"),
        F.count_if(~sent & arrived).alias("unconfirmed"),
    )
    took = (F.unix_micros("first.ts") - F.unix_micros("sent_at")) / 1000
    latencies = exact_percentiles(messages.where(sent & arrived).select("run_id", took.alias("took")), ["run_id"], "took")
    figures = ["sent", "delivered", "lost", "redelivered", "unconfirmed"]
    # one row for each run
    return runs.select("run_id").join(F.broadcast(counts), "run_id", "left").join(F.broadcast(latencies), "run_id", "left").select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in figures],
        *[F.coalesce(F.col(name), F.lit(0.0)).alias(f"e2e_{name}") for _, _, name in CUTS],
    )
