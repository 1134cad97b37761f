"""Products for running the shop's servers: incidents, request rates and the
visitors behind server requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.operators.aggregates import count_where
from ticketscope.operators.asof import latest_before
from ticketscope.plans.logs import latency_from_partials

#: Hours that a path's usual level is taken from.
BASELINE_HOURS = 24
#: A spike is more than this many times the usual level.
SPIKE_FACTOR = 2
LEAST_ERRORS, LEAST_ROWS = 8, 50


def endpoint_incidents(clicks: DataFrame) -> DataFrame:
    """Runs of hours in which a server path failed more often or answered more
    slowly than usual, with their start, end, peak and usual level.

    A path's error rate and 95th percentile of latency are taken per clock
    hour, and compared with their median over the 24 hours before.  Hours
    without a value have no say in the median, and an hour without any before
    it is no spike.  Few errors or few requests make none either.
    """
    hour = F.floor(F.unix_micros("timestamp_ts") / 3_600_000_000)
    served = clicks.where((F.col("source") == "server") & F.col("request_path").isNotNull())
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    histogram = served.groupBy("request_path", hour.alias("hour"), latency.alias("latency_ms")).agg(
        F.count(F.lit(1)).alias("_n"), count_where(F.col("status_code") >= 400).alias("_errors")
    )
    hourly = latency_from_partials(histogram, 0.95, ("request_path", "hour"))
    error_rate = F.struct(
        F.lit("error_rate").alias("metric"),
        (F.col("errors") / F.col("requests")).alias("value"),
        (F.col("errors") >= LEAST_ERRORS).alias("enough"),
    )
    slowness = F.struct(
        F.lit("p95_latency_ms").alias("metric"),
        F.col("p95_latency_ms").alias("value"),
        (F.col("requests") >= LEAST_ROWS).alias("enough"),
    )
    series = hourly.select("request_path", "hour", F.inline(F.array(error_rate, slowness)))

    of_path = Window.partitionBy("request_path", "metric").orderBy("hour")
    earlier = F.array_sort(F.collect_list("value").over(of_path.rangeBetween(-BASELINE_HOURS, -1)))
    usual = F.get(earlier, F.floor((F.size(earlier) - 1) / 2).cast("int"))
    spikes = series.withColumn("baseline", usual).where((F.col("value") > SPIKE_FACTOR * F.col("baseline")) & F.col("enough"))
    # Successive hours keep the same distance from their place in the list.
    runs = spikes.withColumn("run", F.col("hour") - F.row_number().over(of_path))

    def clock(h) -> F.Column:
        return F.timestamp_seconds(h * 3600)

    return runs.groupBy("request_path", "metric", "run").agg(
        clock(F.min("hour")).alias("start_hour"),
        clock(F.max("hour")).alias("end_hour"),
        F.max("value").alias("peak"),
        F.min_by("baseline", "hour").alias("baseline"),
    ).drop("run")


def known_address() -> F.Column:
    return F.col("ip").isNotNull() & (F.col("ip") != "unknown")


def peak_request_rates(clicks: DataFrame, span_seconds: int = 60, bucket_seconds: int = 300) -> DataFrame:
    """Per client address: server requests in total, the most in any span of
    ``span_seconds`` (its end not included), and when the first such span starts.

    A span with the most requests can be taken to start at a request.  Each
    address is cut into time buckets that also see the first requests of the
    next one, so a busy address is counted by many tasks.
    """
    span, bucket = span_seconds * 1_000_000, bucket_seconds * 1_000_000
    at = F.col("at")
    requests = clicks.where((F.col("source") == "server") & known_address())
    counted = requests.groupBy("ip", F.unix_micros("timestamp_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    number = F.floor(at / bucket)
    seen_by = F.when(F.pmod(at, F.lit(bucket)) < span, F.array(number, number - 1)).otherwise(F.array(number))
    dealt = counted.select("ip", "at", "n", F.explode(seen_by).alias("bucket"))
    ahead = Window.partitionBy("ip", "bucket").orderBy("at").rangeBetween(0, span - 1)
    held = dealt.withColumn("held", F.sum("n").over(ahead)).where(number == F.col("bucket"))
    most = held.groupBy("ip").agg(F.sum("n").alias("requests"), F.max(F.struct("held", (-at).alias("before"))).alias("peak"))
    return most.select(
        "ip", "requests", F.col("peak.held").alias("peak_requests"), F.timestamp_micros(-F.col("peak.before")).alias("peak_start")
    )


def server_request_sessions(clicks: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Server requests with the session that most likely made them.

    A request logged without a session gets the one last active in a browser
    at the same address and user agent, at most ``within_seconds`` before.
    ``match`` says whether the session was logged, inferred or not found.
    """
    fields = ["timestamp_ts", "ip", "user_agent", "request_path", "status_code", "latency_ms"]
    requests = clicks.where(F.col("source") == "server").select(*fields, "session_id")
    active = clicks.where((F.col("source") == "client") & F.col("session_id").isNotNull() & known_address())
    open_ones = requests.where(F.col("session_id").isNull()).drop("session_id")
    inferred = latest_before(open_ones, active, ["ip", "user_agent"], "timestamp_ts", "session_id", within_seconds)
    logged = requests.where(F.col("session_id").isNotNull()).withColumn("match", F.lit("logged"))
    return logged.unionByName(
        inferred.withColumn("match", F.when(F.col("session_id").isNull(), "none").otherwise("inferred"))
    )
