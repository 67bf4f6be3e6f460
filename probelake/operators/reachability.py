"""Why Tor fails: slow bootstrap phases, blocked bridges and broken networks.

Each measurement id counts once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.dedup import latest_per_id
from probelake.session import work_dir

HALF_DAY_MS, DAY_MS = 43_200_000, 86_400_000
HOUR_US = 3_600_000_000
PHASE_LINE = r"(?md)^\d{2}:\d{2}:\d{2}\.\d{3} \[notice\] Bootstrapped \d{1,3}%"


def bootstrap_phases(log: Column) -> Column:
    """``(percent, ms)`` of each bootstrap percentage that a Tor log names, in log order, repeats included."""

    def phase(line: Column) -> Column:
        hours, minutes, seconds, ms = (line.substr(at, n).cast("long") for at, n in ((1, 2), (4, 2), (7, 2), (10, 3)))
        percent = F.regexp_extract(line, r"(\d+)%$", 1).cast("int")
        return F.struct(percent.alias("percent"), (((hours * 60 + minutes) * 60 + seconds) * 1000 + ms).alias("ms"))

    return F.transform(F.regexp_extract_all(log, F.lit(PHASE_LINE), F.lit(0)), phase)


def bootstrap_phase_timing(m: DataFrame) -> DataFrame:
    """How long Vanilla Tor runs take from one bootstrap percentage to the next, per country.

    A run reaches a percentage at the first line naming it. Logs carry no date, so a
    difference of more than half a day means that midnight lies between the lines. Only the phases
    of a log are shuffled, never its text. A group's median is exact: its state holds one
    counter per distinct duration in milliseconds, however many runs there are.
    """
    is_run = F.col("test_name") == "vanilla_tor"
    runs = latest_per_id(
        m,
        [
            F.col("probe_cc").alias("probe_cc"),
            F.when(is_run, bootstrap_phases(F.col("test_keys.tor_log"))).alias("phases"),
        ],
    )
    percents = F.transform("phases", lambda x: x["percent"])
    first_lines = F.filter("phases", lambda x, i: F.array_position(F.col("percents"), x["percent"]) == i + 1)
    reached = runs.withColumn("percents", percents).select("probe_cc", first_lines.alias("reached"))

    def step(to: Column, i: Column) -> Column:
        since = F.get("reached", i)
        return F.struct(
            since["percent"].alias("from_percent"), to["percent"].alias("to_percent"), (to["ms"] - since["ms"]).alias("ms")
        )

    later = F.slice("reached", 2, F.greatest(F.size("reached"), F.lit(0)))
    steps = reached.select("probe_cc", F.inline(F.transform(later, step)))
    took = (
        F.when(F.col("ms") > HALF_DAY_MS, F.col("ms") - DAY_MS)
        .when(F.col("ms") < -HALF_DAY_MS, F.col("ms") + DAY_MS)
        .otherwise(F.col("ms"))
    )
    return (
        steps.withColumn("ms", took)
        .groupBy("probe_cc", "from_percent", "to_percent")
        .agg(F.count(F.lit(1)).alias("runs"), F.median("ms").alias("median_ms"), F.max("ms").alias("max_ms"))
    )


def bridge_country_matrix(m: DataFrame) -> DataFrame:
    """Per bridge and country, how often the bridge was reached there and elsewhere, with a verdict.

    ``reachable``: reached from this country; ``blocked``: only from others; ``dead``: from none,
    though others tried; ``unclear``: nobody else tried. Country codes are compared in upper case.
    """
    latest = latest_per_id(
        m,
        [
            F.when(F.col("test_name") == "bridge_reachability", F.col("input")).alias("bridge"),
            F.upper("probe_cc").alias("country"),
            F.col("test_keys.success").alias("success"),
        ],
    )
    per_country = (
        latest.dropna(subset=["bridge", "country", "success"])
        .groupBy("bridge", "country")
        .agg(F.count(F.lit(1)).alias("known"), F.count_if("success").alias("reached"))
    )
    everywhere = Window.partitionBy("bridge")
    verdict = (
        F.when(F.col("reached") > 0, "reachable")
        .when(F.col("reached_elsewhere") > 0, "blocked")
        .when(F.col("known_elsewhere") > 0, "dead")
        .otherwise("unclear")
    )
    return (
        per_country.withColumn("known_elsewhere", F.sum("known").over(everywhere) - F.col("known"))
        .withColumn("reached_elsewhere", F.sum("reached").over(everywhere) - F.col("reached"))
        .withColumn("verdict", verdict)
    )


def tor_failure_context(m: DataFrame, hours: int = 6) -> DataFrame:
    """For each failed Vanilla Tor run, what other tests achieved on its network within ``hours`` of it.

    ``tor_only``: another test worked, so Tor itself is blocked; ``network_down``: others failed
    too; ``unclear``: no other test ran. NULL and ``AS0`` name no network.

    The witnesses of a run are those up to the end of its time span less those before the span.
    Both are running totals per network: sums over whole hours, plus a count within one hour.
    Runs and witnesses are never joined, and a busy network is spread over tasks by the hour.
    """
    work_dir(m.sparkSession)
    success = F.col("test_keys.success")
    is_tor = F.lower("test_name") == "vanilla_tor"
    latest = latest_per_id(
        m,
        [
            F.col("probe_asn").alias("probe_asn"),
            F.col("measurement_start_time").alias("measurement_start_time"),
            success.alias("success"),
            ((F.col("test_name") == "vanilla_tor") & ~success).alias("failed_run"),
            (~is_tor & success.isNotNull()).alias("witness"),
        ],
    )
    rows = latest.where("failed_run or witness").withColumn("at", F.unix_micros("measurement_start_time")).checkpoint()
    placed = F.col("at").isNotNull() & F.col("probe_asn").isNotNull() & (F.col("probe_asn") != "AS0")
    run = ["id", "probe_asn", "measurement_start_time"]
    runs = rows.where("failed_run")
    ends = F.array(
        F.struct((F.col("at") + hours * HOUR_US).alias("at"), F.lit(1).alias("sign")),
        F.struct((F.col("at") - hours * HOUR_US - 1).alias("at"), F.lit(-1).alias("sign")),
    )
    asked = runs.where(placed).select(*run, F.inline(ends))
    seen = rows.where(F.col("witness") & placed).select(
        "probe_asn", "at", F.col("success").cast("long").alias("worked"), (~F.col("success")).cast("long").alias("failed")
    )
    line = asked.unionByName(seen, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / HOUR_US))
    per_hour = line.groupBy("probe_asn", "hour").agg(F.sum("worked").alias("worked"), F.sum("failed").alias("failed"))
    earlier = Window.partitionBy("probe_asn").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = per_hour.select(
        "probe_asn", "hour", F.sum("worked").over(earlier).alias("_worked"), F.sum("failed").over(earlier).alias("_failed")
    )
    within = Window.partitionBy("probe_asn", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)

    def up_to(kind: str) -> Column:
        return F.coalesce(F.sum(kind).over(within), F.lit(0)) + F.coalesce(f"_{kind}", F.lit(0))

    totals = line.join(before, ["probe_asn", "hour"]).select(
        *run, "sign", up_to("worked").alias("worked"), up_to("failed").alias("failed")
    )
    alone = runs.where(~F.coalesce(placed, F.lit(False))).select(
        *run, F.lit(1).alias("sign"), F.lit(0).alias("worked"), F.lit(0).alias("failed")
    )
    counted = (
        totals.where("sign is not null")
        .unionByName(alone)
        .groupBy(*run)
        .agg(F.sum(F.col("sign") * F.col("worked")).alias("worked"), F.sum(F.col("sign") * F.col("failed")).alias("failed"))
    )
    verdict = F.when(F.col("worked") > 0, "tor_only").when(F.col("failed") > 0, "network_down").otherwise("unclear")
    return counted.withColumn("verdict", verdict)


def log_messages(log: Column) -> Column:
    """``(severity, template, lines)`` of each kind of message in a Tor log.

    Words with a digit become ``#``, so lines that differ only in numbers or addresses are one kind.
    """
    parts = r"(?s)^.*?\[([a-z]+)\] (.*)$"

    def message(line: Column) -> Column:
        text = F.regexp_replace(F.regexp_extract(line, parts, 2), "[^ ]*[0-9][^ ]*", "#")
        return F.struct(F.regexp_extract(line, parts, 1).alias("severity"), text.alias("template"))

    return F.transform(F.filter(F.split(log, "\n"), lambda line: line.rlike(r"\[[a-z]+\] ")), message)


def tor_log_messages(m: DataFrame) -> DataFrame:
    """Kinds of messages in Vanilla Tor logs, and how often runs with and without them fail; each id counts once."""
    work_dir(m.sparkSession)
    success = F.col("test_keys.success")
    is_run = (F.col("test_name") == "vanilla_tor") & success.isNotNull()
    messages = F.when(is_run, log_messages(F.col("test_keys.tor_log"))).alias("messages")
    runs = latest_per_id(m, [success.alias("success"), messages]).where("messages is not null").checkpoint()
    every = runs.agg(F.count(F.lit(1)), F.count_if(~F.col("success"))).first()
    per_run = runs.select("id", "success", F.inline("messages")).groupBy("id", "success", "severity", "template").agg(F.count(F.lit(1)).alias("n"))
    kinds = per_run.groupBy("severity", "template").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("success")).alias("failed")
    )
    others = F.lit(every[0]) - F.col("runs")
    return kinds.withColumn("failure_rate", F.col("failed") / F.col("runs")).withColumn(
        "other_failure_rate", F.when(others > 0, (F.lit(every[1]) - F.col("failed")) / others)
    )
