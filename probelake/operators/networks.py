"""What networks have in common and how they change: shared block lists, new and lasting failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.json_lines import parse_lines, variant_type
from probelake.operators.raw_members import text_of

WEB = "test_name string, probe_asn variant, input variant, test_keys struct<blocking: variant>"


def site_states(content: DataFrame) -> DataFrame:
    """``(network, site, blocks)`` for every site that a network is known to block (true) or let pass (false).

    One measurement that names a means of blocking makes a site blocked, whatever others say.
    """
    blocking = F.col("test_keys.blocking")
    blocks = F.when(variant_type(blocking) == "STRING", True).when(~F.try_variant_get(blocking, "$", "boolean"), False)
    rows = parse_lines(content, WEB).where("test_name = 'web_connectivity'")
    found = rows.select(text_of(F.col("probe_asn")).alias("network"), text_of(F.col("input")).alias("url"), blocks.alias("blocks"))
    return (
        found.where("network != 'AS0' and contains(url, '://') and blocks is not null")
        .groupBy("network", F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)).alias("site"))
        .agg(F.max("blocks").alias("blocks"))
    )


def networks_blocking_alike(content: DataFrame) -> DataFrame:
    """Pairs of networks that block a site in common, and how alike they block.

    ``one_blocks`` counts the sites that one blocks and the other lets pass; ``similarity`` is the share of ``both_block`` in both
    counts. Each site's blockers meet the networks that are known there, and pairs are added up before they are
    shuffled, so the work grows with the sites' blockers, not with all networks squared.
    """
    states = site_states(content)
    blockers = states.where("blocks").select("site", F.col("network").alias("a"))
    others = states.select("site", F.col("network").alias("b"), "blocks")
    # A pair that both block meets twice, once from each side; it is counted where it is in order.
    met = blockers.join(others, "site").where("a < b or (a > b and not blocks)")
    pairs = met.groupBy(F.least("a", "b").alias("network_a"), F.greatest("a", "b").alias("network_b")).agg(
        F.count_if("blocks").alias("both_block"), F.count_if(~F.col("blocks")).alias("one_blocks")
    )
    return pairs.where("both_block > 0").withColumn("similarity", F.col("both_block") / (F.col("both_block") + F.col("one_blocks")))


def tor_run_changes(runs: DataFrame, m: DataFrame) -> DataFrame:
    """Each Vanilla Tor run against the last known state of its network before it started.

    States come from ``runs`` and the stored Vanilla Tor measurements; of several at one time, any success counts.
    NULL and ``AS0`` name no network. ``change`` is ``unknown`` if either outcome is.

    Runs and states are never joined: the latest state before a run is looked up in order of time, within
    a day of the network and then among its earlier days, so a busy network is spread over tasks.
    """
    start = F.unix_micros("measurement_start_time").alias("at")
    seen = runs.select("probe_asn", start, "success").unionByName(
        m.where("test_name = 'vanilla_tor'").select("probe_asn", start, F.col("test_keys.success").alias("success"))
    )
    states = seen.dropna().where("probe_asn != 'AS0'").groupBy("probe_asn", "at").agg(F.max("success").alias("ok"))
    run = ["run_id", "probe_asn", "measurement_start_time", "success"]
    asked = runs.select(*run, start)
    line = asked.where("probe_asn != 'AS0'").unionByName(
        states.select("probe_asn", "at", F.struct("at", "ok").alias("state"), F.lit(True).alias("is_state")), allowMissingColumns=True
    ).withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    days = line.groupBy("probe_asn", "day").agg(F.max("state").alias("last"))
    earlier = Window.partitionBy("probe_asn").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("probe_asn", "day", F.max("last").over(earlier).alias("before"))
    within = Window.partitionBy("probe_asn", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    previous: Column = F.coalesce(F.max("state").over(within), "before")
    placed = line.join(before, ["probe_asn", "day"]).withColumn("previous", previous).where("is_state is null").select(*run, "previous")
    nowhere = asked.where("coalesce(probe_asn, 'AS0') = 'AS0'").select(*run)
    was, now = F.col("previous_success"), F.col("success")
    change = (
        F.when(was.isNull() | now.isNull(), "unknown")
        .when(was & ~now, "new_failure")
        .when(~was & ~now, "still_failing")
        .when(~was & now, "recovered")
        .otherwise("still_working")
    )
    return (
        placed.unionByName(nowhere, allowMissingColumns=True)
        .withColumn("previous_success", F.col("previous.ok"))
        .select(*run, "previous_success", F.timestamp_micros("previous.at").alias("previous_start"), change.alias("change"))
    )
