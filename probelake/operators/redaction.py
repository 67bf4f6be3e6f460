"""Make raw measurements publishable: replace the addresses of the probes that made them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.json_lines import is_blank, is_valid_json, records, variant_type
from probelake.operators.raw_members import text_of

PLACEHOLDER = "127.0.0.1"
PROBE_IP = T.StructType().add("probe_ip", T.VariantType())
ADDRESS = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def address_pattern(addresses: Column) -> Column:
    """A pattern for any of ``addresses`` where no digit stands next to it. JSON may write a digit or dot as an escape."""
    digits = F.transform(addresses, lambda a: F.regexp_replace(a, "([0-9])", r"(?:$1|\\\\u003$1)"))
    escaped = F.transform(digits, lambda a: F.replace(a, F.lit("."), F.lit(r"(?:\.|\\u002[eE])")))
    after_escape = r"(?<=\\u[0-9a-fA-F]{4})"
    before = rf"(?:(?<![0-9])|{after_escape})(?<!\\u003[0-9])"
    return F.concat(F.lit(before + "(?:"), F.array_join(escaped, "|"), F.lit(r")(?![0-9])(?!\\u003[0-9])"))


def redact_probe_addresses(content: DataFrame) -> DataFrame:
    """``(object_key, line_no, status, line)``: each raw line without its probes' real addresses.

    ``kept`` lines hold none. In ``redacted`` lines each real ``probe_ip`` of the line is replaced by PLACEHOLDER wherever it
    occurs, in any member; all else stays as it is. Lines that aren't standard JSON, or whose probe_ip is something else than
    an address, can't be judged and are ``withheld``: their text is NULL.
    """
    line = F.col("line")
    valid = is_valid_json(line)
    ips = F.transform(records(line, PROBE_IP), lambda r: r["probe_ip"])
    # Computed once per line: a generator keeps later filters and uses from repeating it.
    seen = content.select("object_key", "line_no", "line", F.explode(F.array(F.struct(valid.alias("valid"), ips.alias("ips")))).alias("_s"))
    said = F.filter("_s.ips", lambda v: v.isNotNull() & (variant_type(v) != "VOID"))
    texts = F.transform(said, lambda v: F.coalesce(text_of(v), F.lit("")))
    real = F.array_distinct(F.filter("texts", lambda t: t.rlike(ADDRESS) & (t != PLACEHOLDER)))
    unclear = F.exists("texts", lambda t: ~t.rlike(ADDRESS))
    status = (
        F.when(is_blank(line), "kept")
        .when(~F.col("_s.valid") | unclear, "withheld")
        .when(F.size("real") > 0, "redacted")
        .otherwise("kept")
    )
    judged = seen.withColumn("texts", texts).withColumn("real", real).withColumn("status", status)
    clean = F.regexp_replace(line, address_pattern(F.col("real")), F.lit(PLACEHOLDER))
    published = F.when(F.col("status") == "redacted", clean).when(F.col("status") == "kept", line)
    return judged.select("object_key", "line_no", "status", published.alias("line"))
