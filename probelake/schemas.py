"""Record layouts of the measurement archive and the default job parameters."""

from __future__ import annotations

from pyspark.sql import types as T

# Root under which every day folder of JSON-lines objects lives.
ARCHIVE_ROOT = "autoclaved/jsonl/"

# The five tests the count job keeps when no catalog says otherwise.
DEFAULT_WANTED_TESTS = ("http_requests", "meek_fronted_requests_test", "psiphon", "tor", "vanilla_tor")

# The example country set of the Vanilla Tor reports.
EXAMPLE_COUNTRIES = ("DE", "RU", "US")

# Day-folder shards of one month, as configured for the manifest job.
EXAMPLE_SHARDS = ("2024-01-0", "2024-01-1", "2024-01-2", "2024-01-3")


def _s(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


STRING = T.StringType()

# Four-field record used by the count job.
BASE_SCHEMA = T.StructType(
    [
        _s("id", STRING),
        _s("bucket_date", T.DateType()),
        _s("probe_cc", STRING),
        _s("test_name", STRING),
    ]
)

ANNOTATIONS = T.StructType([_s("platform", STRING)])

TOR_TEST_KEYS = T.StructType(
    [
        _s("error", STRING),
        _s("success", T.BooleanType()),
        _s("timeout", T.LongType()),
        _s("tor_log", STRING),
        _s("tor_progress", T.LongType()),
        _s("tor_progress_summary", STRING),
        _s("tor_progress_tag", STRING),
        _s("tor_version", STRING),
        _s("transport_name", STRING),
    ]
)

# The declared 22-field nested Vanilla Tor record, fields in name order.
VANILLA_TOR_SCHEMA = T.StructType(
    [
        _s("annotations", ANNOTATIONS),
        _s("backend_version", STRING),
        _s("bucket_date", T.DateType()),
        _s("data_format_version", STRING),
        _s("id", STRING),
        _s("input", STRING),
        _s("input_hashes", T.ArrayType(STRING)),
        _s("measurement_start_time", T.TimestampType()),
        _s("options", T.ArrayType(STRING)),
        _s("probe_asn", STRING),
        _s("probe_cc", STRING),
        _s("probe_city", STRING),
        _s("probe_ip", STRING),
        _s("report_filename", STRING),
        _s("report_id", STRING),
        _s("software_name", STRING),
        _s("software_version", STRING),
        _s("test_keys", TOR_TEST_KEYS),
        _s("test_name", STRING),
        _s("test_runtime", T.DoubleType()),
        _s("test_start_time", T.TimestampType()),
        _s("test_version", STRING),
    ]
)

# Every column of the stored measurement table except the load batch, in table order.
MEASUREMENT_SCHEMA = T.StructType(
    [
        _s("id", STRING),
        _s("bucket_date", T.DateType()),
        _s("probe_cc", STRING),
        _s("probe_asn", STRING),
        _s("probe_city", STRING),
        _s("probe_ip", STRING),
        _s("test_name", STRING),
        _s("test_version", STRING),
        _s("software_name", STRING),
        _s("software_version", STRING),
        _s("backend_version", STRING),
        _s("data_format_version", STRING),
        _s("input", STRING),
        _s("input_hashes", T.ArrayType(STRING)),
        _s("options", T.ArrayType(STRING)),
        _s("report_id", STRING),
        _s("report_filename", STRING),
        _s("measurement_start_time", T.TimestampType()),
        _s("test_start_time", T.TimestampType()),
        _s("test_runtime", T.DoubleType()),
        _s("annotations", ANNOTATIONS),
        _s("test_keys", TOR_TEST_KEYS),
    ]
)

# The stored table adds the load batch that wrote each row.
STORED_MEASUREMENT_SCHEMA = T.StructType(list(MEASUREMENT_SCHEMA.fields) + [_s("batch_id", T.LongType())])

# Ten-column flat Vanilla Tor row of the reports.
FLAT_VANILLA_TOR_SCHEMA = T.StructType(
    [
        _s("platform", STRING),
        _s("measurement_start_time", T.TimestampType()),
        _s("country", STRING),
        _s("probe_city", STRING),
        _s("error", STRING),
        _s("success", T.BooleanType()),
        _s("timeout", T.LongType()),
        _s("tor_progress_summary", STRING),
        _s("test_runtime", T.DoubleType()),
        _s("test_start_time", T.TimestampType()),
    ]
)

# Key manifest as read back: the shard stays text.
MANIFEST_SCHEMA = T.StructType([_s("shard", STRING), _s("key", STRING)])

SCHEMAS = {
    "base": BASE_SCHEMA,
    "vanilla_tor": VANILLA_TOR_SCHEMA,
    "measurement": MEASUREMENT_SCHEMA,
}
