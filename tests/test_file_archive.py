"""The count job over an archive kept as files equals the job over the listing and line tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import folder
from probelake.plans.counting import count_wanted_measurements
from probelake.plans.file_archive import (
    count_files_by_shard,
    count_wanted_files,
    shard_manifests_files,
    snapshot_archive,
    vanilla_tor_reports_files,
)
from probelake.plans import manifest_jobs, report_jobs
from probelake.sources import tables
from probelake.sources.archive import list_files, list_files_distributed, read_listed_lines, read_object_files, read_text_lines
from probelake.sources.scans import parse_measurements, scan_files


def _materialise(path: str, root) -> set[str]:
    """Write every listed object of a warehouse folder as a file holding its lines."""
    listing = pq.read_table(f"{path}/archive_objects.parquet").to_pylist()
    lines = pq.read_table(f"{path}/measurement_lines.parquet").to_pylist()
    content: dict[str, list] = {}
    for r in lines:
        content.setdefault(r["object_key"], []).append((r["line_no"], r["line"]))
    written = set()
    for obj in listing:
        key = obj["key"]
        target = root / key
        os.makedirs(target.parent, exist_ok=True)
        body = "".join(line + "\n" for _, line in sorted(content.get(key, [])))
        target.write_bytes(body.encode("utf-8"))
        written.add(key)
    return written


def test_file_archive_count_equals_table_count(spark, tmp_path):
    path = folder("odd")
    # The store root itself contains "tor", which must not select every key.
    root = tmp_path / "store+tor data"
    _materialise(path, root)
    names = tables.wanted_test_names(tables.test_catalog(spark, path))
    from_files = count_wanted_files(spark, f"file://{root}", "autoclaved/jsonl/2024-", names).first()["row_count"]
    from_tables = count_wanted_measurements(spark, path).first()["row_count"]
    assert from_files == from_tables


def test_file_scan_keys_round_trip(spark, tmp_path):
    path = folder("odd")
    root = tmp_path / "store"
    written = _materialise(path, root)
    keys = {r["object_key"] for r in scan_files(spark, str(root), "autoclaved/jsonl/2024-*").select("object_key").distinct().collect()}
    visible = {k for k in written if k.startswith("autoclaved/jsonl/2024-") and not os.path.basename(k).startswith((".", "_"))}
    parsed = parse_measurements(tables.measurement_lines(spark, path), keep=["object_key"])
    want_keys = {r["object_key"] for r in parsed.select("object_key").distinct().collect()} & visible
    assert keys == want_keys
    listed = list_files(spark, str(root), "autoclaved/jsonl/2024-")
    back = read_object_files(listed, str(root), partitions=4)
    want = tables.measurement_lines(spark, path).join(listed.select(F.col("key").alias("object_key")), "object_key", "left_semi")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.select("object_key", "line_no", "line").collect()))


def test_file_archive_manifests_and_reports_equal_table_jobs(spark, tmp_path):
    path = folder("sf0.01")
    root = tmp_path / "store"
    _materialise(path, root)
    names = tables.wanted_test_names(tables.test_catalog(spark, path))
    shards = tables.prefix_shards(spark, path)
    written = shard_manifests_files(spark, str(root), shards, names, str(tmp_path / "manifests"))
    want = manifest_jobs.write_key_manifests(spark, path)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, want.collect()))
    counts, runtimes = vanilla_tor_reports_files(spark, str(root), report_jobs.REPORT_DAY, str(tmp_path / "reports"))
    assert [tuple(r) for r in counts.collect()] == [tuple(r) for r in report_jobs.vanilla_tor_outcome_report(spark, path).collect()]
    got = {tuple(r)[:3]: r[3] for r in runtimes.collect()}
    exp = {tuple(r)[:3]: r[3] for r in report_jobs.vanilla_tor_runtime_report(spark, path).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_block_split_text_read_numbers_lines_like_the_table(spark, tmp_path):
    path = folder("odd")
    root = tmp_path / "store"
    _materialise(path, root)
    listed = list_files(spark, str(root), "autoclaved/jsonl/2024-")
    want = sorted(map(tuple, read_object_files(listed, str(root)).collect()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Tiny splits force many blocks per object, so offsets between blocks are exercised.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_text_lines(spark, str(root), "autoclaved/jsonl/2024-*")
        assert got.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == "2048"
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == want


def test_distributed_listing_equals_the_listing_table(spark, tmp_path):
    path = folder("odd")
    root = tmp_path / "store"
    _materialise(path, root)
    prefix = "autoclaved/jsonl/2024-01-0"
    got = list_files_distributed(spark, str(root), prefix, partitions=3)
    want = tables.archive_objects(spark, path).where(F.col("key").startswith(prefix)).select("key")
    # Written objects hold only their stored lines, so keys (hidden and empty ones included) are compared.
    assert sorted(r["key"] for r in got.collect()) == sorted(r["key"] for r in want.collect())
    sizes = {r["key"]: r["size_bytes"] for r in got.collect()}
    assert all(sizes[k] == os.path.getsize(root / k) for k in sizes)
    assert list_files_distributed(spark, str(root), "autoclaved/jsonl/1999-").count() == 0
    assert list_files_distributed(spark, str(tmp_path / "absent"), "x/").count() == 0


def test_snapshot_round_trip(spark, tmp_path):
    path = folder("odd")
    root = tmp_path / "store"
    _materialise(path, root)
    prefix = "autoclaved/jsonl/2024-01-1"
    listing, lines = snapshot_archive(spark, str(root), prefix, str(tmp_path / "snapshot"))
    want_keys = tables.archive_objects(spark, path).where(F.col("key").startswith(prefix)).select("key")
    assert sorted(r["key"] for r in listing.collect()) == sorted(r["key"] for r in want_keys.collect())
    want_lines = tables.measurement_lines(spark, path).join(
        want_keys.select(F.col("key").alias("object_key")), "object_key", "left_semi"
    )
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, want_lines.select("object_key", "line_no", "line").collect()))


def test_blocks_of_any_size_give_the_same_lines(spark, tmp_path):
    # Made-up text with every kind of line break and no final one.
    (tmp_path / "_a").write_bytes("one\r\ntwo\n\nthree   é\rfour\n".encode() * 7 + b"last \xff")
    (tmp_path / ".empty").write_bytes(b"")
    listing = list_files_distributed(spark, str(tmp_path), "")
    want = ["one", "two", "", "three   é", "four"] * 7 + ["last �"]
    for size in (1, 3, 10, 64, 1 << 20):
        got = [r["line"] for r in read_listed_lines(listing, str(tmp_path), block_bytes=size, batch_lines=2).collect()]
        assert sorted(got) == sorted(want)


def test_counts_by_shard_read_every_listed_file_and_replace_the_saved_counts(spark, tmp_path):
    root, out = tmp_path / "store+tor", str(tmp_path / "counts")
    files = {
        "in/2024-01/_tor": '{"test_name":"tor"}\n[{"test_name":"tor"},{"test_name":"ndt"}]\nnot json\n',
        "in/2024-01/.tor x": "",
        "in/2024-01/ndt": '{"test_name":"tor"}\n',
        "in/2024-02/a-tor": '{"test_name":"tor"}\n{"TEST_NAME":"tor"}\n',
        "other/2024-01/tor": '{"test_name":"tor"}\n',
    }
    for key, text in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(text)
    shards = spark.createDataFrame([(x, "in/") for x in ("2024", "2024-01", "2024-01", "2023")], "shard string, prefix_root string")
    for _ in range(2):
        got = count_files_by_shard(spark, str(root), shards, ["tor"], out)
        assert sorted(map(tuple, got.collect())) == [("2023", 0, 0), ("2024", 3, 3), ("2024-01", 2, 2)]
        assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, got.collect()))


def test_a_listed_file_that_is_gone_fails_the_read(spark, tmp_path):
    listing = spark.createDataFrame([("gone", 0)], "key string, size_bytes long")
    with pytest.raises(Exception, match="gone"):
        read_listed_lines(listing, str(tmp_path)).collect()
