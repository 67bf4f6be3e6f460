"""Packed objects come back byte for byte; published lines show no probe address."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest

from conftest import folder
from probelake.operators.redaction import redact_probe_addresses
from probelake.sources.sinks import write_object_lines
from probelake.plans import line_jobs
from probelake.sources import packs

LINES = "object_key string, line_no int, line string"


def check_packs(root: str, index: list, objects: dict[str, bytes], pack_bytes: int) -> None:
    """Every law of the packs, checked on the files themselves."""
    held = defaultdict(list)
    for r in index:
        held[r.pack].append(r)
    assert {r.object_key for r in index} == set(objects) and len(index) == len(objects)
    loose = defaultdict(int)
    for name, rows in held.items():
        data = open(os.path.join(root, name), "rb").read()
        rows.sort(key=lambda r: r.start)
        assert len({r.object_key.rpartition("/")[0] for r in rows}) == 1
        assert [r.start for r in rows] == [sum(x.size_bytes for x in rows[:i]) for i in range(len(rows))]
        assert b"".join(objects[r.object_key] for r in rows) == data
        assert all(r.sha256 == hashlib.sha256(objects[r.object_key]).hexdigest() for r in rows)
        assert len(data) <= pack_bytes or len(rows) == 1
        loose[rows[0].object_key.rpartition("/")[0]] += len(data) < pack_bytes / 2
    assert max(loose.values()) <= 1


@pytest.mark.parametrize("per_task", [100_000, 7])
def test_packs_hold_every_object_whole(spark, tmp_path, monkeypatch, per_task):
    """Made-up objects of very different sizes, with blank and odd lines; a rerun replaces the packs."""
    monkeypatch.setattr(packs, "OBJECTS_PER_TASK", per_task)
    rng = random.Random(2)
    texts = ["", " ", "é x", "a\rb", "x" * 90, '{"id": 1}']
    rows = [(f"d{i % 3}/o{i}" if i else "alone", n, rng.choice(texts)) for i in range(60) for n in range(1, rng.choice([2, 3, 12]))]
    objects: dict[str, bytes] = defaultdict(bytes)
    for key, _, line in rows:
        objects[key] += f"{line}\n".encode()
    rng.shuffle(rows)
    content = spark.createDataFrame(rows, LINES).repartition(4)
    packs.pack_objects(content.limit(5), str(tmp_path), 100)
    index = packs.pack_objects(content, str(tmp_path), 500).collect()
    check_packs(str(tmp_path), index, objects, 500)
    assert b"".join(packs.restore_object(spark, str(tmp_path), "d1/o4")) == objects["d1/o4"]


def test_archive_is_repacked(spark, tmp_path):
    objects: dict[str, bytes] = defaultdict(bytes)
    for r in spark.read.parquet(folder("odd") + "/measurement_lines.parquet").orderBy("object_key", "line_no").collect():
        objects[r.object_key] += f"{r.line}\n".encode()
    index = line_jobs.repack_archive(spark, folder("odd"), str(tmp_path)).collect()
    check_packs(str(tmp_path), index, objects, packs.PACK_BYTES)


# Made-up lines with invented addresses, and what may be published of each.
REDACTED = {
    '{"probe_ip":"1.2.3.4","log":"from 1.2.3.4:80, 11.2.3.4, 1.2.3.45 and 1.2.3.4.5"}': (
        '{"probe_ip":"127.0.0.1","log":"from 127.0.0.1:80, 11.2.3.4, 1.2.3.45 and 127.0.0.1.5"}'
    ),
    '{"probe_ip":"1.2\\u002e3.\\u0034","x":"\\u00e91.2.3.4 \\u00391.2.3.4"}': '{"probe_ip":"127.0.0.1","x":"\\u00e9127.0.0.1 \\u00391.2.3.4"}',
    '[{"probe_ip":"1.2.3.4"}, {"probe_ip":"9.9.9.9","a":"1.2.3.4"}, 5]': '[{"probe_ip":"127.0.0.1"}, {"probe_ip":"127.0.0.1","a":"127.0.0.1"}, 5]',
    '{"probe_ip":"127.0.0.1","a":{"probe_ip":"1.2.3.4"}}': True,
    '{"probe_ip":null}': True,
    '{"a":1}': True,
    "[]": True,
    " \t": True,
    "5": True,
    '{"probe_ip":"::1"}': None,
    '{"probe_ip":7}': None,
    '{"probe_ip":"1.2.3.4"} and more': None,
    '[{"probe_ip":"1.2.3.4"},{"probe_ip":""}]': None,
}


def test_no_line_shows_a_probe_address(spark):
    lines = spark.createDataFrame([("k", i, x) for i, x in enumerate(REDACTED)], LINES)
    got = {r.line_no: (r.status, r.line) for r in redact_probe_addresses(lines).collect()}
    status = {True: "kept", None: "withheld"}
    assert got == {i: (status.get(want, "redacted"), line if want is True else want) for i, (line, want) in enumerate(REDACTED.items())}


def test_published_files_keep_the_order_of_lines(spark, tmp_path):
    lines = line_jobs.redact_probe_addresses(spark, folder("odd"), str(tmp_path))
    want = defaultdict(list)
    for r in lines.where("line is not null").orderBy("object_key", "line_no").collect():
        want[r.object_key].append(r.line)
    got = spark.read.text(f"{tmp_path}/published", lineSep="\n", wholetext=True).collect()
    assert sorted(r.value for r in got) == sorted("".join(f"{x}\n" for x in lines) for lines in want.values())
    assert spark.read.parquet(f"{tmp_path}/withheld").count() == lines.where("status = 'withheld'").count() > 0


def test_object_files_lie_in_partition_folders_and_replace_earlier_ones(spark, tmp_path):
    """Spark reads the keys back from the folders' names; no file is moved after it was written."""
    keys = ["a/b:c=d%20.json", "é [1]{x}^'\"#*?", "plain"]
    rows = [(k, i, f"{k} {i}") for k in keys for i in range(3)]
    path = str(tmp_path / "files")
    write_object_lines(spark.createDataFrame([("old", 0, "x")], "object_key string, line_no int, line string"), path)
    write_object_lines(spark.createDataFrame(rows, "object_key string, line_no int, line string"), path)
    got = spark.read.text(path).select("object_key", "value").collect()
    assert sorted(map(tuple, got)) == sorted((k, line) for k, _, line in rows)
    assert {f.name for f in tmp_path.glob("files/*/*") if not f.name.startswith(".")} == {"part-0.txt"}
