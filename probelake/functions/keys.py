"""Column expressions over archive object keys.

Keys look like ``autoclaved/jsonl/<bucket day>/<stamp>-<CC>-AS<n>-<test>-<report id>-0.2.0-probe.json``.
All helpers build JVM-side expressions, so filters on keys push down to the Parquet scan of
a listing (``StringStartsWith`` / ``StringContains``) and prune files on a file source.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from probelake.schemas import ARCHIVE_ROOT

# Full key layout: root, day folder, file stamp, country, network, test, report id, suffix.
KEY_LAYOUT_PATTERN = (
    r"^autoclaved/jsonl/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{8}T[0-9]{6}Z)-([A-Z]{2})-(AS[0-9]+)"
    r"-([a-z_]+)-([^/ -]+)-0\.2\.0-probe\.json\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def under_root(key: str | Column, root: str = ARCHIVE_ROOT) -> Column:
    """True for keys below ``root`` (a plain string prefix)."""
    return _col(key).startswith(root)


def relative_key(key: str | Column, root: str = ARCHIVE_ROOT) -> Column:
    """The key text after ``root``; NULL for keys outside it."""
    k = _col(key)
    return F.when(k.startswith(root), k.substr(len(root) + 1, 1 << 30))


def names_any_substring(text: str | Column, names: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``names`` as literal, case-sensitive text.

    An empty name list matches everything, like an empty alternation.
    """
    t = _col(text)
    names = [n for n in dict.fromkeys(names) if n is not None]
    if not names:
        return F.lit(True)
    return t.rlike("|".join(re.escape(n) for n in names))


def key_names_wanted_test(key: str | Column, names: Iterable[str], root: str = ARCHIVE_ROOT) -> Column:
    """The loose key filter: key under ``root`` whose relative text names any wanted test."""
    return under_root(key, root) & names_any_substring(relative_key(key, root), names)


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob to an anchored regex: ``*`` spans no ``/``, ``?`` is one char."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def day_glob(date: str, keyword: str, time_glob: str | None = None, root: str = ARCHIVE_ROOT) -> str:
    """The file-name glob for one day and test keyword, with an optional timestamp pattern."""
    return f"{root}{date}/{time_glob or ''}*-{keyword}*-0.2.0-probe.json"


def stamped_day_glob(date: str, keyword: str, root: str = ARCHIVE_ROOT) -> str:
    """The day glob whose file stamp must fall on the folder's day (``yyyyMMddT????``)."""
    return day_glob(date, keyword, date.replace("-", "") + "T????", root)


def matches_glob(key: str | Column, glob: str) -> Column:
    """True when the key matches a file-name glob."""
    return _col(key).rlike(glob_to_regex(glob))


def folder_text(key: str | Column, root: str = ARCHIVE_ROOT) -> Column:
    """The first path segment after ``root`` (the day folder); NULL when the key has none."""
    rel = relative_key(key, root)
    return F.when(rel.contains("/"), F.substring_index(rel, "/", 1))


def folder_date(key: str | Column, root: str = ARCHIVE_ROOT) -> Column:
    """The day folder as a date when it is a valid ``YYYY-MM-DD``, else NULL."""
    txt = folder_text(key, root)
    return F.when(txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(txt, "yyyy-MM-dd"))


def file_name(key: str | Column) -> Column:
    """Text after the last ``/`` of the key."""
    return F.substring_index(_col(key), "/", -1)


def key_test_segment(name: str | Column) -> Column:
    """Text between the third and fourth ``-`` of a file name; NULL when it has fewer than four."""
    parts = F.split(_col(name), "-", -1)
    return F.when(F.size(parts) >= 5, F.get(parts, 3))


def shard_of(key: str | Column, root: str = ARCHIVE_ROOT, width: int = 9) -> Column:
    """Manifest shard of a key: the first ``width`` characters after ``root`` (``2024-01-0``)."""
    return relative_key(key, root).substr(1, width)
