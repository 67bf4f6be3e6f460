"""Tolerant JSON-lines parsing and line classification, all as JVM-side expressions.

Parsing follows Spark's permissive JSON reader: blank lines give no row, a top-level array
gives one row per element, unparsable text (also a value with text after it), ``null``, ``{}``
and elements that aren't objects give one all-NULL row, a
member of the wrong type is NULL alone, and non-string JSON in a string field keeps its JSON
text. Timestamps accept ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SSZ`` and epoch seconds,
read in UTC whatever the session time zone; dates must be exactly ``YYYY-MM-DD``.

An array is first split into its elements as raw text and each element is parsed alone, so one
odd element doesn't spoil its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options: zone-less timestamps are UTC; dates must be exactly year-month-day
# (without a pattern the reader also takes "2020-5-8", "2020-05-28T01:00" or "20200528");
# only standard JSON is read (no single-quoted strings, no NaN or Infinity).
JSON_OPTIONS = {
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "[yyyy-MM-dd HH:mm:ss][yyyy-MM-dd'T'HH:mm:ss'Z']",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Reader options for strict validation: no extensions beyond standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Characters the JSON grammar treats as white space.
BLANK_PATTERN = r"^[ \t\r\n]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: str | Column) -> Column:
    """True for empty lines and lines of only spaces, tabs, CR or LF."""
    return _col(line).rlike(BLANK_PATTERN)


# Follows a line in the array that it is parsed in, to show that the line was one value.
LINE_END = T.StructField("_line_end", T.BooleanType())


def records(line: str | Column, schema: T.StructType) -> Column:
    """Array of parsed records of one non-blank line (never NULL), with LINE_END as a last, unused field.

    A line is parsed once, as the first element of an array of two. If text follows the line's value, or
    the value closes the array early, the second element isn't where it should be.
    """
    text = _col(line)
    marked = T.StructType([*schema.fields, LINE_END])
    nothing = F.array(F.lit(None).cast(marked))
    each = F.transform(elements(text), lambda e: F.from_json(e, marked, JSON_OPTIONS))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{LINE_END.name}":true}}]')), T.ArrayType(marked), JSON_OPTIONS)
    one = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & F.get(p, F.lit(1))[LINE_END.name], F.get(p, F.lit(0))))
    return F.when(is_array(text), F.when(is_valid_json(text), each).otherwise(nothing)).otherwise(one)


def is_array(text: Column) -> Column:
    """True when a valid JSON text is an array."""
    return text.rlike(r"^[ \t\r\n]*\[")


def elements(text: Column) -> Column:
    """The elements of a valid JSON array as JSON text; a JSON null is NULL.

    Spark takes the quotes off text elements, which could then pass for objects. A second parse tells
    them apart: with a space after every quote, only text starts with a space.
    """
    strings = T.ArrayType(T.StringType())
    spaced = F.replace(F.regexp_replace(text, r"\\.", "__"), F.lit('"'), F.lit('" '))
    quoted = lambda e: F.regexp_replace(F.to_json(F.array(e)), r"^\[|\]$", "")
    return F.zip_with(
        F.from_json(text, strings, STRICT_JSON_OPTIONS),
        F.from_json(spaced, strings, STRICT_JSON_OPTIONS),
        lambda e, seen: F.when(seen.startswith(" "), quoted(e)).otherwise(e),
    )


def parse_lines(
    lines: DataFrame,
    schema: T.StructType | str,
    line_col: str = "line",
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per parsed record of every non-blank line.

    ``keep`` names columns of ``lines`` carried onto each record (such as ``object_key`` and
    ``line_no``); ``position`` names an optional 0-based column for the element index within
    a top-level array.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    src = lines.where(~is_blank(line_col))
    if position:
        exploded = src.select(*keep, F.posexplode(records(line_col, schema)).alias(position, "_rec"))
        lead = [*keep, position]
    else:
        exploded = src.select(*keep, F.explode(records(line_col, schema)).alias("_rec"))
        lead = list(keep)
    return exploded.select(*lead, *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields])


def is_valid_json(line: str | Column) -> Column:
    """True when the line is exactly one complete, standard JSON value (white space around it allowed).

    The line is wrapped in brackets and must parse, with the reader's lenient extensions
    (single quotes, NaN) switched off, as an array of exactly one element kept as raw text:
    truncated text and anything after the value (``{"a":1} junk``, ``7 8``) fail, which a
    plain parse of the first value would accept. Wrapped as an object's member it must parse
    too, which a stray closing bracket prevents. Duplicate member names, allowed by the
    standard, are accepted.
    """
    wrapped = F.concat(F.lit("["), _col(line), F.lit("]"))
    parsed = F.from_json(wrapped, T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)
    member = F.from_json(
        F.concat(F.lit('{"v":'), _col(line), F.lit("}")), "v string, broken string", STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
    )
    return F.coalesce((F.size(parsed) == F.lit(1)) & member["broken"].isNull(), F.lit(False))


def array_length(line: str | Column) -> Column:
    """Element count of a top-level JSON array; NULL for anything else."""
    return F.json_array_length(_col(line))


def variant_type(v: Column) -> Column:
    """The top-level type name of a variant (``OBJECT``, ``ARRAY``, ``STRING``, ...)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def member_is_nonempty_string(text: Column, name: str) -> Column:
    """True when the JSON object ``text`` has member ``name`` holding a non-empty JSON string.

    Only that member is built, so the object may repeat other names or be of any size.
    """
    m = F.from_json(text, f"{name} variant", STRICT_JSON_OPTIONS)[name]
    return (
        m.isNotNull()
        & (variant_type(m) == F.lit("STRING"))
        & (F.length(F.try_variant_get(m, "$", "string")) > 0)
    )


def id_text(line: str | Column) -> Column:
    """Array of ``id`` members of every record of a line, as text (numbers keep their JSON text)."""
    schema = T.StructType([T.StructField("id", T.StringType())])
    return F.transform(records(line, schema), lambda r: r.getField("id"))
