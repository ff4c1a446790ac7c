"""Column expressions over staged JSON records.

A staged line is one JSON object. Two lines carry the same record when their JSON values are
equal, whatever their key order, white space or escaping. Spark's variant type gives that for
free: ``to_json(parse_json(line))`` prints object keys sorted, without white space and with
escapes decoded, so equal values print as equal text. That text is the *canonical record*, and
all deduplication, grouping and comparison in this library runs on it, JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(line: Column | str) -> Column:
    """The line as a variant, or null when it is not JSON."""
    return F.try_parse_json(line)


def canonical(value: Column) -> Column:
    """Canonical JSON text of a variant (keys sorted, no white space, escapes decoded)."""
    return F.to_json(value)


def is_object_text(canon: Column) -> Column:
    """True when canonical text is a JSON object (canonical text has no leading white space)."""
    return canon.startswith("{")


# What the variant type reads as a double, which prints in another form than the same whole or decimal number:
# a number with an exponent, or one of more than 38 digits.
_DOUBLE = r"[:,\[ \t\n\x0B\f\r]-?(?:[0-9][0-9.]*+[eE]|[0-9.]{39})"
# Canonical text in pieces: strings, numbers, and what stands between them.
_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
_END = "end of staged line"


def _plain_number(number: Column) -> Column:
    """A number's text without exponent and without zeros that say nothing."""
    part = lambda pattern: F.regexp_extract(number, pattern, 1)
    whole, fraction = part(r"^-?(\d+)"), part(r"\.(\d+)")
    point = F.length(whole) + F.coalesce(part(r"[eE]([+-]?\d+)$").try_cast("int"), F.lit(0))
    digits = F.concat(whole, fraction)
    before = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0"))).otherwise("0")
    after = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(F.concat(F.repeat(F.lit("0"), -point), digits))
    after = F.regexp_replace(F.concat(F.lit("."), after), r"\.?0*$", "")
    text = F.concat(F.regexp_replace(before, "^0+(?=.)", ""), after)
    return F.when(number.startswith("-") & (text != "0"), F.concat(F.lit("-"), text)).otherwise(text)


def _plain_numbers(canon: Column) -> Column:
    """Canonical text with every number in plain decimal, so that ``1e2`` and ``100`` are one value."""
    pieces = F.regexp_extract_all(canon, F.lit(_PIECES), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.rlike("^-?[0-9]"), _plain_number(p)).otherwise(p)), "")


def with_record_and_key(df: DataFrame, line: str = "line", where: Column | None = None) -> DataFrame:
    """Add ``record`` (canonical JSON object text) and ``id`` (its merge key) from a line column.

    Each line is parsed once, and searched for doubles once: both results are columns of their own,
    used by the canonical text and the key, so the optimizer keeps one parse per row rather than
    inlining it into every use. Without ``where`` a line that is not one JSON object gets a null record and key;
    with it, such a line fails the job, the message naming the line by ``where``.

    The parser stops after the first value, whatever follows it. So the line is parsed as the first of
    two values in a list, and counts only if the other one comes next.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(f',"{_END}"]')))
    ends = F.try_variant_get("_listed", "$[1]", "string") == _END
    parsed = df.withColumns({"_listed": listed, "_double": F.col(line).rlike(_DOUBLE)}).withColumn("_value", F.when(ends, F.try_variant_get("_listed", "$[0]", "variant")))
    parsed = parsed.withColumn("_text", canonical(F.col("_value")))
    is_object = F.col("_text").isNotNull() & is_object_text(F.col("_text"))
    text = F.when(F.col("_double"), _plain_numbers(F.col("_text"))).otherwise(F.col("_text"))
    if where is None:
        record = F.when(is_object, text)
    else:
        record = F.when(is_object, text).otherwise(
            F.raise_error(F.concat(F.lit("staged line is not a JSON object: "), where)))
    key = key_of_variant(F.col("_value"))
    is_double = F.col("_double") & (F.schema_of_variant(F.try_variant_get("_value", "$.id", "variant")) == "DOUBLE")
    key = F.when(is_double, _plain_number(key)).otherwise(key)
    return parsed.withColumn("record", record).withColumn("id", F.when(is_object, key)).drop("_listed", "_double", "_value", "_text")


def record_key(record: Column | str) -> Column:
    """The merge key: the record's ``id`` field as text, null when missing or JSON null.

    The field name is case-sensitive. Numbers print in plain decimal, so the number 7 and the
    text "7" give the same key; text keeps its case and white space.
    """
    return F.try_variant_get(parse(record), "$.id", "string")


def key_of_variant(value: Column) -> Column:
    """As :func:`record_key`, for a record already parsed to a variant."""
    return F.try_variant_get(value, "$.id", "string")


def field_text(record: Column | str, path: str) -> Column:
    """A field of a record as text, by a variant path such as ``$.extension.id``."""
    return F.try_variant_get(parse(record), path, "string")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
