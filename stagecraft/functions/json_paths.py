"""Field paths of JSON objects: ``legs[].extension.id`` and the JSON kind found there.

Spark has no expression that lists every path of a semi-structured value (``schema_of_variant``
merges array elements and loses kinds), so this walk runs in Python, batched through Arrow as a
pandas UDF. It returns each line's distinct ``path<TAB>kind`` pairs; all counting and grouping
happens afterwards in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

KINDS = ("object", "array", "string", "number", "boolean", "null")


def _kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def _walk(value, path: str, out: set) -> None:
    if isinstance(value, dict):
        for name, child in value.items():
            p = f"{path}.{name}" if path else name
            out.add(f"{p}\t{_kind(child)}")
            _walk(child, p, out)
    elif isinstance(value, list):
        p = f"{path}[]"
        for child in value:
            out.add(f"{p}\t{_kind(child)}")
            _walk(child, p, out)


def line_paths(line: str | None) -> list[str] | None:
    """Distinct ``path<TAB>kind`` entries of one line's JSON object; None when not an object."""
    if line is None:
        return None
    try:
        value = json.loads(line)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    out: set = set()
    _walk(value, "", out)
    return sorted(out)


@F.pandas_udf(ArrayType(StringType()))
def _line_paths_udf(lines: pd.Series) -> pd.Series:
    return lines.map(line_paths)


def path_kinds(line: Column) -> Column:
    """Array of structs ``(field_path, kind)``, one per distinct path and kind in the line."""
    entries = _line_paths_udf(line)

    def split(e: Column) -> Column:
        # The kind never holds a tab, so the last tab separates it from the path.
        return F.struct(
            F.regexp_extract(e, r"(?s)^(.*)\t[a-z]+$", 1).alias("field_path"),
            F.regexp_extract(e, r"\t([a-z]+)$", 1).alias("kind"),
        )

    return F.transform(entries, split)
