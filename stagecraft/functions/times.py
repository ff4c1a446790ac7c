"""Points in time as payload fields write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with optional seconds, fraction and zone: 2026-10-01T08:15:34.000Z
_ISO_DATE_TIME = r"^(\d{4}-\d\d-\d\d)[Tt](\d\d:\d\d)(:\d\d)?(?:[.,](\d+))?(?:([Zz])|([+-]\d\d)(?::?(\d\d))?)?$"


def iso_instant(text: Column) -> Column:
    """The point in time that an ISO 8601 date and time names, in UTC if it names no zone; else null.

    The session's time zone plays no part. A date or a time alone is not a point in time.
    """
    part = lambda i: F.regexp_extract(text, _ISO_DATE_TIME, i)
    or_else = lambda i, default: F.when(part(i) == "", default).otherwise(part(i))
    zone = F.when(part(6) == "", "Z").otherwise(F.concat(part(6), F.lit(":"), or_else(7, "00")))
    plain = F.concat(part(1), F.lit("T"), part(2), or_else(3, ":00"), F.lit("."), or_else(4, "0"), zone)
    bad_fraction = (part(3) == "") & (part(4) != "")  # a fraction of a minute is not supported
    return F.when(text.rlike(_ISO_DATE_TIME) & ~bad_fraction, plain.try_cast("timestamp"))
