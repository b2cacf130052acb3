"""Text time parsing.

Landing tables store times as ISO-8601 UTC text: ``2026-03-01T12:00:00+00:00``,
``2026-03-01T12:00:00Z`` or ``2026-03-01 12:00:00`` (no zone means UTC).
Anything else parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_utc(col: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp instant; unparseable text -> NULL.

    Only the documented shapes are accepted (a date alone is not a time).
    Text without a zone is read as UTC regardless of the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.regexp_replace(c, " ", "T")
    zoned = F.when(c.rlike(_ZONED), F.regexp_replace(iso, "Z$", "+00:00"))
    local = F.when(c.rlike(_LOCAL), F.concat(iso, F.lit("+00:00")))
    text = F.coalesce(zoned, local)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def utc_now_text() -> Column:
    """The current instant as ISO-8601 UTC text with an explicit offset."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


# The same parsing in DuckDB SQL (``{t}`` is the text column), used by the
# SQL statements that state expected results in the tests.
SQL_PARSE_UTC = """(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
    THEN try_cast(regexp_replace(CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} ELSE {t} || '+00:00' END,
                                 'Z$', '+00:00') AS TIMESTAMPTZ) END)"""
