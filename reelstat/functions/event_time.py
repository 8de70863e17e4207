"""Event-time parsing.

``received_at`` arrives as text in several layouts. Only three are trusted:

- ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction and a ``Z`` or
  ``+HH:MM`` / ``-HH:MM`` offset;
- ``yyyy-MM-dd HH:mm:ss``, read as UTC;
- ``yyyy-MM-dd``, read as midnight UTC.

Anything else (empty text, ``N/A``, impossible dates, other layouts) gives a
null instant rather than an error, so one bad record never aborts a job. The
event *date* is the date as written in the first ten characters, ignoring the
offset, and is only defined when the instant is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"

ZONED_PATTERN = f"^{_DATE}T{_TIME}(\\.[0-9]{{1,6}})?{_OFFSET}$"
NAIVE_PATTERN = f"^{_DATE} {_TIME}$"
DATE_PATTERN = f"^{_DATE}$"

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _full_match(text: Column, pattern: str) -> Column:
    # Java's ``$`` also matches before a trailing line break; rejecting line
    # breaks makes the pattern cover the whole text.
    return text.rlike(pattern) & ~text.contains("\n")


def parse_instant(text: Column) -> Column:
    """Instant of an event-time text, or null when the text is not trusted."""
    canonical = (
        F.when(_full_match(text, ZONED_PATTERN), text)
        .when(_full_match(text, NAIVE_PATTERN), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
        .when(_full_match(text, DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def written_date(text: Column, instant: Column) -> Column:
    """The calendar date written in the text, defined only when ``instant`` is."""
    return F.when(instant.isNotNull(), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_cursor(text: Column) -> Column:
    """Instant of a saved pull cursor: the zoned ISO form only, else null."""
    return F.try_to_timestamp(
        F.when(_full_match(text, ZONED_PATTERN), text), F.lit(_CANONICAL_FORMAT)
    )


def clean_double(value: Column) -> Column:
    """A double with NaN mapped to null, other values unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))
