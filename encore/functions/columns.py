"""Column expressions for cleaning API values.

All are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM. Each takes and returns :class:`pyspark.sql.Column`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator used to pack the secondary values of a multi-valued attribute into one text.
PACK_SEPARATOR = ", "

#: Date, time and zone of a whole ISO-8601 text: an optional fraction, then Z, +HH, +HHMM or +HH:MM.
_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
_RELEASE_DATE = r"^\d{4}(-\d{2}(-\d{2})?)?$"


def first_and_others(values: Column) -> tuple[Column, Column]:
    """Split a list into its first element and the rest packed as text.

    ``[a, b, c]`` gives ``(a, "b, c")``; ``[a]``, ``[]`` and NULL give ``(a | NULL, NULL)``.
    NULL elements after the first are skipped; a rest with no non-NULL value is NULL.
    """
    first = F.get(values, 0)
    rest = F.filter(F.slice(values, 2, F.greatest(F.size(values), F.lit(1))),
                    lambda v: v.isNotNull())
    others = F.when(F.size(rest) > 0, F.array_join(rest, PACK_SEPARATOR))
    return first, others


def artist_credits(artists: Column) -> dict[str, Column]:
    """Primary artist and packed secondary credits from a track's credit list."""
    name, name_others = first_and_others(artists.getField("name"))
    ident, id_others = first_and_others(artists.getField("id"))
    return {
        "artist_name": name,
        "artist_name_others": name_others,
        "artist_id": ident,
        "artist_id_others": id_others,
    }


def genre_columns(genres: Column) -> dict[str, Column]:
    """``artist_genre`` (first genre) and ``artist_genre_others`` (the rest, packed)."""
    first, others = first_and_others(genres)
    return {"artist_genre": first, "artist_genre_others": others}


def release_year(release_date: Column) -> Column:
    """Year of a valid ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` date above year 0, else NULL.

    ``1999-13-01``, ``0000``, empty text and free text give NULL.
    """
    year = F.year(release_date.try_cast("date"))
    return F.when(release_date.rlike(_RELEASE_DATE) & (year > 0), year).cast("int")


def wall_clock(text: Column) -> Column:
    """The written date and time of an ISO-8601 text, fraction and zone dropped.

    ``2020-10-11T17:06:59.987Z`` and ``2020-10-11T17:06:59+02:00`` both give
    ``2020-10-11 17:06:59``. Text that is anything else, or goes on after it, gives NULL. The result is
    a ``timestamp_ntz`` and does not depend on the session time zone.
    """
    date = F.regexp_extract(text, _INSTANT, 1)
    time = F.regexp_extract(text, _INSTANT, 2)
    stamp = F.when(date != "", F.concat(date, F.lit(" "), time))
    return stamp.try_cast("timestamp_ntz")


def utc_instant(text: Column) -> Column:
    """The instant of an ISO-8601 text in UTC, truncated to whole seconds.

    A trailing ``Z``, ``±HH``, ``±HHMM`` or ``±HH:MM`` is applied; text without a zone is read as UTC.
    Returns ``timestamp_ntz`` (UTC wall clock), independent of the session time zone.
    """
    zone = F.regexp_extract(text, _INSTANT, 3)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.rpad(F.regexp_replace(zone, r"[^0-9]", ""), 4, "0")
    offset_minutes = F.when(
        F.length(zone) > 1,
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")),
    ).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -offset_minutes, wall_clock(text))


def minutes(duration_ms: Column) -> Column:
    """Milliseconds to minutes as an unrounded double."""
    return duration_ms / F.lit(60000)


def packed_pieces(packed: Column) -> Column:
    """Split packed text on ``", "``; NULL and empty text give an empty list."""
    return F.when(packed.isNull() | (packed == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(packed, PACK_SEPARATOR, -1))


def genre_list(primary: Column, packed_others: Column) -> Column:
    """Every genre an artist row contributes: the primary if not NULL, then each packed piece."""
    head = F.when(primary.isNull(), F.array().cast("array<string>")).otherwise(F.array(primary))
    return F.concat(head, packed_pieces(packed_others))
