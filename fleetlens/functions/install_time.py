"""Install-time text from the inventory agent, as built-in column expressions.

Agents report install times like ``10/26/17 12:10:44 PM CEST``: a US-style
12-hour local time followed by a zone abbreviation. Two readings exist:

* lenient (:func:`parse_install_time`): the zone word maps to a fixed UTC
  offset, and anything unreadable becomes null with a reason;
* strict (:func:`wall_clock_install_time`): the zone word is dropped
  unchecked and the local wall-clock time is kept; unreadable text is flagged.

Everything stays inside Spark's JVM expressions (no Python UDF), so parsing
runs in whole-stage code generation over the exploded package entries.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone abbreviations and their fixed UTC offsets in hours, the same all year
# (CET stays +1 in summer; BST is British Summer Time).
ZONE_OFFSET_HOURS = {"CET": 1, "CEST": 2, "UTC": 0, "GMT": 0, "BST": 1, "EST": -5, "EDT": -4}

# month/day/two-digit-year hour:minute:second AM|PM; fields may be unpadded and
# each single space of the layout may be a run of spaces. Ranges are checked below.
DATETIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) +([AaPp][Mm])\z"
)

REASON_UNKNOWN_ZONE = "unknown_zone"
REASON_BAD_DATETIME = "bad_datetime"


def _offset_text(hours: int) -> str:
    return f"{'+' if hours >= 0 else '-'}{abs(hours):02d}:00"


def _zone_offsets(zone_offsets: dict[str, int] | None) -> Column:
    offsets = ZONE_OFFSET_HOURS if zone_offsets is None else zone_offsets
    return F.create_map(*chain.from_iterable(
        (F.lit(zone.upper()), F.lit(_offset_text(hours))) for zone, hours in offsets.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``.

    Column expressions are trees: a sub-expression referenced twice is
    evaluated twice, and the field-by-field parse below references its pieces
    many times over. Binding a piece to a lambda variable (a one-element
    ``transform``) evaluates it once; on exploded package entries this is an
    order of magnitude faster than the expanded tree.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _fields(head: Column) -> Column:
    """The layout's fields as text (month, day, year, hour, minute, second, AM|PM), null if malformed.

    One regular-expression match validates the layout; one split cuts it.
    """
    return F.when(head.rlike(DATETIME_PATTERN), F.split(head, "[/: ]+"))


def _timestamp(parts: Column, offset: Column | None) -> Column:
    """The date-time the fields name: at ``offset`` as an instant, or as wall-clock time.

    Null for impossible values (month 13, hour 0 or 13, second 60, 30 February).
    """
    def field(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1)).try_cast("int")

    month, day, year2, hour12, minute, second = (field(i) for i in range(6))
    year = F.when(year2 >= 69, year2 + 1900).otherwise(year2 + 2000)
    hour = (hour12 % 12) + F.when(F.upper(F.try_element_at(parts, F.lit(7))) == "PM", 12).otherwise(0)
    valid = (parts.isNotNull() & month.between(1, 12) & hour12.between(1, 12)
             & (minute <= 59) & (second <= 59))
    if offset is None:
        made = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    else:
        made = F.try_make_timestamp(year, month, day, hour, minute, second, offset)
    return F.when(valid, made)


def _head(raw: Column) -> Column:
    """Text before the last space (meaningful only when there is one)."""
    zone = F.substring_index(raw, " ", -1)
    return raw.substr(F.lit(1), F.length(raw) - F.length(zone) - F.lit(1))


def parse_install_time(raw: Column, zone_offsets: dict[str, int] | None = None) -> Column:
    """Lenient reading: a struct ``(utc TIMESTAMP, reason STRING)``.

    Null, empty or space-free text gives null without a reason. Otherwise the
    text is split at its last space; an unknown zone word (upper-cased) gives
    reason ``unknown_zone`` before the date is looked at; an unreadable or
    impossible date gives ``bad_datetime``. ``utc`` is the local time minus the
    zone's fixed offset.
    """
    offsets = _zone_offsets(zone_offsets)

    def from_raw(r: Column) -> Column:
        readable = r.isNotNull() & (r != "") & r.contains(" ")
        pieces = F.struct(
            readable.alias("readable"),
            F.try_element_at(offsets, F.upper(F.substring_index(r, " ", -1))).alias("offset"),
            _fields(_head(r)).alias("parts"))

        def from_pieces(p: Column) -> Column:
            def result(utc: Column) -> Column:
                reason = (F.when(~p["readable"], F.lit(None).cast("string"))
                          .when(p["offset"].isNull(), F.lit(REASON_UNKNOWN_ZONE))
                          .when(utc.isNull(), F.lit(REASON_BAD_DATETIME)))
                return F.struct(F.when(p["readable"] & p["offset"].isNotNull(), utc).alias("utc"),
                                reason.alias("reason"))
            return _let(_timestamp(p["parts"], p["offset"]), result)

        return _let(pieces, from_pieces)

    return _let(raw, from_raw)


def install_time_utc(raw: Column, zone_offsets: dict[str, int] | None = None) -> Column:
    """UTC instant of an install-time text, or null when it cannot be read."""
    return parse_install_time(raw, zone_offsets)["utc"]


def install_time_reason(raw: Column, zone_offsets: dict[str, int] | None = None) -> Column:
    """``unknown_zone``, ``bad_datetime`` or null (readable, or nothing to read)."""
    return parse_install_time(raw, zone_offsets)["reason"]


def wall_clock_install_time(raw: Column) -> Column:
    """Strict reading: a struct ``(wall_clock TIMESTAMP_NTZ, ok BOOLEAN)``.

    Empty text is null and fine. Otherwise everything from the last space on is
    dropped unchecked (text without a space fails) and the rest must be a valid
    local date-time. The zone is never applied.
    """
    def from_raw(r: Column) -> Column:
        def result(local: Column) -> Column:
            has_space = r.contains(" ")
            ok = (F.when(r.isNull(), F.lit(None).cast("boolean")).when(r == "", F.lit(True))
                  .otherwise(has_space & local.isNotNull()))
            return F.struct(F.when((r != "") & has_space, local).alias("wall_clock"), ok.alias("ok"))
        return _let(_fields(_head(r)), lambda parts: _let(_timestamp(parts, None), result))

    return _let(raw, from_raw)
