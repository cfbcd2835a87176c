"""Identity and text helpers shared by the inventory and merge-request jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE = "(no date)"
PLACEHOLDER = "-"
UNAVAILABLE = "n/a"

ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def package_doc_id(uuid: Column, name: Column, version: Column, release: Column, arch: Column) -> Column:
    """Package document id: the five fields joined by ``_``, a null written as ``None``.

    Different keys can collide (``a_b`` + ``c`` equals ``a`` + ``b_c``); the
    id is kept as the stores have always written it.
    """
    return F.concat_ws("_", *[F.coalesce(c, F.lit("None")) for c in (uuid, name, version, release, arch)])


def host_name(name: Column, naam: Column) -> Column:
    """The FQDN when it is set and non-empty, else the agent's host name."""
    return F.when(name.isNotNull() & (name != ""), name).otherwise(naam)


def date_text(iso: Column) -> Column:
    """The first ten characters of an ISO timestamp as written (no zone conversion)."""
    return F.substring(iso, 1, 10)


def date_of(iso: Column) -> Column:
    """The local calendar date of an ISO timestamp as written; null if unreadable."""
    return F.try_to_date(date_text(iso), "yyyy-MM-dd")


def month_bucket(iso: Column) -> Column:
    """``YYYY-MM`` of the date as written, or ``(no date)`` for a null or empty value."""
    written = F.coalesce(F.date_format(date_of(iso), "yyyy-MM"), F.substring(iso, 1, 7))
    return F.when(iso.isNull() | (iso == ""), F.lit(NO_DATE)).otherwise(written)


def iso_instant(iso: Column) -> Column:
    """An ISO-8601 timestamp with offset as an instant; null when it is not one."""
    return F.when(iso.rlike(ISO_INSTANT_PATTERN), iso.try_cast("timestamp"))


def username(user: Column) -> Column:
    """A user struct's username, null when the struct or the name is null."""
    return user.getField("username")


def midnight_utc(day: Column) -> Column:
    """Midnight UTC of a date as an instant (independent of the session time zone)."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` for an instant, computed from epoch seconds."""
    secs = F.unix_seconds(ts)
    of_day = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("bigint").cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(of_day / 3600)), F.lit(":"), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"), two(F.pmod(of_day, F.lit(60))), F.lit("Z"))


def monday_on_or_before(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(day, "Mon"), 7)
