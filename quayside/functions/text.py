"""Text expressions shared by exports, posts and staged-order checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag or mention: the marker followed by a maximal run of ASCII word characters.
HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"

# Amount text accepted when reading staged order money: optional minus,
# digits, optionally a point and one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def money_text(amount: Column) -> Column:
    """Render a 2-place amount the way a float prints: 297.80 -> '297.8', 1159.00 -> '1159.0'.

    The decimal-to-string cast never uses exponent form, so large amounts stay
    plain; removing one trailing zero gives the float-style text.
    """
    return F.regexp_replace(amount.cast("decimal(18,2)").cast("string"), "0$", "")


def join_tags(tags: Column) -> Column:
    """Tags in stored order joined by ', '; null elements are skipped, an empty list gives ''."""
    return F.array_join(tags, ", ")


def file_stem(path: Column) -> Column:
    """A file name without its final '.extension'."""
    return F.regexp_replace(path, r"\.[^./]*$", "")


def file_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_amount(text: Column) -> Column:
    """Trimmed money text as decimal(18,2), or null when it is not a plain amount or does not fit."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast("decimal(18,2)"))


def read_bigint(text: Column) -> Column:
    """Trimmed ASCII digits as bigint, or null when not only digits or out of range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def hashtags(content: Column) -> Column:
    """Distinct lower-cased hashtags written in a text, without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(content, F.lit(HASHTAG_PATTERN), 1), F.lower))


def mentions(content: Column) -> Column:
    """Distinct lower-cased @handles written in a text, without '@'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(content, F.lit(MENTION_PATTERN), 1), F.lower))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def capitalize(text: Column) -> Column:
    """First character upper case and the rest lower case (one word, unlike initcap)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(text.substr(F.lit(2), F.length(text))))


def parse_local_time(text: Column) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' as a naive local time; any other form or impossible date is null.

    The shape is checked first and the value is cast straight to timestamp_ntz,
    so no time zone (and no daylight-saving gap) is involved.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def file_hour(source_file: Column) -> Column:
    """The hour stamped as 'social_media_yyyy-MM-dd_HH' in a post file name, as a naive time."""
    stamp = F.regexp_extract(source_file, r"social_media_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})", 0)
    day = F.regexp_extract(source_file, r"social_media_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})", 1)
    hour = F.regexp_extract(source_file, r"social_media_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})", 2)
    return F.when(stamp != "", parse_local_time(F.concat(day, F.lit(" "), hour, F.lit(":00:00"))))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def as_instant(local: Column) -> Column:
    """A naive local time as a TIMESTAMP at the same wall-clock reading in UTC (for watermarks and windows).

    Goes through epoch microseconds, so no session time zone or daylight-saving gap is involved.
    """
    return F.timestamp_micros(ntz_micros(local))


def as_local(instant: Column) -> Column:
    """The inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
