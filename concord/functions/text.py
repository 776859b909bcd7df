"""Text forms of values and the keys used to link records across systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fraction(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))


def iso_text(ts: Column) -> Column:
    """ISO 8601 text of a UTC timestamp: ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.

    The fraction appears only when the microseconds are non-zero.  Relies on
    the session time zone being UTC.
    """
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ts), F.lit("+00:00"))


def plain_ts_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` without a zone, as profiles show it."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), _fraction(ts))


def typed_text(c: Column, dtype: T.DataType, ts_format=iso_text) -> Column:
    """A value as text: integers as digits, booleans true/false, timestamps per ``ts_format``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return ts_format(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def column_text(df: DataFrame, name: str, ts_format=iso_text) -> Column:
    """``typed_text`` of a named column of ``df``."""
    return typed_text(F.col(name), df.schema[name].dataType, ts_format)


def email_key(c: Column) -> Column:
    """Join key for emails: lower-cased, not trimmed; NULL stays NULL."""
    return F.lower(c)


def email_domain(c: Column) -> Column:
    """Second piece of the email split at every '@', case kept.

    NULL when the email is NULL or has no '@'; empty when nothing follows the
    first '@' before the next one.
    """
    return F.get(F.split(c, "@"), 1)


def normalize_for_json(df: DataFrame, columns: list[str]) -> list[Column]:
    """Columns converted so their JSON text is canonical.

    Timestamps become ISO text, dates ``YYYY-MM-DD``, decimals floats; other
    values pass through.
    """
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            out.append(typed_text(F.col(name), dtype).alias(name))
        elif isinstance(dtype, T.DecimalType):
            out.append(F.col(name).cast("double").alias(name))
        else:
            out.append(F.col(name))
    return out


def name_key(first: Column, last: Column, email: Column) -> Column:
    """Join key for people of one name at one mail domain; NULL if any part is missing."""
    return F.concat(F.lower(first), F.lit("\n"), F.lower(last), F.lit("\n"), email_domain(email))
