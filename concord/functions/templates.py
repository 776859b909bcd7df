"""Filling action parameters and description templates from a violation row."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.text import column_text

_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def resolve_value(df: DataFrame, value: str) -> Column:
    """A mapping value that names a column takes that column's text (NULL as ``""``).

    Any other value is a literal.  Names are matched exactly against the
    columns of ``df``.
    """
    if value in df.columns:
        return F.coalesce(column_text(df, value), F.lit(""))
    return F.lit(value)


def parameters_json(df: DataFrame, mapping: Mapping[str, str]) -> Column:
    """Compact JSON object of resolved parameters, keys sorted."""
    if not mapping:
        return F.lit("{}")
    fields = [resolve_value(df, mapping[k]).alias(k) for k in sorted(mapping)]
    return F.to_json(F.struct(*fields))


def parameters_map(df: DataFrame, mapping: Mapping[str, str]) -> Column:
    """Resolved parameters as a ``map<string,string>``."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    parts: list[Column] = []
    for k in sorted(mapping):
        parts += [F.lit(k), resolve_value(df, mapping[k])]
    return F.create_map(*parts)


def render_template(df: DataFrame, template: str) -> Column:
    """Replace each ``{column}`` with that column's text, NULL as ``""``.

    A placeholder naming no column stays as written.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        if name in df.columns:
            pieces.append(F.coalesce(column_text(df, name), F.lit("")))
        else:
            pieces.append(F.lit(m.group(0)))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    if not pieces:
        return F.lit("")
    return F.concat(*pieces) if len(pieces) > 1 else pieces[0]
