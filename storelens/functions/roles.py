"""Column roles: which column of a table plays date, measure, region, category and item.

Roles are bound from the schema alone (names and types), so binding never scans data.
The first rule that matches wins; explicit arguments to an operator override roles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storelens.functions.numeric import NUMERIC_TYPES


def normal_name(name: str) -> str:
    """Lower-case, trimmed, spaces and dashes turned into underscores."""
    return re.sub(r"[\s\-]+", "_", name.strip().lower())


def name_tokens(name: str) -> list[str]:
    return [t for t in re.split(r"[^a-z0-9]+", name.lower()) if t]


@dataclass(frozen=True)
class Roles:
    date: str | None
    date_is_text: bool
    measure: str | None
    region: str | None
    category: str | None
    item: str | None
    profit: str | None


def _is_numeric(f: T.StructField) -> bool:
    return isinstance(f.dataType, NUMERIC_TYPES)


def _is_text(f: T.StructField) -> bool:
    return isinstance(f.dataType, T.StringType)


def _is_datetime(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))


def _first(fields, pred):
    for f in fields:
        if pred(f):
            return f.name
    return None


def dashboard_roles(df: DataFrame) -> Roles:
    """Dashboard binding rules over the table's schema."""
    fields = df.schema.fields
    norm = {f.name: normal_name(f.name) for f in fields}

    date = _first(fields, lambda f: norm[f.name] == "order_date")
    date_is_text = bool(date) and _is_text(df.schema[date])
    if date is None:
        date = _first(fields, _is_datetime)
        date_is_text = False
    if date is None:
        date = _first(fields, lambda f: _is_text(f) and "date" in norm[f.name])
        date_is_text = date is not None

    measure = None
    for wanted in ("sales", "revenue", "amount", "total", "profit", "quantity"):
        measure = _first(fields, lambda f, w=wanted: _is_numeric(f) and norm[f.name] == w)
        if measure:
            break
    measure = measure or _first(fields, _is_numeric)

    region = _first(fields, lambda f: norm[f.name] == "region") or _first(
        fields, lambda f: any(k in norm[f.name] for k in ("region", "state", "country", "location",
                                                           "city", "market")))
    category = _first(fields, lambda f: norm[f.name] == "category") or _first(
        fields, lambda f: any(k in norm[f.name] for k in ("category", "segment", "type", "severity",
                                                           "group", "class")))
    item = None
    for wanted in ("product_name", "product", "item", "name"):
        item = _first(fields, lambda f, w=wanted: norm[f.name] == w)
        if item:
            break
    item = item or _first(fields, lambda f: _is_text(f) and any(
        k in norm[f.name] for k in ("product", "item", "name", "description", "authority", "model")))
    item = item or _first(fields, _is_text)
    profit = _first(fields, lambda f: _is_numeric(f) and norm[f.name] == "profit")
    return Roles(date, date_is_text, measure, region, category, item, profit)
