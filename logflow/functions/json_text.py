"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """``text`` if all of it is one JSON value, else null.

    The JSON parser stops after the first value, so text behind it would pass.
    Put inside an array and inside an object, only a whole value still parses,
    and gives an array of one element.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.try_variant_get(items, "$[0]", "variant").isNotNull() & F.try_variant_get(items, "$[1]", "variant").isNull()
    return F.when(member.isNotNull() & single, text)
