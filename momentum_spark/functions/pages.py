"""Reading the published one-year return out of a performance page.

A page embeds ``"trailingReturns":{...,"oneYear":{"raw":<fraction>,...}}``.
The embedded text starts 17 characters after the first occurrence of
``trailingReturns`` (the word, its closing quote and colon) and runs to the
first ``}}`` at or after that point.  That text is parsed as strict JSON;
``oneYear.raw`` must be a number.  Anything else - no page, no marker, no
``}}``, invalid JSON, a missing or non-numeric ``raw`` - gives NULL and a
false ``parse_ok``.  The value stays a fraction (0.1213 means 12.13%).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "trailingReturns"
# Offset from the marker's first character to the embedded object.
OBJECT_OFFSET = 17
OBJECT_END = "}}"

_SCHEMA = T.StructType([T.StructField("oneYear", T.StructType([T.StructField("raw", T.DoubleType())]))])
# Strict JSON: single quotes, unquoted names, comments and leading zeros rejected.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}


def embedded_object(html: Column) -> Column:
    """The text of the embedded returns object, or NULL when it cannot be cut."""
    at = F.instr(html, MARKER)
    start = at + F.lit(OBJECT_OFFSET)
    end = F.call_function("locate", F.lit(OBJECT_END), html, start)
    cut = html.substr(start, end + F.lit(len(OBJECT_END)) - start)
    return F.when((at > 0) & (end > 0), cut)


def one_year_raw(html: Column) -> Column:
    """``oneYear.raw`` as a double, NULL when the page cannot be read.

    A JSON string, boolean or object in ``raw`` does not convert to a
    double, so only numbers come through.  The object is parsed as the only
    element of an array, because text after a lone object would be ignored.
    """
    only = F.concat(F.lit("["), embedded_object(html), F.lit("]"))
    parsed = F.from_json(only, T.ArrayType(_SCHEMA), _JSON_OPTIONS)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)).getField("oneYear").getField("raw"))
