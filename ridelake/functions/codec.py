"""Column expressions for the message envelope.

A ride line is sent as ``JSON(JSON(line + "\\n"))`` in UTF-8: the line with its
newline as a JSON string literal, and that literal again as a JSON string
literal. Both directions stay inside Spark's JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string_literal(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes included.

    ``to_json`` only serialises containers, so the text is wrapped in a
    one-element array and the two brackets are trimmed off again; the literal
    itself starts and ends with a quote, so no other character is trimmed.
    """
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def encode_line(line: Column) -> Column:
    """UTF-8 bytes of the line plus a newline, JSON-encoded twice."""
    once = json_string_literal(F.concat(line, F.lit("\n")))
    return F.encode(json_string_literal(once), "UTF-8")


# One JSON string literal and nothing else, JSON white space allowed around it.
# Possessive quantifiers keep the match linear and free of backtracking.
JSON_STRING_LITERAL = (
    r'^[\t\n\r ]*+"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"[\t\n\r ]*+\z'
)


# The payload of a line of printable ASCII without quotes or backslashes: the line stands in it as it is.
PLAIN_PAYLOAD = r'^"\\"[ !#-\[\]-~]*+\\\\n\\""\z'


def plain_line(text: Column) -> Column:
    """The line in a payload that has nothing to unescape but its newline, NULL for any other payload."""
    return F.when(text.rlike(PLAIN_PAYLOAD), text.substr(F.lit(4), F.length(text) - 9))


def json_string_content(text: Column) -> Column:
    """Content of ``text`` when it is exactly one JSON string literal, else NULL.

    The text must match the JSON string grammar in full, so trailing data,
    cut-off literals and non-string JSON values give NULL; the escapes are
    then resolved by Spark's JSON parser.
    """
    return F.when(text.rlike(JSON_STRING_LITERAL), F.variant_get(F.try_parse_json(text), "$", "string"))


def strip_one_newline(text: Column) -> Column:
    """``text`` without one trailing ``\\n``; a ``\\r`` before it stays."""
    return F.when(text.endswith(F.lit("\n")), text.substr(F.lit(1), F.length(text) - 1)).otherwise(
        text
    )


def decode_steps(value_text: str, line: str) -> list[tuple[str, Column]]:
    """The decoding of column ``value_text`` into column ``line`` as named steps.

    The payload text must be a JSON string literal whose content is again a
    JSON string literal; the line is the inner content minus one trailing
    newline, and anything else decodes to NULL. Each step reads the column the
    previous one made, so when the steps are applied as successive
    projections every stage is evaluated once per row. Most ride lines are
    plain text and are cut out of the payload; only the others are parsed.
    """
    plain, outer, inner = f"_{line}_plain", f"_{line}_outer", f"_{line}_inner"
    return [
        (plain, plain_line(F.col(value_text))),
        (outer, F.when(F.col(plain).isNull(), json_string_content(F.col(value_text)))),
        (inner, json_string_content(F.col(outer))),
        (line, F.coalesce(F.col(plain), strip_one_newline(F.col(inner)))),
    ]
