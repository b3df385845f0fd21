"""Fields of landed search documents, read through Spark's VARIANT type.

A landed document is JSON text: {"search_keyword", "search_location",
"response": {"count", "results": [posting, ...], ...}}.  Parsing it once into
a VARIANT keeps every field, known or not, and lets each field be read with
its own cast: a numeric id reads as its digits, a quoted salary as a number,
an explicit ``"company": null`` as NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(content: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is not one valid JSON value.

    The parser ignores what follows the first value, so the text is read as the first
    element of an array with one more: text after it then breaks the array or adds elements.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), content, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(values) == 2, F.get(values, F.lit(0)))


def looks_like_object(content: Column) -> Column:
    """The text starts with '{' after white space, i.e. parses to an object if it parses."""
    return content.rlike(r"^\s*\{")


def field(doc: Column, path: str, type_: str = "string") -> Column:
    """Value at a JSON path cast to a Spark type; NULL when missing, null or not castable."""
    return F.try_variant_get(doc, path, type_)


def number(doc: Column, path: str) -> Column:
    """A JSON number, or text that holds one, as DOUBLE; NULL for anything else, booleans included."""
    text = F.trim(field(doc, path))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def is_number(doc: Column, path: str) -> Column:
    """The value at a JSON path is a number, not text that holds one."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant")).rlike("^(BIGINT|DOUBLE|DECIMAL)")


def is_text(doc: Column, path: str) -> Column:
    """The value at a JSON path is a string."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant")) == "STRING"


def results_array(doc: Column) -> Column:
    """response.results as ARRAY<VARIANT>; NULL unless it is a JSON array."""
    return F.try_variant_get(doc, "$.response.results", "array<variant>")
