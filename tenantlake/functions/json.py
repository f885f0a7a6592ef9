"""JSON helpers built on Spark's variant type.

``try_parse_json`` ignores whatever follows the first value of a text. Texts are
therefore parsed as the first element of an array that ends with a marker: only
if the text is exactly one value is the marker the second element. The marker is a
digest of the text, which the text itself can't hold.

A variant keeps a number's value but not how it was written (``1.50``, ``1e2``);
``written_numbers`` keeps that too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_BLANKS = " \t\n\r"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when it is not exactly one valid JSON
    value."""
    marker = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    alone = F.try_variant_get(wrapped, "$[1]", "string") == marker
    # Unlike a CASE, this always evaluates both uses of ``wrapped``, so Spark parses once.
    return F.get(F.array(F.try_variant_get(wrapped, "$[0]", "variant")), F.when(alone, F.lit(0)))


# Numbers that a variant may print in another way, and a number after anything but
# numbers: strings are passed over whole.
_REWRITTEN = r"[0-9][.eE]|-0|[0-9]{19}"
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def written_numbers(text: Column) -> Column:
    """``text`` as a variant whose numbers are strings, as written, after a control
    character that tells them from other strings (see ``as_text``). NULL where no
    number needs it."""
    marked = F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')
    return F.when(text.rlike(_REWRITTEN), F.try_parse_json(marked))


def as_text(value: Column) -> Column:
    """A variant as text: strings unquoted, everything else as JSON."""
    string = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.coalesce(F.ltrim(string, F.lit("\x01")), F.regexp_replace(F.to_json(value), r'"\\u0001([^"]*)"', "$1"))


def is_object(text: Column, doc: Column | None = None) -> Column:
    """True when ``text`` is exactly one syntactically valid JSON object."""
    doc = parse(text) if doc is None else doc
    return F.coalesce(doc.isNotNull() & F.ltrim(text, F.lit(JSON_BLANKS)).startswith("{"), F.lit(False))


def is_valid(text: Column, doc: Column | None = None) -> Column:
    """True when ``text`` is one syntactically valid JSON value of any kind."""
    return (parse(text) if doc is None else doc).isNotNull()


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, object or array."""
    return kind_of_schema(F.schema_of_variant(value))


def kind_of_schema(schema: Column) -> Column:
    """JSON kind of a variant whose ``schema_of_variant`` is ``schema``."""
    return (
        F.when(schema.isNull(), F.lit(None))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def string_at(doc: Column, path: str) -> Column:
    """Text of the JSON string at ``path``; NULL when absent or not a string."""
    value = field(doc, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_at(doc: Column, path: str, type_name: str = "bigint") -> Column:
    """The integral JSON number at ``path`` as ``type_name``; NULL otherwise.

    Numbers written with a fraction or exponent are not integers here, and a
    value outside the range of ``type_name`` gives NULL.
    """
    value = field(doc, path)
    return F.when(
        F.schema_of_variant(value).isin(*_INTEGER_TYPES),
        F.try_variant_get(value, "$", type_name),
    )


def is_object_at(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(F.schema_of_variant(field(doc, path)).startswith("OBJECT"), F.lit(False))
