"""Column expressions that read message bodies.

All of these run inside the JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object (surrounding blanks allowed).

    ``json_object_keys`` alone stops after the first object, so trailing text
    such as ``{"a": 1} junk`` would pass.  The body is therefore put into an array
    before a second element: only if it is one whole value are there two.  Both
    functions accept single quotes and raw line breaks in strings, which JSON
    forbids, so the body must also pass a strict parse.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(",0]"))
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}
    valid = F.from_json(body, "_any string, _corrupt string", strict)["_corrupt"].isNull()
    return F.coalesce(
        (F.json_array_length(wrapped) == 2) & F.json_object_keys(body).isNotNull() & valid, F.lit(False)
    )


def json_keys(body: Column) -> Column:
    """Top-level key names of a JSON object body, or null if it is not one."""
    return F.when(is_json_object(body), F.json_object_keys(body))


def json_fields(body: Column, ddl_schema: str) -> Column:
    """Typed top-level fields of a JSON object body.

    A key that is missing, null or of a type that does not convert gives a
    null field; a body that is not one JSON object gives null fields
    throughout.  Keys match case-sensitively.
    """
    return F.when(is_json_object(body), F.from_json(body, ddl_schema))


def strict_json(body: Column) -> Column:
    """A JSON object body as a variant, which keeps the types of the text; null if it is not one."""
    return F.try_parse_json(F.when(is_json_object(body), body))


def field_type(parsed: Column, name: str) -> Column:
    """``integer``, ``number``, ``string`` or another type of a top-level field of ``strict_json``; null if absent."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    return (
        F.when(kind == "BIGINT", "integer").when((kind == "DOUBLE") | kind.startswith("DECIMAL"), "number").otherwise(F.lower(kind))
    )


def bracket_fields(body: Column, n_leading: int) -> Column:
    """Split ``[f1,...,fn,rest]`` at its first ``n_leading`` commas.

    Returns an array of ``n_leading + 1`` strings (the last keeps its
    commas), or null when the body is not bracketed or has too few commas.
    """
    bracketed = body.startswith("[") & body.endswith("]") & (F.length(body) >= 2)
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    parts = F.split(inner, ",", n_leading + 1)
    return F.when(bracketed & (F.size(parts) == n_leading + 1), parts)


# A relayed body wraps a whole envelope: [content,correlationId,jmsType,messageId,destination].
# The last four commas delimit the headers, so the content may itself hold commas.
WRAPPED_ENVELOPE = r"(?s)^\[(.*),([^,]*),([^,]*),(ID:[^,]*),((?:queue|topic)://[^,]*)\]\z"


def unwrap_once(body: Column) -> Column:
    """The content inside a relayed envelope body, or null if ``body`` is not one."""
    return F.when(body.rlike(WRAPPED_ENVELOPE), F.regexp_extract(body, WRAPPED_ENVELOPE, 1))
