"""JSON payload functions built on Spark's VARIANT type.

``try_parse_json`` parses a body once into a binary VARIANT (null when the
text is not JSON); field access, type tests and array casts then run on the
binary form inside generated code, with no Python in the path.  Type tests use
``schema_of_variant`` on scalars only, because ``try_variant_get`` would cast
a number to a string and so cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Objects with a repeated key are still JSON (the last value wins, as in most
# parsers); Spark's VARIANT parsers reject them unless this is set.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
LONG_BODY = 20_000_000
# What ``schema_of_variant`` says of numbers, and of lists that hold numbers and nulls only.
NUMBER = r"^(BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
NUMBERS = r"^ARRAY<(VOID|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def parse(body: Column | str) -> Column:
    """The body as VARIANT, or null when it is null or not exactly one JSON value.

    The parser alone accepts text after the first value (``{} x``).  So it gets a
    list of the body and a mark made from the body's hash: only if the list holds
    just these two was the body one value.  Each body is parsed once.
    """
    text = F.col(body) if isinstance(body, str) else body
    mark = F.hex(F.xxhash64(text))
    pair = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    # The plain parser refuses strings of over 20 million characters; the general reader takes them.
    long = F.from_json(pair, "variant", {"maxStringLen": str(2**31 - 1)})
    parsed = F.coalesce(F.try_parse_json(pair), F.when(F.length(text) >= LONG_BODY, long))
    whole = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(mark) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def with_parsed(df: DataFrame, body: str, name: str) -> DataFrame:
    """``df`` with ``name``, the parsed ``body`` (see ``parse``).

    This allows repeated keys in the session and leaves them allowed: the plain parser
    notes the setting now, the one for very long strings when it runs.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    return df.withColumn(name, parse(body))


def field(v: Column, path: str) -> Column:
    """A VARIANT sub-value at a JSON path; null when absent (explicit JSON null stays a VARIANT null)."""
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null input)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """True when the value is present and is an explicit JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def string_value(v: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    sub = field(v, path)
    return F.when(is_string(sub), F.variant_get(sub, "$", "string"))


def number_value(v: Column, path: str, kind: str = "double") -> Column:
    """The value at ``path`` when it is a JSON number, else null."""
    return F.when(F.schema_of_variant(field(v, path)).rlike(NUMBER), F.try_variant_get(v, path, kind))


def number_array(v: Column, path: str, kind: str) -> Column:
    """The list at ``path`` with null for every element that isn't a JSON number."""
    checked = F.transform(F.try_variant_get(v, path, "array<variant>"), lambda x: number_value(x, "$", kind))
    return F.when(F.schema_of_variant(field(v, path)).rlike(NUMBERS), F.try_variant_get(v, path, f"array<{kind}>")).otherwise(checked)


def country_ok(v: Column) -> Column:
    """The geolocation test: top-level key ``country`` holds a non-empty string.

    No trimming: a blank string passes.  Non-objects have no such key, so the
    path lookup itself rules them out.
    """
    country = string_value(v, "$.country")
    return F.coalesce(F.length(country) >= 1, F.lit(False))


def finance_ok(v: Column) -> Column:
    """The quote-health test: ``finance`` is an object whose ``result`` is an explicit JSON null."""
    return is_object(field(v, "$.finance")) & is_json_null(field(v, "$.finance.result"))


def chart_doc(v: Column) -> Column:
    """The first element of ``chart.result`` when it is an object, else null."""
    first = field(v, "$.chart.result[0]")
    return F.when(is_object(first), first)


def json_shape(body: Column, v: Column) -> Column:
    """Classify a raw body: null_body, empty, not_json, object or other_json."""
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(F.regexp_like(body, F.lit(r"^\s*$")), F.lit("empty"))
        .when(v.isNull(), F.lit("not_json"))
        .when(is_object(v), F.lit("object"))
        .otherwise(F.lit("other_json"))
    )
