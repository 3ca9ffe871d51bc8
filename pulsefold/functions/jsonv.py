"""JSON values as Spark VARIANT columns.

Stored reading values are JSON text.  These helpers parse them once into a
VARIANT and answer the questions the metric code asks of a value: which kind
of JSON it is, whether it is "truthy", and what number it holds.  Everything
is a built-in expression, so no value leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_value(text) -> Column:
    """Parse JSON text; a JSON string holding JSON text is parsed a second time.

    Null when the text is null or is not valid JSON (at either level).
    """
    v = F.try_parse_json(_c(text))
    inner = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_parse_json(inner)).otherwise(v)


def json_readable(text) -> Column:
    """True when the text is null or parses (and, if a JSON string, re-parses)."""
    t = _c(text)
    v = F.try_parse_json(t)
    inner_ok = F.try_parse_json(F.try_variant_get(v, "$", "string")).isNotNull()
    return t.isNull() | (
        v.isNotNull() & F.when(F.schema_of_variant(v) == F.lit("STRING"), inner_ok).otherwise(F.lit(True))
    )


def kind(v) -> Column:
    """Python-style kind of a variant: int, float, bool, str, dict, list, none.

    Null for SQL null.  Whole JSON numbers are ``int``.
    """
    s = F.schema_of_variant(_c(v))
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("dict"))
        .when(s.startswith("ARRAY"), F.lit("list"))
        .when(s == "STRING", F.lit("str"))
        .when(s == "BOOLEAN", F.lit("bool"))
        .when(s == "VOID", F.lit("none"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("int"))
        .otherwise(F.lit("float"))
    )


def get(v, key: str) -> Column:
    """Value under an object key, as a variant.

    SQL null when the key is absent (or ``v`` is not an object); a variant
    JSON null when the key holds null.
    """
    escaped = key.replace("'", "\\'")
    return F.try_variant_get(_c(v), f"$['{escaped}']", "variant")


def fields(v) -> Column:
    """The fields of an object as a map, null for anything else.

    Looking for a key that isn't there costs far more in a variant than in a map, so
    where several keys are tried, one map serves them all.
    """
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def has_key(v, key: str) -> Column:
    return get(v, key).isNotNull()


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(_c(v)).startswith("OBJECT"), F.lit(False))


def number(v) -> Column:
    """The number a value holds, as Python's float() reads it.

    JSON numbers, booleans (1.0 / 0.0) and decimal text convert; null, objects,
    arrays and other text give null, also text that only Java reads as a number
    ("12d") and names of non-finite values ("NaN").
    """
    text = F.try_variant_get(_c(v), "$", "string")
    return F.when(~text.rlike(r"(?i)[0-9.][df]\s*$|nan|inf|0x"), F.try_variant_get(_c(v), "$", "double"))


def integer(v) -> Column:
    """The value as Python's int() reads it: numbers truncate, text must be whole."""
    return F.try_variant_get(_c(v), "$", "bigint")


def truthy(v) -> Column:
    """Python truthiness of a JSON value: null, 0, false and empty values are false."""
    x = _c(v)
    k = F.schema_of_variant(x)
    return F.coalesce(
        F.when(x.isNull() | F.is_variant_null(x), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(k == "STRING", F.length(F.try_variant_get(x, "$", "string")) > 0)
        .when(k == "OBJECT<>", F.lit(False))
        .when(k == "ARRAY<VOID>", F.size(F.try_variant_get(x, "$", "array<variant>")) > 0)
        .when(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(True))
        .otherwise(F.try_variant_get(x, "$", "double") != 0),
        F.lit(False),
    )


def first_truthy(v, keys: list[str], guards: dict[str, Column] | None = None) -> Column:
    """Name of the first key (in the given order) whose value is truthy.

    ``guards`` adds a condition to a key: the key only counts when it holds.
    Null when no key qualifies.
    """
    guards = guards or {}
    expr = None
    for key in keys:
        cond = truthy(get(v, key))
        if key in guards:
            cond = cond & guards[key]
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def select_key(v, chosen, keys: list[str]) -> Column:
    """The value under the key named by column ``chosen`` (one of ``keys``)."""
    expr = None
    for key in keys:
        cond = chosen == F.lit(key)
        expr = F.when(cond, get(v, key)) if expr is None else expr.when(cond, get(v, key))
    return expr


def ordered_object(text) -> Column:
    """JSON object text as ``map<string,variant>`` keeping document key order.

    A JSON string holding an object is read through its content.  Null for
    anything that is not an object.
    """
    t = _c(text)
    v = F.try_parse_json(t)
    inner = F.try_variant_get(v, "$", "string")
    source = F.when(F.schema_of_variant(v) == F.lit("STRING"), inner).otherwise(t)
    return F.from_json(source, "map<string,variant>")


def canonical(text) -> Column:
    """JSON text written in one way: keys in order, numbers without needless digits; other text as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(_c(text))), _c(text))


def same_json(a, b) -> Column:
    """Whether two texts hold the same JSON, or are equal if they are no JSON; null only equals null."""
    return _c(a).eqNullSafe(_c(b)) | canonical(a).eqNullSafe(canonical(b))


def to_json_text(v) -> Column:
    """JSON text of a variant, SQL null for SQL null."""
    return F.to_json(_c(v))
