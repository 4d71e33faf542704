"""Typed values from parsed JSON (``variant``) elements, with the ingest's truthiness rules.

The listing API sends loosely typed values. A *falsy* value -- ``false``, ``0``, ``0.0``,
``""``, ``null``, ``[]`` or ``{}`` -- becomes NULL; any other number converts, and so does
numeric text (``"0"`` gives 0). Integer fields truncate numbers toward zero but refuse
text with a fraction (``"1.9"``). ``true``, text such as ``"oops"``, NaN and infinity do not
convert. The variant keeps JSON's own types, so ``0`` and ``"0"`` stay distinguishable and
an absent key (SQL NULL) stays distinct from an explicit ``null`` (variant null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickerflow.functions.evaluation import with_columns_once

# Decimal or exponent notation, as Python's float() reads it (no underscores, nan or inf).
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole numbers, as Python's int() reads text.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def field(element: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(element, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a variant: 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'BOOLEAN', 'VOID', 'ARRAY<..>', 'OBJECT<..>'."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_text(value: Column) -> Column:
    return kind(value) == "STRING"


def _is_number(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _readings(x: Column) -> Column:
    """A field's variant with its kind, text and double readings, each computed once."""
    v = x["v"]
    k = kind(v)
    return F.struct(
        v.alias("v"), x["whole"].alias("whole"), k.alias("k"),
        F.when(_is_number(k), F.try_variant_get(v, "$", "double")).alias("d"),
        F.when(k.isin("STRING", "BOOLEAN"), F.try_variant_get(v, "$", "string")).alias("s"),
    )


def _classes(r: Column) -> Column:
    """Truthiness and the convertible readings of one field (each evaluated once)."""
    v, k, d, s = r["v"], r["k"], r["d"], r["s"]
    number = _is_number(k)
    text = k == "STRING"
    empty_list = k.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)
    falsy = (
        v.isNull() | (k == "VOID") | ((k == "BOOLEAN") & (s == "false")) | (number & (d == 0))
        | (text & (s == "")) | empty_list | (k == "OBJECT<>")
    )
    real = (
        F.when(number, d)
        .when(text & s.rlike(NUMERIC_TEXT), _strip(s).try_cast("double"))
    )
    whole = (
        F.when(number & _finite(d), F.try_variant_get(v, "$", "bigint"))
        .when(text & s.rlike(INTEGER_TEXT), _strip(s).try_cast("bigint"))
    )
    whole_ok = (number & _finite(d)) | (text & s.rlike(INTEGER_TEXT))
    return F.struct(
        r["whole"].alias("is_whole"), v.isNotNull().alias("present"), falsy.alias("falsy"), real.alias("real"),
        whole.alias("whole"), whole_ok.alias("whole_ok"),
    )


def _convert(c: Column) -> Column:
    """Value (as double and as whole number), bad and overflow flags of one field."""
    truthy = ~c["falsy"]
    real_ok = _finite(c["real"])
    convertible = F.when(c["is_whole"], c["whole_ok"]).otherwise(real_ok)
    return F.struct(
        F.when(truthy & real_ok, c["real"]).alias("real"),
        F.when(truthy, c["whole"]).alias("whole"),
        (truthy & ~convertible).alias("bad"),
        (truthy & c["is_whole"] & convertible & c["whole"].isNull()).alias("beyond"),
        c["present"].alias("present"),
    )


def coerce_fields(df: DataFrame, element: str, fields: list[tuple[str, str, str | None]]) -> DataFrame:
    """Convert JSON fields of ``element`` by the truthiness rules, one column per field.

    ``fields`` holds (output name, JSON key, integer SQL type or None for a double).
    Adds ``<name>`` (the value), ``<name>__bad`` (a present value that does not convert),
    ``<name>__ovf`` (a whole number beyond its integer type) and ``<name>__present``
    (the key exists, possibly with an explicit null). The conversion runs as
    chained ``transform`` steps over the array of fields: its logic exists once, not once
    per field, and each step evaluates its intermediate values once.
    """
    el = F.col(element)
    items = F.array(*[
        F.struct(field(el, key).alias("v"), F.lit(int_type is not None).alias("whole"))
        for _, key, int_type in fields
    ])
    steps = F.transform(F.transform(F.transform(items, _readings), _classes), _convert)
    df = with_columns_once(df, {"_coerced": steps})
    out = []
    for i, (name, _, int_type) in enumerate(fields):
        c = f"_coerced[{i}]"
        if int_type is None:
            out += [f"{c}.real AS {name}", f"false AS {name}__ovf"]
        else:
            out += [f"try_cast({c}.whole AS {int_type}) AS {name}",
                    f"{c}.beyond OR ({c}.whole IS NOT NULL AND try_cast({c}.whole AS {int_type}) IS NULL) AS {name}__ovf"]
        out += [f"{c}.bad AS {name}__bad", f"{c}.present AS {name}__present"]
    # One call for all extractions: building them as Column objects costs a round trip each.
    return df.selectExpr("*", *out).drop("_coerced")


def to_text(value: Column) -> Column:
    """Text value of a field (NULL for absent or null)."""
    return F.try_variant_get(value, "$", "string")
