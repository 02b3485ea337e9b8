"""Reading loosely typed JSON with Spark's VARIANT type.

Feed bodies mix numbers, numeric strings, booleans and nulls in the same
field. Parsing the body once into a VARIANT keeps every leaf's JSON type, so
each rule below is a plain column expression evaluated inside whole-stage
code generation, never a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
# An optionally signed run of ASCII decimal digits with optional outer white space.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A decimal or scientific number as text, with optional outer white space.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


_END = "end of body"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_json(rows: DataFrame) -> DataFrame:
    """`rows` with `json`: the column body as a VARIANT, or SQL NULL when it is not one complete JSON text.

    The parser stops after the first value, so the body is read as the first of two array elements:
    text after its value then breaks the array or moves the second element. Each step is a column of
    its own, so a body is parsed once however often its JSON is used.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get("_pair", "$[1]", "string") == _END) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    # A repeated key is valid JSON, and its last value counts. The column keeps the setting it is made with.
    conf = rows.sparkSession.conf
    before = conf.get(_REPEATED_KEYS)
    try:
        conf.set(_REPEATED_KEYS, "true")
        parsed = rows.withColumn("_pair", pair)
    finally:
        conf.set(_REPEATED_KEYS, before)
    return parsed.withColumn("json", F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")


#: Only what the JSON standard allows, as in `with_json`.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_odd"}


def with_plain(rows: DataFrame, fields: str) -> DataFrame:
    """`rows` with `plain`: the typed `fields` of an object in the column body, and NULL for any other body.

    It is NULL too if a field has a value of another type, so a null field is absent or null in the body. This
    takes a fraction of the time of `with_json`, which is for the bodies that are left.
    """
    text = F.concat(F.lit('{"both":['), F.col("body"), F.lit(f',{{"end":"{_END}"}}]}}'))
    read = F.from_json(text, f"struct<both: array<struct<{fields}, end: string>>, _odd: string>", _STRICT)
    both = F.col("_read.both")
    whole = F.col("_read._odd").isNull() & (F.size(both) == 2) & (F.get(both, F.lit(1))["end"] == _END)
    return rows.withColumn("_read", read).withColumn("plain", F.when(whole, F.get(both, F.lit(0)))).drop("_read")


def get(v: Column, path: str) -> Column:
    """The sub-value at a JSON path as a VARIANT; SQL NULL when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    """JSON type name of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(v)


def is_missing(v: Column) -> Column:
    """True when the field is absent (SQL NULL) or an explicit JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True for a JSON object.

    Casting to an empty struct succeeds only for objects and reads no field,
    so the test costs nothing like walking the object's nested schema.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The value as array<variant>, or NULL when it is not a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")



def scalar_type(v: Column) -> Column:
    """JSON type name of a value that is not an object: STRING, BIGINT, DECIMAL(p,s), BOOLEAN..."""
    return F.when(~is_object(v), vtype(v))


def is_string(v: Column) -> Column:
    return F.coalesce(scalar_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(scalar_type(v).rlike(_NUMERIC_TYPES), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(scalar_type(v).rlike(_INTEGER_TYPES), F.lit(False))


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def json_type(v: Column) -> Column:
    """object, array, string, number, boolean or null; SQL NULL when there is no value."""
    t = vtype(v)
    return (F.when(v.isNull(), None).when(F.is_variant_null(v), "null").when(is_object(v), "object")
            .when(as_array(v).isNotNull(), "array").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").otherwise("number"))


def is_falsy(v: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, false, 0, "", [] and {} are falsy."""
    t = vtype(v)
    scalar = (
        ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (t.rlike(_NUMERIC_TYPES) & (as_double(v) == 0))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (t.startswith("ARRAY") & (F.array_size(as_array(v)) == 0))
    )
    return F.coalesce(
        F.when(v.isNull() | F.is_variant_null(v), F.lit(True))
        .when(is_object(v), F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0)
        .otherwise(scalar),
        F.lit(False),
    )


def lenient_int(v: Column, target: str = "bigint") -> tuple[Column, Column]:
    """Coerce a JSON value to an integer the way the feeds need.

    A JSON integer is itself; a fraction is truncated toward zero; true is 1 and
    false 0; a string holding an optionally signed run of decimal digits (outer
    white space allowed) is that integer. Anything else is NULL. One
    ``try_variant_get`` does all of this, since the VARIANT cast of a string to
    an integer accepts exactly that form.

    Returns ``(value, overflow)``: ``overflow`` is true when the value has a
    coercible form but does not fit ``target``, which the loads treat as a
    failed pull rather than a skipped item. The JSON type is inspected only on
    that rare NULL path.
    """
    value = F.try_variant_get(v, "$", target)
    t = scalar_type(v)
    coercible_form = (
        t.rlike(_NUMERIC_TYPES)
        | (t == "BOOLEAN")
        | ((t == "STRING") & F.try_variant_get(v, "$", "string").rlike(_INT_TEXT))
    )
    overflow = F.coalesce(
        F.when(value.isNull() & v.isNotNull() & ~F.is_variant_null(v), coercible_form), F.lit(False))
    return value, overflow


def is_numeric_value(v: Column) -> Column:
    """A JSON number, or a string holding a decimal or scientific number."""
    s = as_string(v)
    return is_number(v) | F.coalesce(s.rlike(_NUMBER_TEXT), F.lit(False))


def pow10(unit: Column) -> Column:
    """The double nearest to 10 to the power ``unit``.

    Built from the decimal text ``1e<unit>`` so that, for example, 10^-3 is the
    double 0.001 exactly as written, not ``pow(10, -3)`` which can be one bit off.
    """
    return F.concat(F.lit("1e"), unit.cast("string")).cast("double")


def scale_measure(value: Column, unit: Column) -> Column:
    """Physical value of a mantissa and a power of ten; a missing unit means 0."""
    return as_double(value) * pow10(F.coalesce(unit, F.lit(0)))


def iso_date(v: Column) -> tuple[Column, Column]:
    """Parse a JSON ``yyyy-MM-dd`` string; returns ``(date, valid)``. No other JSON value has text of that form."""
    s = F.try_variant_get(v, "$", "string")
    d = F.when(s.rlike(_ISO_DATE), s.try_cast("date"))
    return d, d.isNotNull()
