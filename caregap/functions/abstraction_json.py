"""Typed reading of model replies and audit lines with Spark's variant type.

A JSON value is parsed once into a variant; each field is read by name and kept only when its JSON type
is the expected one, so a confidence written as text or a flag written as a string becomes NULL instead
of being coerced. Everything runs in the JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from caregap.functions.columns import trim_ws

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL).*"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The thirteen abstraction columns, in output order.
ABSTRACTION_COLUMNS = (
    "has_qualifying_diagnosis", "qualifying_icd10_codes_found", "active_medications_mentioned",
    "medications_explicitly_discontinued", "lab_loinc_codes", "lab_values", "lab_units", "lab_dates",
    "has_care_gap", "gap_reason", "confidence_score", "evidence_quote", "abstractor_notes",
)
ABSTRACTION_TYPES = {
    "has_qualifying_diagnosis": "boolean", "qualifying_icd10_codes_found": "array<string>",
    "active_medications_mentioned": "array<string>", "medications_explicitly_discontinued": "array<string>",
    "lab_loinc_codes": "array<string>", "lab_values": "array<double>", "lab_units": "array<string>",
    "lab_dates": "array<string>", "has_care_gap": "boolean", "gap_reason": "string",
    "confidence_score": "double", "evidence_quote": "string", "abstractor_notes": "string",
}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does; the last value counts. Spark reads this from the session when a query runs, so
    every function that parses JSON sets it and leaves it set."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def vtype(v: Column) -> Column:
    """The JSON type name of a variant (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The variant value of key ``name`` (NULL when the key is missing or ``v`` is no object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.when(vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    return F.when(vtype(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_double(v: Column) -> Column:
    return F.when(vtype(v).rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double"))


def as_int(v: Column) -> Column:
    return F.when(vtype(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def as_array(v: Column) -> Column:
    """Elements of a JSON array as variants, NULL when the value is no array."""
    return F.when(vtype(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))


def as_string_array(v: Column) -> Column:
    """A JSON list of strings; elements of another type become NULL."""
    return F.transform(as_array(v), as_string)


def abstraction_fields(obj: Column) -> list[Column]:
    """The thirteen abstraction columns read from an abstraction object variant (NULL when no object).

    ``obj`` must be an object or NULL; a key lookup on NULL is NULL, so no per-field object test is needed.
    """
    cols = {
        "has_qualifying_diagnosis": as_boolean(field(obj, "has_qualifying_diagnosis")),
        "qualifying_icd10_codes_found": as_string_array(field(obj, "qualifying_icd10_codes_found")),
        "active_medications_mentioned": as_string_array(field(obj, "active_medications_mentioned")),
        "medications_explicitly_discontinued": as_string_array(field(obj, "medications_explicitly_discontinued")),
        "has_care_gap": as_boolean(field(obj, "has_care_gap")),
        "gap_reason": as_string(field(obj, "gap_reason")),
        "confidence_score": as_double(field(obj, "confidence_score")),
        "evidence_quote": as_string(field(obj, "evidence_quote")),
        "abstractor_notes": as_string(field(obj, "abstractor_notes")),
    }
    cols.update(lab_columns(as_array(field(obj, "lab_values_found"))))
    return [cols[n].cast(ABSTRACTION_TYPES[n]).alias(n) for n in ABSTRACTION_COLUMNS]


def lab_columns(items: Column) -> dict[str, Column]:
    """A JSON list of lab objects as four position-aligned lists; an element that is no object, or a
    field of the wrong type, gives NULL at its position; all four are NULL when the list is."""
    def pick(conv, key):
        return F.transform(items, lambda e: F.when(is_object(e), conv(field(e, key))))

    return {"lab_loinc_codes": pick(as_string, "loinc_code"), "lab_values": pick(as_double, "value"),
            "lab_units": pick(as_string, "units"), "lab_dates": pick(as_string, "date")}


def parse_object(text: Column) -> Column:
    """Variant of trimmed text when it is one JSON object and nothing else, else NULL.

    The parser ignores what follows the first value, so the text is read as the first element of a list whose second
    element must be the mark put there.
    """
    both = F.try_parse_json(F.concat(F.lit("["), trim_ws(text), F.lit(',"end of text"]')))
    v = F.try_variant_get(both, "$[0]", "variant")
    return F.when(is_object(v) & F.try_variant_get(both, "$[1]", "string").eqNullSafe("end of text"), v)


def unfence(text: Column) -> Column:
    """Trimmed reply text; a reply opening with a code fence yields the fenced part without ``json``."""
    t = trim_ws(text)
    inner = F.element_at(F.split(t, "```"), 2)
    unwrapped = trim_ws(F.regexp_replace(inner, r"^json", ""))
    return F.when(t.startswith("```"), F.coalesce(unwrapped, F.lit(""))).otherwise(t)
