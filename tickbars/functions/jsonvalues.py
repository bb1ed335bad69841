"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` keeps the JSON type of every value, so an expression can
tell a number from a numeric string, a JSON ``null`` from a missing key, and an
object from any other document -- distinctions ``from_json`` erases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    Filters on columns derived from an expensive expression (a JSON parse) are
    otherwise pushed below the projection by the optimizer and inline the
    expression once per reference.  A one-element explode is a generator node,
    which filters on its output cannot cross.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not exactly one JSON document.

    Spark's parser stops after the first document and ignores what follows.  So the
    text is parsed as the first element of an array with an end mark behind it: other
    text after the document breaks the array or moves the mark.  The mark is the digest of
    the text, which no text can hold.
    """
    marked = F.struct(F.md5(text.cast("binary")).alias("mark"), text.alias("text"))
    parsed = F.get(F.transform(F.transform(F.array(marked), lambda t: F.struct(
        t["mark"].alias("mark"), F.try_parse_json(F.concat(F.lit("["), t["text"], F.lit(',"'), t["mark"], F.lit('"]'))).alias("whole"))),
        lambda t: F.when(F.try_variant_get(t["whole"], "$[1]", "string") == t["mark"], F.try_variant_get(t["whole"], "$[0]", "variant"))), 0)
    return F.when(text.isNotNull(), parsed)


def is_object(v: Column) -> Column:
    """True when the parsed document is a JSON object (false for NULL input)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The member ``name`` as VARIANT: SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(member: Column) -> Column:
    """The JSON type of a member: STRING, VOID (null), BIGINT, DECIMAL(p,s), DOUBLE, ..."""
    return F.schema_of_variant(member)


def is_number(member: Column) -> Column:
    return F.coalesce(kind(member).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(member: Column) -> Column:
    return F.coalesce(kind(member) == "STRING", F.lit(False))


def is_null(member: Column) -> Column:
    """True for a present JSON ``null``."""
    return F.coalesce(kind(member) == "VOID", F.lit(False))


def as_double(member: Column) -> Column:
    """A JSON number as DOUBLE; NULL for every other type (numeric strings included)."""
    return F.when(is_number(member), F.try_variant_get(member, "$", "double"))


def as_decimal(member: Column, scale: int = 6) -> Column:
    """A JSON number as DECIMAL(38, scale); NULL for every other type."""
    return F.when(is_number(member), F.try_variant_get(member, "$", f"decimal(38,{scale})"))


def as_string(member: Column) -> Column:
    """A JSON string's text; NULL for every other type."""
    return F.when(is_string(member), F.try_variant_get(member, "$", "string"))


def number_text(member: Column) -> Column:
    """A JSON number as plain decimal text without trailing fractional zeros or a bare point."""
    text = F.try_variant_get(member, "$", "string")
    # Numbers with an exponent are doubles; their digits are moved to where the exponent puts them.
    digits, power = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", ""), F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    padded = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)) \
        .otherwise(F.concat(F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0").substr(F.lit(1), power + 1), F.lit("."),
                            digits.substr(power + 2, F.length(digits))))
    plain = F.when(text.contains("E"), F.concat(F.when(text.startswith("-"), "-").otherwise(""), padded)).otherwise(text)
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(is_number(member), trimmed)
