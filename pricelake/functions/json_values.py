"""Strict parsing of JSON and its numeric and date values, evaluated entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.schemas import PRICE

JSON_OBJECT_SCHEMA = "map<string, variant>"

_DIGITS = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_PLAIN_NUMBER = rf"\A *{_DIGITS} *\z"
_EXPONENT_NUMBER = rf"\A *{_DIGITS}[eE][+-]?[0-9]+ *\z"
# From the end of the previous match, skip strings and punctuation up to the next numeric value.
_NEXT_NUMBER = (
    r'\G((?:"[^"\\]*(?:\\.[^"\\]*)*+"|[^"0-9-]+)*+)'
    rf"({_DIGITS}(?:[eE][+-]?[0-9]+)?)(?=\s*+[,\]}}])"
)
# The start and end markers are Unicode noncharacters, which are reserved for internal use.
_OPENS, _CLOSES = "\ufdd0", "\ufdef"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def shield_numerals(text: Column) -> Column:
    """Escape JSON numbers as marker-delimited strings so parsing cannot round or reformat them.

    Invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_OPENS}$2{_CLOSES}"')


def restore_numbers(text: Column) -> Column:
    """Restore the numeric literals escaped by `shield_numerals` in a field value or JSON text."""
    unquoted = F.replace(F.replace(text, F.lit(f'"{_OPENS}')), F.lit(f'{_CLOSES}"'))
    return F.btrim(unquoted, F.lit(_OPENS + _CLOSES))


def restore_field_numbers(text: Column) -> Column:
    """Like `restore_numbers`, with a fast path for scalars; evaluates `text` more than once."""
    is_number = text.startswith(_OPENS) & text.endswith(_CLOSES)
    return (
        F.when(is_number, F.substring(text, 2, F.length(text) - 2))
        .when(text.contains(_OPENS), restore_numbers(text))
        .otherwise(text)
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into column `output_col` using the struct or map type `schema`.

    The column is null unless the text is exactly one JSON object. A field of the wrong type becomes
    null without affecting other fields. For duplicate keys the last value is used, provided the
    session was set up with `session.configure_session`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "string") == sentinel
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(
            output_col,
            F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", schema)),
        )
        .drop("_sealed")
    )


def to_price(text: Column) -> Column:
    """Parse a JSON number and round it to cents (HALF_UP); null if invalid or out of range."""
    rounded = text.try_cast(PRICE)
    # Expanding an extreme exponent such as 1e-999999999 as a decimal would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    exponent_price = F.when(magnitude < 1e-3, F.lit(0).cast(PRICE)).when(
        magnitude < 1e9, rounded
    )
    return F.when(text.rlike(_PLAIN_NUMBER), rounded).when(
        text.rlike(_EXPONENT_NUMBER), exponent_price
    )


def to_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    spark_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    type_map = F.str_to_map(
        F.lit("OBJECT:object,ARRAY:array,STRING:string,BOOLEAN:boolean,VOID:null")
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
