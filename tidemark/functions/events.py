"""Column expressions for reading JSON change events.

Events and outbox payloads are JSON text whose shape is only known once the
table is known. They are parsed once into a ``VARIANT`` and read with typed
extractors that never raise, so one bad message cannot fail a batch. Integers
are read as 64-bit values straight from the variant, so ids above 2^53 stay
exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.model import TableSpec


def parse(text: Column | str) -> Column:
    """JSON text as a variant; null when the text is not valid JSON."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(text)


def member(variant: Column, path: str) -> Column:
    """A member of a variant object, as a variant.

    A missing member is a SQL null while a JSON ``null`` member is a variant
    null, so ``member(...).isNotNull()`` tells whether the member is carried.
    """
    return F.try_variant_get(variant, f"$.{path}", "variant")


def kind(variant: Column) -> Column:
    """JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID."""
    return F.regexp_extract(F.schema_of_variant(variant), r"^([A-Z]+)", 1)


def is_object(variant: Column) -> Column:
    return F.coalesce(kind(variant) == F.lit("OBJECT"), F.lit(False))


def is_text(variant: Column) -> Column:
    return F.coalesce(kind(variant) == F.lit("STRING"), F.lit(False))


def get(variant: Column, path: str, type_: str) -> Column:
    """A member cast to ``type_``; null when missing, JSON null or not castable."""
    return F.try_variant_get(variant, f"$.{path}", type_)


def number_as_long(value: Column) -> Column:
    """A JSON number truncated toward zero; text, null or a missing value give 0.

    Integers are read whole; fractions are truncated, so ``2.9`` is 2 and
    ``-2.7`` is -2. Text such as ``"3"`` is not a number and gives 0.
    """
    k = kind(value)
    whole = F.try_variant_get(value, "$", "bigint")
    fraction = F.try_variant_get(value, "$", "decimal(38,9)").try_cast("bigint")
    number = F.when(k == "BIGINT", whole).when(k.isin("DECIMAL", "DOUBLE", "FLOAT"), fraction)
    return F.coalesce(number, F.lit(0)).cast("long")


def image_value(image: Column, column: str, type_: str) -> Column:
    """One column of a row image, typed as the table declares it."""
    return get(image, column, type_)


def image_columns(image: Column, spec: TableSpec, prefix: str = "a_") -> list[Column]:
    """Typed value and carried flag of every non-key column of ``spec`` in an image.

    ``<prefix><col>`` holds the value and ``p_<col>`` whether the image carries
    the member at all; an explicit JSON null is carried with a null value.
    """
    out = []
    for name in spec.value_columns:
        out.append(image_value(image, name, spec.type_of(name)).alias(f"{prefix}{name}"))
        out.append(F.coalesce(member(image, name).isNotNull(), F.lit(False)).alias(f"p_{name}"))
    return out


def image_json(image: Column) -> Column:
    """An image as compact JSON text, or null when the image is absent."""
    return F.when(is_object(image), F.to_json(image))
