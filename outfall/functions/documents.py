"""Strictly typed accessors for schemaless JSON.

Spark's JSON functions coerce types, so ``"128"`` would be accepted as a number and ``"true"`` as a
boolean. These accessors return null unless the value at the path has the requested type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_document(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse a JSON string into the variant column ``name``; null unless the entire string is one valid JSON value.

    Spark's parser ignores content after the first value. To detect it, parse ``[text, sentinel]`` and check that the
    second element is the sentinel. The sentinel is a hash of the input, so the input cannot contain it.

    Duplicate keys resolve to their last value. Spark exposes this only as a session config, which this function sets.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    # Transforming a single-element array binds the result to a lambda variable, so the JSON is parsed only once.
    unwrapped = F.transform(
        F.array(wrapped),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            get_json_value(pair, "$[0]"),
        ),
    )
    return rows.withColumn(name, unwrapped[0])


def get_json_value(document: Column, path: str) -> Column:
    """Return the value at a path such as ``$.tags[0].name`` as a variant, regardless of its JSON type."""
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``."""
    return F.when(
        _get_json_type(document, path) == "STRING",
        F.try_variant_get(document, path, "string"),
    )


def number_at(document: Column, path: str) -> Column:
    """Return the JSON number at ``path`` as a double."""
    is_number = F.substring_index(_get_json_type(document, path), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def boolean_at(document: Column, path: str) -> Column:
    """Return the JSON boolean at ``path``."""
    return F.when(
        _get_json_type(document, path) == "BOOLEAN",
        F.try_variant_get(document, path, "boolean"),
    )


def get_json_array(document: Column, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")


def get_json_as_array(document: Column, path: str) -> Column:
    """Like :func:`get_json_array`, but wrap a single object in a one-element array."""
    is_object = F.try_variant_get(document, path, "map<string,variant>").isNotNull()
    return F.when(is_object, F.array(get_json_value(document, path))).otherwise(
        get_json_array(document, path)
    )


def _get_json_type(document: Column, path: str) -> Column:
    return F.schema_of_variant(get_json_value(document, path))
