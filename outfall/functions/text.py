"""String predicates and template rendering."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "N/A"


def has_text(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its column from ``values``, rendering nulls as ``N/A``.

    The template is split on the driver, so substituted values are never scanned for placeholders.
    Placeholders not in ``values`` are left unchanged.
    """
    placeholder_pattern = re.compile(r"\{(" + "|".join(map(re.escape, values)) + r")\}")
    segments = [
        (
            F.coalesce(values[segment].cast("string"), F.lit(NULL_PLACEHOLDER))
            if index % 2
            else F.lit(segment)
        )
        for index, segment in enumerate(placeholder_pattern.split(template))
    ]
    return F.concat(*segments)
