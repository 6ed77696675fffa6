"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_all_but_last(value: Column, visible_chars: int = 4) -> Column:
    """Cast a value to string and mask all but the last ``visible_chars`` characters with ``*``, keeping its length."""
    text = value.cast("string")
    return F.lpad(F.right(text, F.lit(visible_chars)), F.length(text), "*")


def label_by_suffix(text: Column, labels: Mapping[str, str], default: str) -> Column:
    """Return the label of the first matching suffix, or ``default`` if none matches."""
    matches = (F.when(text.endswith(suffix), label) for suffix, label in labels.items())
    return F.coalesce(*matches, F.lit(default))
