"""Number parsing for text delivered with decimal commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def decimal_comma_number(text) -> Column:
    """Read text such as ``' -33,8688'`` as a double.

    Surrounding white space is removed and every ``,`` is read as ``.``. Text
    that is then not a plain decimal (or is NULL or empty) gives NULL instead of
    an error, so one bad row in the city file cannot fail a job.
    """
    t = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.regexp_replace(t, ",", "."), r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.cast("double"))
