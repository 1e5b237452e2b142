"""Literal columns built from Python lists and dictionaries."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed array, map or struct literal.

    `lit` would make several JVM calls per element. This needs only a few in total, and the
    optimizer constant-folds it into the same literal.
    """
    return from_json(lit(json.dumps(value)), data_type)
