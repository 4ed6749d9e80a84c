"""Embed fitted constants in a built-in ``SQLTransformer``, so that a saved model loads without this package."""

import re
from collections.abc import Iterable, Mapping

from pyspark.ml.feature import SQLTransformer


def formula_stage(
    constants: Iterable[float], output_exprs: Mapping[str, str]
) -> SQLTransformer:
    """Build a stage that appends named SQL expressions, in which ``constants[i]`` refers to the i-th constant.

    The constants are stored as one string literal that Spark constant-folds into an array, so lookups are O(1).
    """
    serialized = ",".join(repr(float(value)) for value in constants)
    projections = "".join(
        f", {sql.replace('constants[', '_constants[')} AS `{name}`"
        for name, sql in output_exprs.items()
    )
    subquery = f"SELECT *, try_cast(split('{serialized}', ',') AS array<double>) AS _constants FROM __THIS__"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (_constants){projections} FROM ({subquery})"
    )


def get_stage_constants(stage: SQLTransformer) -> list[float]:
    """Return the exact constants of a ``formula_stage``, or an empty list for any other SQL stage."""
    match = re.search(
        r"split\('([^']+)', ','\) AS array<double>\) AS _constants",
        stage.getStatement(),
    )
    return [float(value) for value in match[1].split(",")] if match else []
