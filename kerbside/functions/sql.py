"""SQL UDFs for ad-hoc queries."""

from pyspark.sql import SparkSession

from kerbside.functions.paths import LABEL_PATH
from kerbside.functions.vehicles import LEFT, RIGHT, STRAIGHT, TURN_COSINE, U_TURN


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _build_label_path_sql() -> str:
    rule_sql = ", ".join(f"array('{old}', '{new}')" for old, new in LABEL_PATH)
    replace_first_sql = "overlay(p PLACING r[1] FROM instr(p, r[0]) FOR length(r[0]))"
    return f"aggregate(array({rule_sql}), path, (p, r) -> if(contains(p, r[0]), {replace_first_sql}, p))"


_INTERSECTION_AREA_SQL = (
    "greatest(least(x1 + w1 / 2, x2 + w2 / 2) - greatest(x1 - w1 / 2, x2 - w2 / 2), 0) * "
    "greatest(least(y1 + h1 / 2, y2 + h2 / 2) - greatest(y1 - h1 / 2, y2 - h2 / 2), 0)"
)

SQL_FUNCTIONS = (
    "iou_center(x1 DOUBLE, y1 DOUBLE, w1 DOUBLE, h1 DOUBLE, x2 DOUBLE, y2 DOUBLE, w2 DOUBLE, h2 DOUBLE) RETURNS DOUBLE "
    f"RETURN if({_INTERSECTION_AREA_SQL} > 0, {_INTERSECTION_AREA_SQL} / (w1 * h1 + w2 * h2 - {_INTERSECTION_AREA_SQL}), 0)",
    f"label_path(path STRING) RETURNS STRING RETURN {_build_label_path_sql()}",
    "turn_direction(dot_product DOUBLE, cross_product DOUBLE) RETURNS STRING "
    f"RETURN CASE WHEN dot_product > {TURN_COSINE} THEN '{STRAIGHT}' WHEN dot_product < -{TURN_COSINE} THEN '{U_TURN}' "
    f"WHEN cross_product > 0 THEN '{RIGHT}' WHEN cross_product <= 0 THEN '{LEFT}' END",
)


def register_functions(spark: SparkSession) -> None:
    """Register `iou_center`, `label_path` and `turn_direction` in the session. Spark inlines them into query plans."""
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
