"""Ad-hoc SQL queries and JSON serialization of their results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.sql import quoted
from kerbside.workspace import materialize

MAX_RESULTS = 200
MAX_JSON_ROWS = 100_000
SEEK_ORDER = ("video_id", "start_frame", "car_id")


def _row_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*map(quoted, columns)), {"ignoreNullFields": "true"})


def video_view_name(video_name: str) -> str:
    """Return the view name for a video. View names are case-insensitive, so the video name is hex-encoded."""
    return f"video_{video_name.encode().hex()}_log"


def run_query(
    spark: SparkSession, select_list: str, table: str, condition: str = ""
) -> DataFrame:
    """Run `SELECT select_list FROM table WHERE condition`. The condition may end with GROUP BY and ORDER BY clauses.

    `table` is the exact name of a video opened in this session or, failing that, any table or view.
    The arguments are raw SQL run with the session's privileges, so they must come from a user with those privileges.
    """
    if not select_list.strip():
        raise ValueError("the select list is empty")
    if not table.strip():
        raise ValueError("no table is named")
    source = next(
        filter(spark.catalog.tableExists, (video_view_name(table), quoted(table))), None
    )
    if not source:
        raise ValueError(f"there is no table {table!r}")
    where_clause = f"WHERE {condition}" if condition.strip() else ""
    return spark.sql(
        f"SELECT {select_list}\nFROM {source} AS {quoted(table)} {where_clause}"
    )


def with_seek_times(
    df: DataFrame, videos: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Add `start_seconds` from `start_frame` (null for unknown videos). Sort by `order`, or else preserve the input order."""
    frame_rates = videos.select("video_id", F.col("fps").alias("video_fps"))
    start_seconds = (F.col("start_frame") / F.col("video_fps")).alias("start_seconds")
    sortable_df = (
        df
        if order
        else materialize(df).withColumn("_place", F.monotonically_increasing_id())
    )
    sorted_df = sortable_df.join(frame_rates, "video_id", "left").orderBy(
        *(order or ["_place"])
    )
    return sorted_df.select(*map(quoted, df.columns), start_seconds)


def get_top_results(
    spark: SparkSession, sql_text: str, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the first `limit` rows of a query as `result_no` and `row_json`. Null fields are omitted."""
    query = sql_text.strip().rstrip(";")
    if not query:
        raise ValueError("the request is empty")
    if not 1 <= limit <= MAX_RESULTS:
        raise ValueError(
            f"the result limit must be between 1 and {MAX_RESULTS}, not {limit}"
        )
    # Wrapping the SQL in a subquery rejects DDL and DML, so it cannot modify or drop anything.
    result_df = spark.sql(f"SELECT * FROM ({query}\n)").limit(limit).coalesce(1)
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return result_df.select(
        row_number.alias("result_no"), _row_json(result_df.columns).alias("row_json")
    )


def to_json_array(df: DataFrame, max_rows: int = MAX_JSON_ROWS) -> str:
    """Collect a result as one JSON array. Raise `ValueError` above `max_rows`; use `to_json_array_lines` in that case."""
    json_rows = [
        text
        for (text,) in df.limit(max_rows + 1).select(_row_json(df.columns)).collect()
    ]
    if len(json_rows) > max_rows:
        raise ValueError(f"the answer has more than {max_rows} rows")
    return f"[{','.join(json_rows)}]"


def to_json_array_lines(materialized_df: DataFrame) -> DataFrame:
    """Serialize a result of any size to one `line` per row. Concatenated, the lines form a single JSON array.

    The input must be materialized so that its row order is stable and can be preserved.
    """
    row_id = F.col("place")
    json_df = materialized_df.select(
        F.monotonically_increasing_id().alias("place"),
        _row_json(materialized_df.columns).alias("json"),
    )
    first_id, last_id = json_df.agg(F.min(row_id), F.max(row_id)).first()
    if first_id is None:
        return materialized_df.sparkSession.range(1, numPartitions=1).select(
            F.lit("[]").alias("line")
        )
    prefix = F.when(row_id == first_id, "[").otherwise(" ")
    suffix = F.when(row_id == last_id, "]").otherwise(",")
    return json_df.select(F.concat(prefix, "json", suffix).alias("line"))
