"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output."""

INTEGER_PATTERN = "-?[0-9]{1,9}"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][-+]?[0-9]+)?"
WHITESPACE_PATTERN = r"[ \t\r\n]"

HAS_BOX = "x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL"
IS_VEHICLE = "(y_class IN (2, 5, 7) OR (y_class = 28 AND x_max - x_min > 40 AND y_max - y_min > 40))"


def model_list_sql(list_name: str) -> str:
    """Build a subquery that selects the lines of one model list."""
    return f"(SELECT line_no::INT AS line_no, line_text FROM model_lists WHERE list_name = '{list_name}')"


def tokens(text: str) -> str:
    """Build an expression that splits `text` into whitespace-delimited tokens."""
    return rf"regexp_extract_all({text}, '[^ \t\r\n]+')"


def unnest_with_ordinality(list_expr: str, item_alias: str, index_alias: str) -> str:
    """Build SELECT expressions that unnest a list into one row per item, with a 1-based index."""
    return f"unnest({list_expr}) AS {item_alias}, generate_subscripts({list_expr}, 1) AS {index_alias}"


def non_blank_lines_sql(text: str = "body") -> str:
    """Build an expression that splits `text` into its non-blank lines."""
    return rf"list_filter(regexp_split_to_array({text}, '\r?\n'), lambda l: NOT regexp_full_match(l, '{WHITESPACE_PATTERN}*'))"


def derived_path_sql(*replacements: tuple[str, str]) -> str:
    """Build an expression that applies `(old, new)` replacements to `image_path` in order, first match only."""
    path = "image_path"
    for old, new in replacements:
        path = f"regexp_replace({path}, '{old}', '{new}', 'l')"
    return path


def intersection_area_sql(a: str, b: str) -> str:
    """Build an expression for the intersection area of two boxes with fields x, y (the centre), w and h."""
    overlap_lengths = (
        f"greatest(least({a}.{axis} + {a}.{size} / 2, {b}.{axis} + {b}.{size} / 2)"
        f" - greatest({a}.{axis} - {a}.{size} / 2, {b}.{axis} - {b}.{size} / 2), 0)"
        for axis, size in ("xw", "yh")
    )
    return f"({' * '.join(overlap_lengths)})"


def iou(a: str, b: str) -> str:
    """Build an expression for the IoU of two boxes with fields x, y (the centre), w and h."""
    intersection = intersection_area_sql(a, b)
    return f"(CASE WHEN {intersection} > 0 THEN {intersection} / ({a}.w * {a}.h + {b}.w * {b}.h - {intersection}) ELSE 0 END)"


def nms_ctes(source: str, partition_by: str, max_iou: float) -> str:
    """Build recursive CTEs for greedy non-maximum suppression of `source`; `survivors` holds the retained rows."""
    return f"""
    ranked AS (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, cell) AS n FROM {source}),
    visit AS (
        SELECT {partition_by}, n, true AS keep, [{{x: x, y: y, w: w, h: h}}] AS kept FROM ranked WHERE n = 1
        UNION ALL
        SELECT {partition_by}, r.n, len(list_filter(v.kept, lambda k: {iou("k", "r")} > {max_iou})) = 0 AS free,
               CASE WHEN free THEN list_append(v.kept, {{x: r.x, y: r.y, w: r.w, h: r.h}}) ELSE v.kept END
        FROM visit v JOIN ranked r USING ({partition_by}) WHERE r.n = v.n + 1
    ),
    survivors AS (SELECT ranked.* FROM ranked JOIN visit USING ({partition_by}, n) WHERE keep)"""


def grid_boxes_sql(cells_table: str) -> str:
    """Build a subquery that deduplicates cells and decodes their boxes as gx, gy, gw, gh in grid units."""
    return f"""(
        SELECT c.*, cell % 13 + tx::DOUBLE AS gx, cell // 13 % 13 + ty::DOUBLE AS gy,
               exp(tw::DOUBLE) * split_part(line_text, ' ', 1)::DOUBLE AS gw,
               exp(th::DOUBLE) * split_part(line_text, ' ', 2)::DOUBLE AS gh
        FROM (SELECT DISTINCT * FROM {cells_table}) c JOIN {model_list_sql("anchors")} ON line_no = cell // 169)"""


LETTERBOX_SIZE_COLUMNS = "width * 416 // greatest(width, height) AS nw, height * 416 // greatest(width, height) AS nh"
IMAGE_BOX_COLUMNS = f"""{LETTERBOX_SIZE_COLUMNS}, (gx * 32 - (416 - nw) / 2) / nw AS x, (gy * 32 - (416 - nh) / 2) / nh AS y,
    gw * 32 / nw AS w, gh * 32 / nh AS h"""
TRACKER_BOX_COLUMNS = "x_min::DOUBLE AS x, y_min::DOUBLE AS y, x_max::DOUBLE - x_min AS w, y_max::DOUBLE - y_min AS h"

CAR_POINTS_CTE = f"""
    points AS (
        SELECT *, row_number() OVER (PARTITION BY video_id, car_id ORDER BY frame) AS n,
               (x_min + x_max) / 2 AS cx, (y_min + y_max) / 2 AS cy, floor(cx)::BIGINT AS px, floor(cy)::BIGINT AS py,
               (x_max - x_min)::BIGINT * (y_max - y_min) AS area
        FROM (SELECT * FROM track_log WHERE car_id > 0 AND {HAS_BOX}
              QUALIFY row_number() OVER (PARTITION BY video_id, car_id, frame ORDER BY obj_id) = 1)
    )"""

CAR_VELOCITIES_CTES = f"""{CAR_POINTS_CTE},
    speeds AS (
        SELECT video_id, car_id, n, cx, cy, 0 AS vx, 0 AS vy FROM points WHERE n = 1
        UNION ALL
        SELECT video_id, car_id, p.n, p.cx, p.cy,
               trunc(0.75 * vx + 0.25 * (p.cx - s.cx))::INT, trunc(0.75 * vy + 0.25 * (p.cy - s.cy))::INT
        FROM speeds s JOIN points p USING (video_id, car_id) WHERE p.n = s.n + 1
    ),
    velocities AS (SELECT points.*, vx, vy FROM points JOIN speeds USING (video_id, car_id, n))"""

CAR_TRACES_CTES = f"""{CAR_POINTS_CTE},
    walk AS (
        SELECT video_id, car_id, n, frame, true AS kept, px AS x, py AS y FROM points WHERE n = 1
        UNION ALL
        SELECT video_id, car_id, p.n, p.frame, (px - x) * (px - x) + (py - y) * (py - y) > 500 AS far,
               if(far, px, x), if(far, py, y)
        FROM walk w JOIN points p USING (video_id, car_id) WHERE p.n = w.n + 1
    ),
    traces AS (
        SELECT video_id, car_id, (row_number() OVER car)::INT AS point_no, frame, x::INT AS x, y::INT AS y,
               coalesce(x - lag(x) OVER car, 0)::INT AS step_x, coalesce(y - lag(y) OVER car, 0)::INT AS step_y
        FROM walk WHERE kept WINDOW car AS (PARTITION BY video_id, car_id ORDER BY n)
    )"""

CAR_TURNS_CTES = f"""{CAR_TRACES_CTES},
    headings AS (
        SELECT video_id, car_id,
               arg_min(step_x / step, point_no) AS dx1, arg_min(step_y / step, point_no) AS dy1,
               arg_max(step_x / step, point_no) AS dx2, arg_max(step_y / step, point_no) AS dy2
        FROM (SELECT *, sqrt(step_x ** 2 + step_y ** 2) AS step FROM traces WHERE point_no > 1)
        GROUP BY ALL HAVING count(*) > 1
    ),
    turns AS (
        SELECT *, dx1 * dx2 + dy1 * dy2 AS dot_product, dx1 * dy2 - dx2 * dy1 AS cross_product,
               CASE WHEN dot_product > 0.707 THEN 'straight' WHEN dot_product < -0.707 THEN 'U turn'
                    WHEN cross_product > 0 THEN 'right' ELSE 'left' END AS direction
        FROM headings
    )"""

_LABEL_PATH = derived_path_sql(
    *((folder, "labels") for folder in ("images", "JPEGImages", "raw")),
    *((extension, ".txt") for extension in (".jpg", ".png", ".JPG", ".JPEG")),
)
LABEL_BOXES_CTES = f"""
    label_lines AS (
        SELECT image_id, file_path AS label_path, {unnest_with_ordinality(non_blank_lines_sql(), "line", "box_no")}
        FROM images JOIN raw_files ON file_path = {_LABEL_PATH} WHERE task = 'boxes'
    ),
    label_boxes AS (
        SELECT image_id, box_no::INT AS box_no, label_path, try_cast(f[1] AS INT) AS y_class,
               try_cast(f[2] AS DOUBLE) AS x, try_cast(f[3] AS DOUBLE) AS y,
               try_cast(f[4] AS DOUBLE) AS w, try_cast(f[5] AS DOUBLE) AS h
        FROM (SELECT *, {tokens("line")} AS f FROM label_lines
              QUALIFY bool_and(regexp_full_match(line, '{WHITESPACE_PATTERN}*{INTEGER_PATTERN}({WHITESPACE_PATTERN}+{NUMBER_PATTERN}){{4}}{WHITESPACE_PATTERN}*'))
                      OVER (PARTITION BY image_id ORDER BY box_no))
    )"""


def model_scores_sql(model_name: str, pass_no: int = 0) -> str:
    """Build a subquery that selects the distinct non-null scores for one pass of a model."""
    return f"""(SELECT DISTINCT image_id, scores::DOUBLE[] AS scores FROM image_scores
        WHERE model_name = '{model_name}' AND pass_no = {pass_no} AND scores IS NOT NULL)"""
