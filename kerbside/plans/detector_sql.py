"""DuckDB SQL equivalents of the detector validation jobs that can be expressed in SQL."""

from kerbside.plans.shared_sql import (
    LETTERBOX_SIZE_COLUMNS,
    LABEL_BOXES_CTES,
    IMAGE_BOX_COLUMNS,
    grid_boxes_sql,
    iou,
    model_list_sql,
    unnest_with_ordinality,
    nms_ctes,
)

_ANCHOR_CELLS = grid_boxes_sql("image_cells WHERE model_name = 'anchor'")

_NMS_CTES = f"""
    scored AS (
        SELECT image_id, cell, gx AS x, gy AS y, gw AS w, gh AS h, (class_no - 1)::INT AS y_class,
               objectness::DOUBLE * p::DOUBLE AS score
        FROM (SELECT *, {unnest_with_ordinality("class_probs", "p", "class_no")} FROM {_ANCHOR_CELLS})
    ), {nms_ctes("scored WHERE score > 0.005", "image_id, y_class", 0.45)}"""

_PIXEL_RESULTS_CTES = f"""{_NMS_CTES},
    results AS (
        SELECT image_id, image_path, y_class, cell, score, width, height, {IMAGE_BOX_COLUMNS},
               (x - w / 2) * width AS x0, (y - h / 2) * height AS y0,
               (x + w / 2) * width AS x1, (y + h / 2) * height AS y1
        FROM (SELECT image_id, y_class, cell, score, x AS gx, y AS gy, w AS gw, h AS gh FROM survivors)
        JOIN images USING (image_id)
    )"""

NMS_PER_CLASS = (
    f"WITH RECURSIVE {_NMS_CTES} SELECT image_id, y_class, cell, score FROM survivors"
)

DETECTOR_RESULTS_JSON = f"""
    WITH RECURSIVE {_PIXEL_RESULTS_CTES}
    SELECT image_id, y_class, cell,
           if(contains(image_path, '_'),
              '0' || regexp_extract(string_split(image_path, '_')[-1], '^[0-9]{{1,18}}'), '0')::BIGINT AS image_no,
           line_text::INT AS category_id,
           [greatest(x0, 0), greatest(y0, 0), least(x1, width) - greatest(x0, 0), least(y1, height) - greatest(y0, 0)]
               AS bbox,
           score
    FROM results LEFT JOIN {model_list_sql("categories")} ON line_no = y_class
"""

DETECTOR_RESULTS_BY_CLASS = f"""
    WITH RECURSIVE {_PIXEL_RESULTS_CTES}
    SELECT image_id, y_class, cell, line_text AS class_name,
           split_part(string_split(image_path, '/')[-1], '.', 1) AS stem,
           score, greatest(x0 + 1, 1) AS x_min, greatest(y0 + 1, 1) AS y_min,
           least(x1 + 1, width) AS x_max, least(y1 + 1, height) AS y_max
    FROM results LEFT JOIN {model_list_sql("objects")} ON line_no = y_class
"""

DETECTOR_RESULTS_NUMBERED = f"""
    WITH RECURSIVE {_PIXEL_RESULTS_CTES}
    SELECT list_no, y_class + 1 AS class_no, cell, score,
           greatest(x0, 0) AS x_min, greatest(y0, 0) AS y_min, least(x1, width) AS x_max, least(y1, height) AS y_max
    FROM results
    JOIN (SELECT image_id, row_number() OVER (ORDER BY image_id) AS list_no FROM images WHERE task = 'boxes')
        USING (image_id)
"""

DIRECT_GRID_DECODE = f"""
    SELECT image_id, cell, (class_no - 1)::INT AS y_class, objectness::DOUBLE * p::DOUBLE AS score,
           (cell // 2 % 7 + tx::DOUBLE) / 7 * width AS x, (cell // 14 + ty::DOUBLE) / 7 * height AS y,
           tw::DOUBLE * tw::DOUBLE * width AS w, th::DOUBLE * th::DOUBLE * height AS h
    FROM (SELECT *, {unnest_with_ordinality("class_probs", "p", "class_no")}
          FROM (SELECT DISTINCT * FROM image_cells WHERE model_name = 'direct'))
    JOIN images USING (image_id) WHERE score > 0.001
"""

_DIRECT_BOXES_CTE = """
    boxes AS (
        SELECT *, (cell // 2 % 7 + tx::DOUBLE) / 7 AS x, (cell // 14 + ty::DOUBLE) / 7 AS y,
               tw::DOUBLE * tw::DOUBLE AS w, th::DOUBLE * th::DOUBLE AS h
        FROM (SELECT DISTINCT * FROM image_cells WHERE model_name = 'direct')
    )"""

DIRECT_RESULTS_BY_CLASS = f"""
    WITH RECURSIVE {_DIRECT_BOXES_CTE},
    scored AS (
        SELECT image_id, cell, x, y, w, h, (class_no - 1)::INT AS y_class, objectness::DOUBLE * p::DOUBLE AS score
        FROM (SELECT *, {unnest_with_ordinality("class_probs", "p", "class_no")} FROM boxes)
    ), {nms_ctes("scored WHERE score > 0.001", "image_id, y_class", 0.5)}
    SELECT image_id, y_class, cell, line_text AS class_name,
           split_part(string_split(image_path, '/')[-1], '.', 1) AS stem, score,
           greatest((x - w / 2) * width, 0) AS x_min, greatest((y - h / 2) * height, 0) AS y_min,
           least((x + w / 2) * width, width) AS x_max, least((y + h / 2) * height, height) AS y_max
    FROM survivors JOIN images USING (image_id) LEFT JOIN {model_list_sql("objects")} ON line_no = y_class
"""

DIRECT_DETECTOR_RECALL = f"""
    WITH {LABEL_BOXES_CTES}, {_DIRECT_BOXES_CTE},
    proposals AS (SELECT * FROM boxes WHERE objectness::DOUBLE > 0.001),
    best AS (
        SELECT image_id, box_no, max(if(cell IS NULL, 0, {iou("l", "p")})) AS iou
        FROM label_boxes l LEFT JOIN proposals p USING (image_id) GROUP BY ALL
    ),
    found AS (SELECT image_id, count(*) AS n, count_if(iou > 0.5) AS hits, sum(iou) AS ious FROM best GROUP BY ALL)
    SELECT image_id, coalesce(sum(n) OVER so_far, 0)::BIGINT AS truths,
           coalesce(sum(hits) OVER so_far, 0)::BIGINT AS correct,
           avg(coalesce(proposed, 0)) OVER so_far AS proposals_per_image,
           sum(ious) OVER so_far / sum(n) OVER so_far AS mean_iou, sum(hits) OVER so_far / sum(n) OVER so_far AS recall
    FROM images LEFT JOIN found USING (image_id)
    LEFT JOIN (SELECT image_id, count(*) AS proposed FROM proposals GROUP BY ALL) USING (image_id)
    WHERE task = 'boxes' WINDOW so_far AS (ORDER BY image_id)
"""

DETECTOR_FIT_STATS = f"""
    WITH {LABEL_BOXES_CTES},
    listed AS (SELECT image_id, coalesce(image_set, 'none') AS image_set, {LETTERBOX_SIZE_COLUMNS} FROM images
        WHERE task = 'boxes'),
    cells AS (SELECT *, gx / 13 AS x, gy / 13 AS y, gw / 13 AS w, gh / 13 AS h FROM {_ANCHOR_CELLS}),
    truths AS (
        SELECT image_id, image_set, box_no, y_class, (l.x * nw + (416 - nw) / 2) / 416 AS x,
               (l.y * nh + (416 - nh) / 2) / 416 AS y, l.w * nw / 416 AS w, l.h * nh / 416 AS h
        FROM label_boxes l JOIN listed USING (image_id)
        WHERE y_class BETWEEN 0 AND 31 AND l.x > 0 AND l.x < 1 AND l.y > 0 AND l.y < 1 AND l.w > 0 AND l.h > 0
    ),
    fits AS (
        SELECT image_set, if(cell IS NULL, 0, {iou("t", "c")}) AS iou, least(t.w, c.w) * least(t.h, c.h) AS nested,
               coalesce(class_probs[y_class + 1]::DOUBLE, 0) AS p, coalesce(objectness::DOUBLE, 0) AS obj
        FROM truths t
        LEFT JOIN cells c ON c.image_id = t.image_id AND cell % 13 = floor(13 * t.x)
            AND cell // 13 % 13 = floor(13 * t.y)
        QUALIFY row_number() OVER (PARTITION BY t.image_id, box_no
                                   ORDER BY nested / (t.w * t.h + c.w * c.h - nested) DESC, cell) = 1
    ),
    everywhere AS (
        SELECT image_set, coalesce(sum(objectness::DOUBLE), 0) / (845 * count(DISTINCT image_id)) AS any_obj
        FROM listed LEFT JOIN cells USING (image_id) GROUP BY ALL
    )
    SELECT image_set, count(iou) AS truths, avg(iou) AS avg_iou, avg((iou > 0.5)::INT) AS recall,
           avg(p) AS avg_class, avg(obj) AS avg_obj, any_value(any_obj) AS avg_any_obj
    FROM everywhere LEFT JOIN fits USING (image_set) GROUP BY ALL
"""
