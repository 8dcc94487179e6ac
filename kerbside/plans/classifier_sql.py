"""DuckDB SQL equivalents of the classifier validation jobs."""

from kerbside.plans.shared_sql import (
    NUMBER_PATTERN,
    derived_path_sql,
    model_list_sql,
    model_scores_sql,
    unnest_with_ordinality,
    tokens,
)

_GROUND_TRUTH_CTE = f"""
    truths AS (
        SELECT image_id, image_path, coalesce(image_set, 'none') AS image_set, coalesce(min(line_no), -1) AS truth
        FROM images LEFT JOIN {model_list_sql("kinds")} ON contains(image_path, line_text) GROUP BY ALL
    )"""


def _ranked_scores_sql(scores_sql: str) -> str:
    return f"""(
        SELECT image_id, (n - 1)::INT AS class_no, sum(s) AS score, count(*) AS passes,
               (row_number() OVER (PARTITION BY image_id ORDER BY sum(s) DESC, n))::INT AS rank_no
        FROM (SELECT image_id, {unnest_with_ordinality("scores::DOUBLE[]", "s", "n")} FROM {scores_sql}) GROUP BY image_id, n)"""


_RANKED_SCORES_A = _ranked_scores_sql(model_scores_sql("flat_a"))
_TOP_K_HIT_COLUMNS = """bool_or(class_no = truth AND rank_no = 1)::INT AS hit1,
    bool_or(class_no = truth AND rank_no <= 5)::INT AS hit5"""

PATH_LABELS = f"""
    SELECT image_id, list(hit::INT ORDER BY line_no) AS truth_vector, sum(hit::INT)::INT AS matches,
           coalesce(min(line_no) FILTER (hit), -1) AS first_class, sum(hit::INT) = 1 AS is_valid
    FROM (SELECT image_id, line_no, contains(image_path, line_text) AS hit FROM images
          JOIN {model_list_sql("kinds")} ON task = 'kinds')
    GROUP BY ALL
"""

TOP_LABELS = f"""
    SELECT image_id, rank_no, class_no, split_part(line_text, ' ', 1) AS class_name,
           split_part(line_text, ' ', 2)::DOUBLE AS class_value, score
    FROM {_RANKED_SCORES_A} JOIN {model_list_sql("weights")} ON line_no = class_no WHERE rank_no <= 5
"""

CLASSIFIER_ACCURACY = f"""
    WITH {_GROUND_TRUTH_CTE}
    SELECT image_id, truth, predicted, avg(hit1) OVER (ORDER BY image_id) AS top1,
           avg(hit5) OVER (ORDER BY image_id) AS top5
    FROM (SELECT image_id, truth, arg_min(class_no, rank_no) AS predicted, {_TOP_K_HIT_COLUMNS}
          FROM {_RANKED_SCORES_A} JOIN truths USING (image_id) GROUP BY ALL)
"""

MULTI_CROP_ACCURACY = f"""
    WITH {_GROUND_TRUTH_CTE}
    SELECT truth, count(*) AS images, sum(passes)::BIGINT AS passes, avg(hit1) AS top1, avg(hit5) AS top5
    FROM (SELECT image_id, truth, passes, {_TOP_K_HIT_COLUMNS}
          FROM {_ranked_scores_sql("(SELECT DISTINCT * FROM image_scores WHERE model_name = 'flat_a')")}
          JOIN truths USING (image_id)
          GROUP BY ALL)
    GROUP BY ALL
"""

SPLIT_ACCURACY = f"""
    WITH hits AS (
        SELECT row_number() OVER (ORDER BY image_id) - 1 AS n,
               bool_or(contains(image_path, line_text) AND rank_no = 1)::INT AS hit1,
               bool_or(contains(image_path, line_text) AND rank_no <= 5)::INT AS hit5
        FROM {_RANKED_SCORES_A} JOIN images USING (image_id) JOIN {model_list_sql("kinds")} ON line_no = class_no GROUP BY image_id
    ),
    slices AS (SELECT m, s, unnest(range(s)) AS split_no
        FROM (SELECT count(*) AS m, greatest(m // 1000, 1) AS s FROM hits))
    SELECT split_no, count(*) AS images, avg(hit1) AS top1, avg(hit5) AS top5,
           avg(avg(hit1)) OVER (ORDER BY split_no) AS mean_top1, avg(avg(hit5)) OVER (ORDER BY split_no) AS mean_top5
    FROM hits JOIN slices ON n >= split_no * m // s AND n < (split_no + 1) * m // s GROUP BY split_no
"""

FLIP_AVERAGE_EXPORT = f"""
    SELECT image_id, row_number() OVER (ORDER BY image_id) AS row_no, mixed AS scores,
           (list_position(mixed, list_max(mixed)) - 1)::INT AS predicted
    FROM (SELECT image_id, list_transform(a.scores, lambda s, i: 0.5 * s + 0.5 * b.scores[i]) AS mixed
          FROM {model_scores_sql("flat_a", 2)} a JOIN {model_scores_sql("flat_a", 7)} b USING (image_id))
"""

PAIRED_MODEL_TEST = f"""
    WITH {_GROUND_TRUTH_CTE},
    verdicts AS (
        SELECT image_set, one.class_no = truth AS a, other.class_no = truth AS b
        FROM {_RANKED_SCORES_A} one JOIN {_ranked_scores_sql(model_scores_sql("flat_b"))} other USING (image_id, rank_no)
        JOIN truths USING (image_id) WHERE rank_no = 1
    )
    SELECT image_set, count(*) FILTER (NOT a AND NOT b) AS both_wrong, count(*) FILTER (a AND NOT b) AS only_a,
           count(*) FILTER (b AND NOT a) AS only_b, count(*) FILTER (a AND b) AS both_right,
           (abs(only_a - only_b) - 1) ** 2 / nullif(only_a + only_b, 0) AS statistic
    FROM verdicts GROUP BY image_set
"""

_CODE_POSITIONS_CTE = f"""
    places AS (
        SELECT image_id, p, coalesce(image_set, 'none') AS image_set, scores[37 * p + 1 : 37 * p + 37] AS here,
               rpad(split_part(string_split(image_path, '/')[-1], '.', 1), 10, '.')[p + 1] AS truth,
               '0123456789abcdefghijklmnopqrstuvwxyz.'[list_position(here, list_max(here))] AS guess
        FROM (SELECT *, unnest(range(10)) AS p FROM {model_scores_sql("reader")}) JOIN images USING (image_id)
    )"""

CODE_READINGS = f"""
    WITH {_CODE_POSITIONS_CTE}
    SELECT image_id, string_agg(truth, '' ORDER BY p) AS code, string_agg(guess, '' ORDER BY p) AS reading,
           bool_and(truth = guess) AS is_right
    FROM places GROUP BY image_id
"""

CODE_READER_ACCURACY = f"""
    WITH {_CODE_POSITIONS_CTE},
    words AS (
        SELECT image_set, bool_and(truth = guess)::INT AS whole,
               count(*) FILTER (truth = guess AND truth != '.') AS hits,
               count(*) FILTER (truth != '.' OR guess != '.') AS used
        FROM places GROUP BY image_id, image_set
    )
    SELECT image_set, count(*) AS images, avg(whole) AS word_accuracy, sum(hits) / nullif(sum(used), 0) AS char_accuracy
    FROM words GROUP BY ALL
"""

_TARGET_PATH = derived_path_sql(
    ("images", "targets"), ("JPEGImages", "targets"), (".jpg", ".txt"), (".png", ".txt")
)

REGRESSION_ERRORS = f"""
    WITH errors AS (
        SELECT coalesce(image_set, 'none') AS image_set, {tokens("body")}[1] AS token,
               CASE WHEN regexp_full_match(token, '{NUMBER_PATTERN}') THEN abs(try_cast(token AS DOUBLE) - scores[1]) END AS d
        FROM images LEFT JOIN {model_scores_sql("regressor")} USING (image_id)
        LEFT JOIN raw_files ON file_path = {_TARGET_PATH}
        WHERE task = 'targets'
    )
    SELECT image_set, count(d) AS scored, count(*) - count(d) AS skipped, coalesce(sum(d), 0) AS l1,
           coalesce(sum(d * d), 0) AS l2, coalesce(sum(if(d < 1, d * d, 2 * d - 1)), 0) AS smooth_l1
    FROM errors GROUP BY ALL
"""
