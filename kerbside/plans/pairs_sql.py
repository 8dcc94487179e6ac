"""DuckDB reference queries for the pairwise comparison jobs that can be expressed in SQL."""

from kerbside.plans.shared_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    derived_path_sql,
    non_blank_lines_sql,
    unnest_with_ordinality,
    tokens,
)

_LABELLED_PAIRS_CTES = f"""
    overlaps_read AS (
        SELECT image_id, try_cast({tokens("line")}[1] AS INT) AS class_no,
               try_cast({tokens("line")}[2] AS DOUBLE) AS overlap
        FROM (SELECT image_id, {unnest_with_ordinality(non_blank_lines_sql(), "line", "n")}
              FROM images JOIN raw_files ON file_path = {derived_path_sql(("imgs", "labels"), ("jpg", "txt"))})
        QUALIFY bool_and(regexp_full_match(line, '{WHITESPACE_PATTERN}*{INTEGER_PATTERN}{WHITESPACE_PATTERN}+{NUMBER_PATTERN}{WHITESPACE_PATTERN}*'))
                OVER (PARTITION BY image_id ORDER BY n)
    ),
    strengths AS (
        SELECT image_id, class_no, greatest(max(overlap), 0) AS strength
        FROM (SELECT image_id, unnest(range(20))::INT AS class_no FROM images)
        LEFT JOIN overlaps_read USING (image_id, class_no)
        GROUP BY ALL
    ),
    decided AS (
        SELECT p.image_id, pass_no, a.class_no, partner_id, a.strength, b.strength AS partner_strength,
               a.strength > b.strength AS image_wins, scores
        FROM (SELECT DISTINCT * FROM image_scores WHERE model_name = 'judge') p
        JOIN strengths a ON a.image_id = p.image_id
        JOIN strengths b ON b.image_id = partner_id AND b.class_no = a.class_no
        WHERE (a.strength > 0.5 AND b.strength < 0.5) OR (a.strength < 0.5 AND b.strength > 0.5)
    )"""

PAIR_PREFERENCE_TRUTH = (
    f"WITH {_LABELLED_PAIRS_CTES} SELECT * EXCLUDE (scores) FROM decided"
)

PAIR_PREFERENCE_ACCURACY = f"""
    WITH {_LABELLED_PAIRS_CTES}
    SELECT coalesce(class_no, -1) AS class_no, count(*) AS decided, count(*) FILTER (is_right) AS correct,
           avg(is_right::INT) AS accuracy
    FROM (SELECT class_no, (scores[2 * class_no + 1] < scores[2 * class_no + 2]) != image_wins AS is_right
          FROM decided WHERE scores IS NOT NULL)
    GROUP BY ROLLUP (class_no)
"""

PAIRWISE_RANKING = """
    WITH played AS (
        SELECT DISTINCT image_id, partner_id, pass_no, scores[15] > scores[16] AS won FROM image_scores
        WHERE model_name = 'judge' AND scores IS NOT NULL AND partner_id != image_id
    )
    SELECT image_id, count(*) AS games, count(*) FILTER (won) AS wins,
           row_number() OVER (ORDER BY wins DESC, games, image_id) AS rank_no
    FROM (SELECT image_id, won FROM played UNION ALL SELECT partner_id, NOT won FROM played) GROUP BY image_id
"""
