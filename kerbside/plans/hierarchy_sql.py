"""DuckDB SQL equivalents of the class hierarchy jobs."""

from kerbside.plans.shared_sql import model_list_sql, model_scores_sql

_TREE_CTES = f"""
    tree AS (
        SELECT line_no AS node, split_part(line_text, ' ', 1) AS node_name, split_part(line_text, ' ', 2)::INT AS parent
        FROM {model_list_sql("tree")}
    ),
    lineage AS (
        SELECT node, node AS above, 0 AS steps FROM tree
        UNION ALL
        SELECT l.node, parent, steps + 1 FROM lineage l JOIN tree t ON t.node = above WHERE parent >= 0
    ),
    true_nodes AS (
        SELECT DISTINCT image_id, above AS node
        FROM images JOIN tree ON contains(image_path, node_name) JOIN lineage USING (node) WHERE task = 'kinds'
    )"""

CLASS_TREE_LOAD = f"""
    WITH RECURSIVE {_TREE_CTES}
    SELECT node, node_name, parent, (sum(changes::INT) OVER (ORDER BY node))::INT AS group_no,
           node NOT IN (SELECT parent FROM tree) AS is_leaf,
           node_name IN (SELECT line_text FROM {model_list_sql("leaves")}) AS listed_leaf,
           (SELECT list(above ORDER BY steps)[2:] FROM lineage l WHERE l.node = t.node) AS ancestors,
           (SELECT count(*) FROM true_nodes n WHERE n.node = t.node) AS images
    FROM (SELECT *, coalesce(parent != lag(parent) OVER (ORDER BY node), false) AS changes FROM tree) t
"""

TREE_PROBABILITIES = f"""
    WITH RECURSIVE {_TREE_CTES}
    SELECT image_id, node, probability, if(node IN (SELECT parent FROM tree), 0, probability) AS leaf_probability,
           (SELECT min(line_no) FROM {model_list_sql("remap")} WHERE line_text::INT = node) AS flat_class
    FROM (SELECT image_id, node, product(scores[above + 1]) AS probability
          FROM {model_scores_sql("tree")} JOIN lineage ON above < len(scores) GROUP BY ALL)
"""

TREE_DESCENT = f"""
    WITH RECURSIVE {_TREE_CTES},
    scored AS {model_scores_sql("tree")},
    best AS (
        SELECT image_id, parent, node, node_name, scores[node + 1] AS score FROM scored JOIN tree ON node < len(scores)
        QUALIFY row_number() OVER (PARTITION BY image_id, parent ORDER BY score DESC, node) = 1
    ),
    walk AS (
        SELECT image_id, -1 AS node, NULL::VARCHAR AS node_name, 1::DOUBLE AS probability, 0 AS depth FROM scored
        UNION ALL
        SELECT image_id, b.node, b.node_name, probability * score, depth + 1
        FROM walk w JOIN best b USING (image_id) WHERE parent = w.node AND probability * score > 0.5
    )
    SELECT * FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY image_id)
"""

TREE_TRUTH = f"""
    WITH RECURSIVE {_TREE_CTES},
    entries AS (
        SELECT image_id, node, scores,
               CASE WHEN is_true THEN 1 WHEN bool_or(is_true) OVER (PARTITION BY image_id, parent) THEN 0 END AS entry
        FROM images JOIN tree ON task = 'kinds'
        LEFT JOIN (SELECT *, true AS is_true FROM true_nodes) USING (image_id, node)
        LEFT JOIN {model_scores_sql("tree")} USING (image_id)
    )
    SELECT image_id, list(entry ORDER BY node) AS truth_vector,
           sum(coalesce((entry - scores[node + 1]) ** 2, 0)) FILTER (scores IS NOT NULL) AS squared_error
    FROM entries GROUP BY ALL
"""
