"""DuckDB SQL equivalents of the dataset jobs that can be expressed in SQL."""

from kerbside.plans.shared_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    non_blank_lines_sql,
    model_list_sql,
    unnest_with_ordinality,
    tokens,
)

TRAINING_LISTS = """
    SELECT list_name,
           row_number() OVER (PARTITION BY list_name ORDER BY edition, image_set = 'test', image_set = 'val', image_id)
               AS line_no,
           image_id, '/data' || image_path AS full_path
    FROM (SELECT *, unnest([edition || '_' || image_set, 'train.all', 'train']) AS list_name FROM images)
    WHERE task = 'xml' AND image_set IN ('train', 'val', 'test') AND NOT (list_name = 'train' AND image_set = 'test')
"""

FOLD_SPLIT = """
    SELECT image_id, task, list_pos, i::INT AS fold, if(i = 3, 'test', 'train') AS side, list_pos // 64 AS batch_no
    FROM (SELECT *, row_number() OVER (PARTITION BY task ORDER BY image_id) - 1 AS list_pos,
                 count(*) OVER (PARTITION BY task) AS n FROM images)
    JOIN range(10) folds(i) ON n * i // 10 <= list_pos AND list_pos < n * (i + 1) // 10
"""


def _file_lines_sql(extension: str) -> str:
    return f"""(SELECT file_path, {unnest_with_ordinality(non_blank_lines_sql(), "line", "row_no")}
        FROM raw_files WHERE suffix(file_path, '{extension}'))"""


NUMERIC_CSV_LOAD = f"""
    WITH parsed AS (
        SELECT file_path, row_no,
               list_transform(string_split(line, ','), lambda f: if(
                   regexp_full_match(f, '{WHITESPACE_PATTERN}*{NUMBER_PATTERN}'), try_cast({tokens("f")}[1] AS DOUBLE), 'NaN'::DOUBLE)) AS v,
               first_value(len(string_split(line, ','))) OVER (PARTITION BY file_path ORDER BY row_no) AS n
        FROM {_file_lines_sql(".csv")}
    )
    SELECT file_path, row_no, list_transform(range(2, n + 1), lambda i: coalesce(v[i], 0)) AS features,
           CASE WHEN trunc(v[1]) BETWEEN 0 AND 9 THEN trunc(v[1])::INT END AS class_no,
           list_transform(range(10), lambda c: if(c = trunc(v[1]), 1, 0)) AS one_hot
    FROM parsed
"""

QUOTED_CSV_FIELDS = rf"""
    WITH pieces AS (
        SELECT *, len(piece) - len(replace(piece, '"', '')) AS quotes,
               (sum(quotes) OVER (PARTITION BY file_path, row_no ORDER BY n) - quotes) % 2 = 0 AS opens
        FROM (SELECT file_path, row_no, {unnest_with_ordinality("string_split(line, ',')", "piece", "n")}
              FROM {_file_lines_sql(".notes")})
    )
    SELECT file_path, row_no, field_no, string_agg(piece, ',' ORDER BY n) AS field_text,
           regexp_replace(field_text, '[ \t]', '', 'g') AS stripped
    FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY file_path, row_no ORDER BY n))::INT AS field_no FROM pieces)
    GROUP BY file_path, row_no, field_no
"""

NEXT_TOKEN_PAIRS = f"""
    WITH read AS (
        SELECT file_path, token_no, try_cast(piece AS INT) AS token
        FROM (SELECT file_path, {unnest_with_ordinality(tokens("body"), "piece", "token_no")} FROM raw_files
              WHERE suffix(file_path, '.tok'))
        QUALIFY bool_and(regexp_full_match(piece, '{INTEGER_PATTERN}')) OVER (PARTITION BY file_path ORDER BY token_no)
    ),
    linked AS (
        SELECT *, coalesce(lead(token) OVER file, first_value(token) OVER file) AS next_token
        FROM read WINDOW file AS (PARTITION BY file_path ORDER BY token_no)
    )
    SELECT linked.*, a.line_text AS word, b.line_text AS next_word,
           word IS NOT NULL AND next_word IS NOT NULL AS is_valid
    FROM linked LEFT JOIN {model_list_sql("vocab")} a ON a.line_no = token
    LEFT JOIN {model_list_sql("vocab")} b ON b.line_no = next_token
"""

TEXT_PERPLEXITY = """
    WITH bytes AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS symbols FROM documents
        WHERE strlen(text) > 1),
    pairs AS (
        SELECT doc_id, a, b, count(*) AS n
        FROM (SELECT doc_id, unnest(symbols[:-2]) AS a, unnest(symbols[2:]) AS b FROM bytes) GROUP BY ALL
    ),
    model AS (SELECT a, b, sum(n) / sum(sum(n)) OVER (PARTITION BY a) AS p FROM pairs GROUP BY a, b),
    scored AS (
        SELECT doc_id, sum(n)::BIGINT AS symbols, 1 + sum(if(b IN ('20', '09', '0A'), n, 0))::BIGINT AS words,
               sum(-n * log2(p)) AS bits
        FROM pairs JOIN model USING (a, b) GROUP BY ALL
    )
    SELECT doc_id, symbols, words, 2 ** (bits / symbols) AS perplexity,
           CASE WHEN bits / words <= 1000 THEN 2 ** (bits / words) END AS word_perplexity
    FROM scored
"""

_FINITE_VECTORS = """(SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda e: isfinite(e))) = len(embedding))"""

VECTOR_NORMALISE = f"""
    SELECT vec_id, total, mean, variance, sqrt(squares) AS norm, sqrt(squares / len(v)) AS rms,
           CASE WHEN highest > lowest THEN list_transform(v, lambda e: (e - mean) / sqrt(variance)) END AS standardised,
           CASE WHEN highest - lowest < 1e-9 THEN v
               ELSE list_transform(v, lambda e: (e - lowest) / (highest - lowest)) END AS scaled
    FROM (SELECT *, list_sum(v) AS total, list_avg(v) AS mean, list_var_pop(v) AS variance,
                 list_dot_product(v, v) AS squares,
                 list_min(v) AS lowest, list_max(v) AS highest FROM {_FINITE_VECTORS})
"""

MEAN_VECTOR_DISTANCE = f"""
    SELECT vec_id, label, sqrt(sum(square)) AS distance, sqrt(sum(square) FILTER (n % 10 = 1)) AS stride_distance
    FROM (SELECT *, (e - avg(e) OVER (PARTITION BY label, n)) ** 2 AS square
          FROM (SELECT vec_id, label, {unnest_with_ordinality("v", "e", "n")} FROM {_FINITE_VECTORS} WHERE label IS NOT NULL AND len(v) = 64))
    GROUP BY ALL
"""
