"""DuckDB SQL for the feature selection jobs."""

from inclina.plans.datasets_sql import (
    CROSSES,
    FILLED_FEATURES,
    FILLED_PROFILE,
    LABELLED_PROFILES,
    PROFILE,
    TRAINING_FEATURES,
    correlation,
    unpivot_sql,
)
from inclina.plans.exploration_sql import PRODUCT_VALUES
from inclina.schema import NUMERIC_FEATURES

CROSS_PRUNING = f"""
    SELECT *, coalesce(corr_left > 0.85 OR corr_right > 0.85, false) AS redundant,
           coalesce(corr_flag <= 0.1, false) AS weak, redundant OR weak AS dropped
    FROM (
        SELECT feature AS cross_name, {correlation("x", "a")} AS corr_left,
               {correlation("x", "b")} AS corr_right, {correlation("x", "flag")} AS corr_flag
        FROM (SELECT feature, x, flag,
                     parents[split_part(feature, '_', 1)[2:]::INT] AS a,
                     parents[split_part(feature, '_', 2)[2:]::INT] AS b
              FROM ({unpivot_sql(LABELLED_PROFILES, f"flag, [{PROFILE}] AS parents", CROSSES)}))
        GROUP BY feature)"""

CROSS_PRUNING_FROM_MATRIX = f"""
    SELECT cross_name, redundant, weak FROM ({CROSS_PRUNING}) WHERE dropped"""

_TRAIN_TEST_PROFILES = f"""
    SELECT 'train' AS side, * FROM ({LABELLED_PROFILES})
    UNION ALL SELECT 'test', usrid, NULL, {FILLED_PROFILE} FROM test_agg"""

PRUNED_CROSS_TABLE = f"""
    SELECT side, usrid, flag, coalesce(list(x ORDER BY place) FILTER (NOT dropped), []) AS crosses
    FROM ({unpivot_sql(_TRAIN_TEST_PROFILES, "side, usrid, flag", CROSSES)})
    JOIN ({CROSS_PRUNING}) ON feature = cross_name
    GROUP BY side, usrid, flag"""

PRODUCT_SCREENING = f"""
    SELECT feature, {correlation("x", "flag")} AS corr_flag,
           coalesce(corr_flag > 0.1, false) AS selected
    FROM ({PRODUCT_VALUES}) GROUP BY feature"""

_FILLED_TRAINING_FEATURES = f"SELECT flag, {FILLED_FEATURES} FROM ({TRAINING_FEATURES})"

WEAK_FEATURE_REMOVAL = f"""
    SELECT feature, {correlation("x", "flag")} AS corr_flag,
           coalesce(corr_flag < 0.01, false) AS dropped
    FROM ({unpivot_sql(_FILLED_TRAINING_FEATURES, "flag", NUMERIC_FEATURES)}) GROUP BY feature"""

PRUNE_MATRIX_FILE = r"""
    WITH lines AS (
        SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS fields
        FROM corr_lines
    ), headers AS (
        SELECT file_name, fields[2:] AS names FROM lines WHERE line_no = 1
    ), cells AS (
        SELECT file_name, row_name, name, first(text ORDER BY line_no, place) AS text
        FROM (SELECT file_name, line_no, fields[1] AS row_name, unnest(names) AS name,
                     unnest(fields[2:]) AS text, generate_subscripts(names, 1) AS place
              FROM lines JOIN headers USING (file_name)
              WHERE line_no > 1 AND len(fields) = len(names) + 1)
        GROUP BY file_name, row_name, name
    ), numbers AS (
        SELECT file_name AS file, row_name, name, try_cast(text AS DOUBLE) AS x FROM cells
        WHERE regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(x)
    ), crosses AS (
        SELECT DISTINCT file_name, cross_name, split_part(cross_name, '_', 1) AS one,
               regexp_replace(cross_name[length(one) + 2:], '_(plus|sub|mul)$', '') AS other
        FROM (SELECT file_name, unnest(names) AS cross_name FROM headers)
        WHERE starts_with(cross_name, 'V') AND contains(cross_name, '_')
    )
    SELECT file_name, cross_name, a.x AS corr_left, b.x AS corr_right, c.x AS corr_flag,
           coalesce(a.x > 0.85 OR b.x > 0.85, false) AS redundant,
           coalesce(c.x <= 0.1, false) AS weak, redundant OR weak AS dropped
    FROM crosses
    LEFT JOIN numbers a ON a.file = file_name AND a.row_name = one AND a.name = cross_name
    LEFT JOIN numbers b ON b.file = file_name AND b.row_name = other AND b.name = cross_name
    LEFT JOIN numbers c ON c.file = file_name AND c.row_name = cross_name AND c.name = 'FLAG'
"""
