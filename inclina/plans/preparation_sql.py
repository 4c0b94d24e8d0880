"""DuckDB SQL for the encoding and scaling jobs."""

from inclina.plans.datasets_sql import (
    ALL_FILLED_FEATURES,
    ALL_PROFILES,
    expand_template,
    unpivot_sql,
)
from inclina.schema import NUMERIC_FEATURES, PROFILE_COLUMNS, TEXT_FEATURES


def _entries(fit_condition: str) -> str:
    """Build SQL for one row per user and encoded feature; ``level`` is null for numeric ones."""
    return f"""
    WITH cells AS ({unpivot_sql(ALL_PROFILES, "side, usrid", PROFILE_COLUMNS)})
    SELECT side, usrid, place, level, if(level IS NULL, x, (x = level)::DOUBLE) AS x
    FROM cells LEFT JOIN (
        SELECT * FROM (SELECT DISTINCT place, x AS level FROM cells WHERE {fit_condition})
        QUALIFY count(*) OVER (PARTITION BY place) <= 10) USING (place)"""


ONE_HOT_PROFILES = f"""
    SELECT side, usrid,
           coalesce(list(x ORDER BY place) FILTER (level IS NULL), []) AS numbers,
           coalesce(list(x::INT ORDER BY place, level) FILTER (level IS NOT NULL), []) AS indicators
    FROM ({_entries("true")}) GROUP BY side, usrid"""

_Z_SCORE = """CASE WHEN min(#) OVER () < max(#) OVER ()
                   THEN (# - avg(#) OVER ()) / stddev_pop(#) OVER () END AS #"""

STANDARDIZED_PROFILES = f"""
    SELECT side, usrid, {expand_template(_Z_SCORE, PROFILE_COLUMNS)} FROM ({ALL_PROFILES})"""

ENCODED_PROFILE_MATRIX = f"""
    SELECT side, usrid, list(z ORDER BY level IS NOT NULL, place, level) AS features
    FROM (
        SELECT *, CASE WHEN min(fitted) OVER entry < max(fitted) OVER entry
                       THEN (x - avg(fitted) OVER entry) / stddev_pop(fitted) OVER entry
                       ELSE 0 END AS z
        FROM (SELECT *, if(side = 'train', x, NULL) AS fitted FROM ({_entries("side = 'train'")}))
        WINDOW entry AS (PARTITION BY place, level))
    GROUP BY side, usrid"""

_TEXT_TERMS = expand_template(
    "SELECT side, usrid, '#=' || #, 1 FROM records", TEXT_FEATURES, " UNION ALL "
)

SPARSE_RECORD_VECTORS = f"""
    WITH records AS ({ALL_FILLED_FEATURES}),
    cells AS (
        SELECT side, usrid, feature AS term, x
        FROM ({unpivot_sql("FROM records", "side, usrid", NUMERIC_FEATURES)})
        UNION ALL {_TEXT_TERMS}),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot,
               (count(*) OVER ())::INT AS dimension
        FROM (SELECT DISTINCT term FROM cells))
    SELECT side, usrid, dimension, list(slot ORDER BY slot) AS slots,
           list(x ORDER BY slot) AS entries
    FROM cells JOIN vocabulary USING (term) WHERE x <> 0 GROUP BY side, usrid, dimension"""
