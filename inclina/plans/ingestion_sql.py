"""DuckDB SQL for raw file validation and ingestion."""

from inclina.plans.datasets_sql import (
    PROFILE,
    NULLABLE_PROFILE,
    compact_feature_table,
    expand_template,
)
from inclina.schema import PROFILE_COLUMNS

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _headers_sql(table: str) -> str:
    return rf"""
    SELECT file_name,
           string_split(regexp_replace(raw_line, '^\x{{FEFF}}|\r$', '', 'g'), chr(9)) AS header
    FROM {table} WHERE line_no = 1"""


def _records_sql(table: str) -> str:
    return rf"""
    SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS fields
    FROM {table} WHERE line_no > 1 AND raw_line NOT IN ('', chr(13))"""


def _validation_sql(
    table: str, column_types: dict[str, str], checks: str, last_wins: bool
) -> str:
    typed_columns = ", ".join(
        f"CASE WHEN verdict = 'ok' AND {name} <> '' "
        f"""{"" if sql_type == "VARCHAR" else f"AND {name} NOT IN ('NA', 'NaN')"} """
        f"THEN try_cast({name} AS {sql_type}) END AS {name}"
        for name, sql_type in column_types.items()
    )
    return f"""
    SELECT file_name, line_no,
           CASE WHEN {last_wins} AND verdict = 'ok' AND 1 < row_number() OVER (
                    PARTITION BY verdict, try_cast(judged.usrid AS BIGINT)
                    ORDER BY file_name DESC, line_no DESC)
                THEN 'superseded' ELSE verdict END AS status,
           {typed_columns}
    FROM (
        SELECT *, CASE
            WHEN header IS NULL OR NOT list_has_all(header, [{expand_template("upper('#')", column_types)}])
                THEN 'header'
            WHEN len(fields) <> len(header) THEN 'fields'
            WHEN NOT regexp_full_match(usrid, '[0-9]{{1,18}}') THEN 'usrid'
            {checks}
            ELSE 'ok' END AS verdict
        FROM (SELECT *, {expand_template("fields[list_position(header, upper('#'))] AS #", column_types)}
              FROM ({_records_sql(table)}) LEFT JOIN ({_headers_sql(table)}) USING (file_name))) judged"""


INGEST_EVENT_LOG = _validation_sql(
    "log_lines",
    {"usrid": "BIGINT", "evt_lbl": "VARCHAR", "occ_tim": "TIMESTAMP", "tch_typ": "INT"},
    f"""WHEN occ_tim <> '' AND NOT (regexp_full_match(occ_tim, '{_TIMESTAMP_PATTERN}')
             AND occ_tim > '0001' AND try_cast(occ_tim AS TIMESTAMP) IS NOT NULL) THEN 'time'
        WHEN NOT regexp_full_match(tch_typ, '(-?[0-9]{{1,9}})?') THEN 'channel'""",
    last_wins=False,
)

_IS_VALID_NUMBER = f"""(# IN ('', 'NA', 'NaN') OR regexp_full_match(#, '{_DECIMAL_PATTERN}')
                    AND coalesce(isfinite(try_cast(# AS DOUBLE)), false))"""

INGEST_PROFILES = _validation_sql(
    "agg_lines",
    {"usrid": "BIGINT", **dict.fromkeys(PROFILE_COLUMNS, "DOUBLE")},
    f"WHEN NOT ({expand_template(_IS_VALID_NUMBER, PROFILE_COLUMNS, ' AND ')}) THEN 'number'",
    last_wins=True,
)

INGEST_LABELS = _validation_sql(
    "flg_lines",
    {"usrid": "BIGINT", "flag": "INT"},
    "WHEN flag NOT IN ('0', '1') THEN 'flag'",
    last_wins=True,
)

INFER_FILE_SCHEMAS = expand_template(
    f"""
    SELECT '#' AS table_name, file_name, field_no::INT AS field_no, field_name,
           CASE WHEN bool_and(regexp_full_match(x, '-?[0-9]{{1,18}}')) FILTER (present)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(x, '{_DECIMAL_PATTERN}')) FILTER (present) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (present) AS present_values,
           count(*) FILTER (NOT present) AS missing_values
    FROM (SELECT file_name, len(header) AS width, generate_subscripts(header, 1) AS field_no,
                 unnest(header) AS field_name FROM ({_headers_sql("#")}))
    LEFT JOIN (SELECT *, x NOT IN ('', 'NA', 'NaN') AS present FROM (
                   SELECT file_name, len(fields) AS width, unnest(fields) AS x,
                          generate_subscripts(fields, 1) AS field_no FROM ({_records_sql("#")})))
        USING (file_name, width, field_no)
    GROUP BY file_name, field_no, field_name""",
    ("flg_lines", "agg_lines", "log_lines"),
    " UNION ALL ",
)

FEATURE_TABLE_FROM_FILES = compact_feature_table(
    f"""(SELECT usrid, flag FROM ({INGEST_LABELS}) WHERE status = 'ok')
    LEFT JOIN (SELECT usrid, {PROFILE} FROM ({INGEST_PROFILES}) WHERE status = 'ok')
        USING (usrid)""",
    "usrid, flag",
    f"FROM ({INGEST_EVENT_LOG}) WHERE status = 'ok'",
)

PROFILE_UPSERT = f"""
    WITH changes AS (SELECT usrid, {PROFILE} FROM ({INGEST_PROFILES}) WHERE status = 'ok')
    SELECT usrid, 'kept' AS origin, {NULLABLE_PROFILE}
    FROM train_agg WHERE usrid NOT IN (SELECT usrid FROM changes)
    UNION ALL
    SELECT usrid, if(usrid IN (SELECT usrid FROM train_agg), 'replaced', 'inserted'), {PROFILE}
    FROM changes"""
