"""DuckDB reference SQL for the event log jobs."""

from inclina.plans.datasets_sql import expand_template, log_features

USER_LOG_FEATURES = log_features("FROM train_log UNION ALL FROM test_log")

ENRICHED_EVENTS = """
    SELECT * EXCLUDE (pieces),
           month(occ_tim)::INT AS "month", day(occ_tim)::INT AS "day",
           hour(occ_tim)::INT AS "hour", minute(occ_tim)::INT AS "minute",
           epoch(occ_tim)::BIGINT AS epoch_seconds,
           pieces[1] AS evt_lbl_1, pieces[2] AS evt_lbl_2, pieces[3] AS evt_lbl_3,
           CASE WHEN len(pieces) > 2 THEN array_to_string(pieces[3:], '-') END AS evt_lbl_last
    FROM (SELECT *, string_split(evt_lbl, '-') AS pieces FROM train_log)"""

LEVEL_COUNTS = """
    SELECT usrid, level_no, string_split(evt_lbl, '-')[level_no] AS code, count(*) AS events
    FROM (SELECT *, unnest([1, 2, 3]) AS level_no FROM train_log)
    WHERE code IS NOT NULL GROUP BY ALL"""

TOP_SUFFIX_FREQUENCY = f"""
    SELECT usrid, max(events) AS max_accur
    FROM (SELECT usrid, evt_lbl_last, count(evt_lbl_last) AS events
          FROM ({ENRICHED_EVENTS}) GROUP BY usrid, evt_lbl_last)
    GROUP BY usrid"""

TIME_BUCKET_COUNTS = """
    SELECT usrid, grain,
           CASE WHEN grain IN ('day', 'day_hour') THEN day(occ_tim)::INT END AS "day",
           CASE WHEN grain IN ('hour', 'day_hour') THEN hour(occ_tim)::INT END AS "hour",
           CASE WHEN grain = 'minute' THEN minute(occ_tim)::INT END AS "minute",
           count(*) AS events
    FROM (SELECT *, unnest(['day', 'hour', 'minute', 'day_hour']) AS grain FROM train_log)
    WHERE occ_tim IS NOT NULL GROUP BY ALL"""


def _value_domains_sql(split: str, users_table: str) -> str:
    calendar_template = (
        f"SELECT '{split}' AS side, '#' AS field_name, #(occ_tim) AS field_value"
    )
    return f"""
    {expand_template(f"{calendar_template} FROM {split}_log", ("month", "day", "hour", "minute"), " UNION ")}
    UNION SELECT '{split}', 'web', count(*) FILTER (tch_typ = 1)
    FROM {users_table} LEFT JOIN {split}_log USING (usrid) GROUP BY usrid"""


LOG_VALUE_DOMAINS = f"{_value_domains_sql('train', 'train_flg')} UNION {_value_domains_sql('test', 'test_agg')}"

USER_LOOKUP = """
    SELECT *, count(*) OVER () AS evt_lbl_len, count(DISTINCT evt_lbl) OVER () AS evt_lbl_set_len
    FROM train_log WHERE usrid = 10002"""
