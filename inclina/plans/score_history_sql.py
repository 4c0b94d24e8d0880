"""DuckDB SQL for the score history jobs."""

_LABELLED_SCORES = """
    SELECT DISTINCT run_name, usrid, score, flag
    FROM past_scores JOIN train_flg USING (usrid) WHERE score IS NOT NULL"""

ROC_POINTS = f"""
    SELECT DISTINCT run_name, score AS threshold,
           (sum(flag) OVER from_top)::BIGINT AS true_positives,
           (sum(1 - flag) OVER from_top)::BIGINT AS false_positives,
           sum(flag) OVER from_top / nullif(sum(flag) OVER run, 0) AS tpr,
           sum(1 - flag) OVER from_top / nullif(sum(1 - flag) OVER run, 0) AS fpr
    FROM ({_LABELLED_SCORES})
    WINDOW run AS (PARTITION BY run_name),
           from_top AS (PARTITION BY run_name ORDER BY score DESC)"""

RUN_AUC = f"""
    SELECT run_name, sum(flag)::BIGINT AS positives, sum(1 - flag)::BIGINT AS negatives,
           (sum(flag * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY run_name ORDER BY score)
                    + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mid_rank
          FROM ({_LABELLED_SCORES}))
    GROUP BY run_name"""

EXPORT_SCORE_FILES = "SELECT DISTINCT run_name, usrid, score AS target FROM past_scores"

LATEST_SCORES_UPSERT = """
    SELECT usrid, max(run_name) AS run_name, arg_max(score, run_name) AS target
    FROM past_scores WHERE score IS NOT NULL GROUP BY usrid"""
