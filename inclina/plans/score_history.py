"""Jobs that evaluate, export and merge the results of past scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from inclina.functions.literals import constant_dataframe
from inclina.operators.roc import approx_roc_auc, roc_auc, roc_curve
from inclina.schema import TARGET_COL, USER_ID_COL
from inclina.sources.inputs import read_input
from inclina.sources.score_files import read_runs, write_runs
from inclina.sources.store import Output, Table

RUN_NAME_COL = "run_name"


def roc_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run against the current labels."""
    return roc_curve(_load_labelled_scores(spark, input_dir), [RUN_NAME_COL])


def run_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return roc_auc(_load_labelled_scores(spark, input_dir), [RUN_NAME_COL])


def approx_run_auc(
    spark: SparkSession, input_dir: str, *, error: float = 0.001
) -> DataFrame:
    """Estimate the ROC AUC for each run from a bounded-size summary."""
    return approx_roc_auc(
        _load_labelled_scores(spark, input_dir), [RUN_NAME_COL], error=error
    )


def export_score_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run to a timestamped score file, then read back and return the exported runs."""
    scores_dir = Output(spark, output_dir).path("scores")
    return read_runs(
        spark, scores_dir, write_runs(_load_scores(spark, input_dir), scores_dir)
    )


def latest_scores_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the runs one at a time into a table holding each user's latest score."""
    scores_df = _load_scores(spark, input_dir)
    table = latest_scores(Output(spark, output_dir))
    for (run_name,) in scores_df.select(RUN_NAME_COL).distinct().collect():
        upsert_run_scores(
            table, run_name, scores_df.filter(col(RUN_NAME_COL) == run_name)
        )
    return table.compact()


def latest_scores(output: Output) -> Table:
    """Get or create the latest-scores table. Recency is based on run name, not arrival order."""

    def keep_latest_run(df: DataFrame) -> DataFrame:
        latest_score = F.max(struct(RUN_NAME_COL, TARGET_COL)).alias("newest")
        return df.groupBy(USER_ID_COL).agg(latest_score).select(USER_ID_COL, "newest.*")

    table = output.table("latest_scores", keep_latest_run)
    if not table.exists():
        table.write(
            constant_dataframe(
                output.spark,
                [],
                f"{USER_ID_COL} long, {RUN_NAME_COL} string, {TARGET_COL} double",
            )
        )
    return table


def upsert_run_scores(table: Table, run_name: str, scores_df: DataFrame) -> None:
    """Upsert one run's ``(usrid, target)`` rows. Null scores never overwrite existing ones."""
    table.add(
        run_name,
        scores_df.dropna(subset=[TARGET_COL]).select(
            USER_ID_COL, lit(run_name).alias(RUN_NAME_COL), TARGET_COL
        ),
    )


def _load_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load past scores, deduplicated by run and user."""
    scores_df = read_input(spark, input_dir, "past_scores")
    return scores_df.groupBy(RUN_NAME_COL, USER_ID_COL).agg(
        F.max("score").alias(TARGET_COL)
    )


def _load_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return _load_scores(spark, input_dir).join(
        read_input(spark, input_dir, "train_flg"), USER_ID_COL
    )
