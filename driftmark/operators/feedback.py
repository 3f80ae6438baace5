"""Join late-arriving feedback (ground truth labels and human review verdicts) to logged requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, lit, max_by, struct, when

from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import union_all


def get_final_verdicts(reviews: DataFrame) -> Lookup:
    """Return the latest non-null review `verdict` for each request."""
    latest_verdict = max_by("hallucinated", struct("reviewed_ts", "review_id")).alias(
        "verdict"
    )
    return Lookup(
        reviews.filter("hallucinated IS NOT NULL")
        .groupBy("request_id")
        .agg(latest_verdict)
    )


def get_latest_labels(labels: DataFrame) -> Lookup:
    """Return each request's latest non-null label as a `winner` struct of `labeled_ts`, `label_id` and `label`."""
    latest_label = F.max(struct("labeled_ts", "label_id", "label")).alias("winner")
    return Lookup(
        labels.filter("label IS NOT NULL").groupBy("request_id").agg(latest_label)
    )


def with_label_origin(log: DataFrame) -> DataFrame:
    """Prepare a log for late-arriving labels by adding `label_source` and null `labeled_ts` and `label_id` columns."""
    return log.selectExpr(
        "*",
        "if(label IS NULL, 'none', 'log') AS label_source",
        "cast(NULL AS timestamp) AS labeled_ts",
        "cast(NULL AS bigint) AS label_id",
    )


def is_superseded() -> Column:
    """Return whether the joined `winner` label is newer than the log row's current label."""
    return expr(
        "winner IS NOT NULL AND (winner.labeled_ts, winner.label_id) > (labeled_ts, label_id)"
    )


def apply_labels(log: DataFrame, latest_labels: Lookup) -> DataFrame:
    """Update each log row with its request's latest label, unless the row already has a newer one.

    `log` must have the columns added by `with_label_origin`. Updates are idempotent and order-independent.
    """
    new_values = {
        name: col(f"winner.{name}") for name in ("label", "labeled_ts", "label_id")
    }
    new_values["label_source"] = lit("late")
    updates = {
        name: when(is_superseded(), value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return (
        latest_labels.join(log, ["request_id"], "left")
        .withColumns(updates)
        .drop("winner")
    )


def running_max(
    df: DataFrame, key: str, ts_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each column in `value_cols` with its running maximum per `key`, ordered by `ts_col`.

    This acts as an as-of join without generating row pairs: probe rows hold nulls and reference rows hold values. Rows
    are first aggregated by key and timestamp, so a nightly load with one timestamp collapses to a single row. They are
    then partitioned by second and seeded with the preceding maximum, so a burst on a hot key is spread across tasks.
    """
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    per_timestamp = (
        df.groupBy(key, ts_col)
        .agg(*max_exprs)
        .withColumn("_second", date_trunc("second", ts_col))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        per_timestamp.groupBy(key, "_second")
        .agg(*max_exprs)
        .withColumns({name: F.max(name).over(preceding_window) for name in value_cols})
        .dropna(how="all", subset=list(value_cols))
        .withColumns({ts_col: col("_second"), "_seed": lit(True)})
    )
    running_window = Window.partitionBy(key, "_second").orderBy(ts_col)
    filled = union_all([per_timestamp, seeds]).withColumns(
        {name: F.max(name).over(running_window) for name in value_cols}
    )
    max_values = (
        filled.filter("_seed IS NULL")
        .dropna(how="all", subset=list(value_cols))
        .select(key, ts_col, *value_cols)
    )
    return (
        Lookup(max_values)
        .join(df.drop(*value_cols), [key, ts_col], "left")
        .select(*df.columns)
    )
