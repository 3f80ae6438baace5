"""Response quality of LLM agents: groundedness in the retrieved context, and overconfident wording.

The operators take a log with the standard column names; those that report per period expect `metric_time`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    length,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from driftmark.functions.text import (
    meets_support_threshold,
    is_overconfident,
    is_supported,
    count_shared_tokens,
    tokens,
    words,
)
from driftmark.functions.values import column, quoted
from driftmark.operators.psi import compute_psi, with_shares
from driftmark.operators.ranking import top_rows
from driftmark.operators.reshape import named_agents, union_all, with_period
from driftmark.operators.traffic import (
    QUALITY_METRICS,
    row_measures,
    compute_traffic_means,
    aggregate_traffic,
)
from driftmark.settings import LLM_AGENT


def is_ungrounded() -> Column:
    """Return the hallucination proxy: true when the retrieved context does not support the response."""
    return ~is_supported(col("response"), col("retrieved_context"))


def with_token_counts(log: DataFrame) -> DataFrame:
    """Add the counts `response_tokens` and `shared_tokens` (response tokens that also appear in the context)."""
    response_tokens = col("_tokens")
    counts = {
        "response_tokens": size(response_tokens),
        "shared_tokens": count_shared_tokens(response_tokens, col("retrieved_context")),
    }
    return (
        log.withColumn("_tokens", tokens(col("response")))
        .withColumns(counts)
        .drop("_tokens")
    )


def with_grounding(log: DataFrame) -> DataFrame:
    """Add the token counts and the two 0/1 flags `is_grounded_proxy` and `hallucination_proxy`."""
    is_grounded = meets_support_threshold(
        col("shared_tokens"), col("response_tokens")
    ).cast("int")
    return with_token_counts(log).withColumns(
        {"is_grounded_proxy": is_grounded, "hallucination_proxy": 1 - is_grounded}
    )


def with_overconfidence(log: DataFrame) -> DataFrame:
    """Add `response_length` in code points and the 0/1 `overconfident_language_flag`."""
    flag = is_overconfident(col("response")).cast("int")
    return log.withColumns(
        {"response_length": length("response"), "overconfident_language_flag": flag}
    )


def grounding_counts(log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `request_count` and `ungrounded_count` per group."""
    grouped = log.select(*group_cols, is_ungrounded().alias("ungrounded")).groupBy(
        *group_cols
    )
    return grouped.agg(
        count("*").alias("request_count"),
        count_if("ungrounded").alias("ungrounded_count"),
    )


def hourly_grounding(log: DataFrame) -> DataFrame:
    """Compute `grounding_counts` per named agent and UTC hour. Rows per agent are bounded by the time range."""
    return grounding_counts(
        with_period(named_agents(log), "hour"), ["agent_name", "metric_time"]
    )


def quality_measures() -> dict[str, Column]:
    """Return the row-level expression for each of the `QUALITY_METRICS` of an agent log."""
    return {
        metric: expr
        for metric, expr in row_measures(LLM_AGENT).items()
        if metric in QUALITY_METRICS
    }


def quality_sums(
    log: DataFrame, group_cols: Sequence[str], measured: bool = False
) -> DataFrame:
    """Compute mergeable sums with `aggregate_traffic`. Set `measured` if the log has `quality_measures` columns."""
    precomputed = (
        {metric: col(metric) for metric in QUALITY_METRICS} if measured else {}
    )
    return aggregate_traffic(log, group_cols, row_measures(LLM_AGENT) | precomputed)


def quality_rates(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute request count, mean response length, and hallucination and overconfidence rates from `quality_sums`."""
    return compute_traffic_means(sums).select(
        *group_cols, "request_count", *QUALITY_METRICS
    )


def quality_cube(log: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute response quality and distinct requests for every subset of `dimensions`; `rolled_up` is the grouping ID.

    A distinct count in a cube would shuffle every ID once per grouping set. Nearly all requests fall in a single
    cell and their counts are additive, so only the IDs of requests that span cells are passed to the cube.
    """
    flags = is_ungrounded().alias("ungrounded"), is_overconfident(
        col("response")
    ).alias("overconfident")
    per_request = (
        log.select("request_id", *dimensions, *flags)
        .groupBy("request_id", *dimensions)
        .agg(
            count("*").alias("rows"),
            count_if("ungrounded").alias("ungrounded"),
            count_if("overconfident").alias("overconfident"),
        )
    )
    spans_cells = count("*").over(Window.partitionBy("request_id")) > 1
    cells = (
        per_request.withColumn("spanning_id", when(spans_cells, col("request_id")))
        .groupBy(*dimensions, "spanning_id")
        .agg(
            count_if(col("spanning_id").isNull()).alias("single_cell_requests"),
            *(
                F.sum(name).alias(name)
                for name in ("rows", "ungrounded", "overconfident")
            ),
        )
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("request_count"),
        (F.sum("single_cell_requests") + count_distinct("spanning_id")).alias(
            "distinct_requests"
        ),
        (F.sum("ungrounded") / F.sum("rows")).alias("hallucination_rate_proxy"),
        (F.sum("overconfident") / F.sum("rows")).alias("overconfidence_rate"),
    )
    return cube.select(
        "rolled_up", *(name for name in cube.columns if name != "rolled_up")
    )


def answer_overlap(log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the fraction of responses supported by their expected answer, among rows that have one."""
    expected = col("expected_answer")
    flags = expected.isNotNull().alias("expected"), is_supported(
        col("response"), expected
    ).alias("matched")
    counts = (
        log.select(*group_cols, *flags)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("request_count"),
            count_if("expected").alias("expected_count"),
            count_if("matched").alias("matched_count"),
        )
    )
    return counts.withColumn(
        "answer_overlap_rate", try_divide("matched_count", "expected_count")
    )


def vocabulary_drift(
    baseline: DataFrame, log: DataFrame, text_col: str = "response"
) -> DataFrame:
    """Run `compute_psi` on a text column's vocabulary per period, counting each token once per row."""
    texts = union_all(
        [log.select("metric_time", quoted(text_col)), baseline.select(quoted(text_col))]
    )
    exploded_tokens = texts.select(
        "metric_time", explode(tokens(column(text_col))).alias("bucket")
    )
    counts = exploded_tokens.groupBy("metric_time", "bucket").agg(
        count("*").alias("row_count")
    )
    return compute_psi(
        with_shares(counts.withColumn("feature_name", lit(text_col)), ["feature_name"]),
        ["feature_name"],
    )


def sweep_thresholds(
    labelled_log: DataFrame, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Evaluate the hallucination proxy against the `verdict` labels at each overlap threshold.

    Returns one row per threshold, even if the input is empty.
    """
    # Thresholds are integers, so flooring the overlap percentage does not change the comparison.
    overlap_percent = F.expr(
        "if(response_tokens = 0, -1, 100L * shared_tokens DIV response_tokens)"
    ).alias("percent")
    histogram = (
        with_token_counts(labelled_log).groupBy(overlap_percent, "verdict").count()
    )
    # The collected list is small: at most 102 overlap values times two verdicts.
    cells = histogram.agg(
        collect_list(struct("percent", "verdict", "count")).alias("cells")
    )

    def outcome_count_sql(comparison: str, verdict: bool) -> str:
        condition = (
            f"cell.percent {comparison} threshold_percent AND cell.verdict = {verdict}"
        )
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.count, 0L))"

    confusion_counts = cells.withColumn(
        "threshold_percent", explode(lit(list(percents)))
    ).selectExpr(
        "threshold_percent",
        f"{outcome_count_sql('<', True)} AS true_positives",
        f"{outcome_count_sql('<', False)} AS false_positives",
        f"{outcome_count_sql('>=', True)} AS false_negatives",
        f"{outcome_count_sql('>=', False)} AS true_negatives",
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS proxy_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS proxy_recall",
    )


def build_review_queue(
    log: DataFrame, group_cols: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each group's top ungrounded responses: overconfident first, then by lowest overlap and most tokens."""
    ungrounded = with_token_counts(log.filter(is_ungrounded())).filter(
        "response_tokens > 0"
    )
    candidates = ungrounded.select(
        *group_cols,
        "request_id",
        is_overconfident(col("response")).alias("overconfident"),
        try_divide("shared_tokens", "response_tokens").alias("overlap"),
        "response_tokens",
    )
    order_by = [
        desc("overconfident"),
        asc("overlap"),
        desc("response_tokens"),
        asc("request_id"),
    ]
    queue = top_rows(candidates, group_cols, order_by, top_n)
    return queue.select(
        *group_cols,
        "place",
        "request_id",
        "overconfident",
        "overlap",
        "response_tokens",
    )


def find_unsupported_terms(
    log: DataFrame, group_cols: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return each group's response tokens most often missing from the retrieved context, ignoring null contexts."""
    exploded_tokens = (
        log.filter(col("retrieved_context").isNotNull())
        .withColumn("own", tokens(col("response")))
        .withColumn("lacking", array_except("own", words(col("retrieved_context"))))
        .select(*group_cols, size("lacking").alias("lacking_count"), "lacking", "own")
        # The union lists the unsupported tokens first, so they can be identified by position.
        .select(
            *group_cols,
            "lacking_count",
            posexplode(array_union("lacking", "own")).alias("position", "token"),
        )
    )
    counts = exploded_tokens.groupBy(*group_cols, "token").agg(
        count_if(col("position") < col("lacking_count")).alias("unsupported_count"),
        count("*").alias("response_count"),
    )
    order_by = [desc("unsupported_count"), asc("token")]
    terms = top_rows(
        counts.filter("unsupported_count > 0"), group_cols, order_by, top_n
    )
    return terms.select(
        *group_cols, "place", "token", "unsupported_count", "response_count"
    )
