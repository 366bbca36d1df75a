"""Model scores: de-duplication, exact averaged-tie ranks, blends and metrics.

Ranks are global per model, which a plain window would compute in one task.
Here scores collapse to ``(model, score, count)`` first and
:func:`spendlens.operators.positions.value_positions` ranks them by value
range, so ties and any number of applications stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import row_mean
from spendlens.operators.positions import averaged_rank, value_positions
from spendlens.session import checkpointed

KEY = "app_id"


def unique_scores(model_scores: DataFrame, keys: Sequence[str] = (KEY, "model")) -> DataFrame:
    """One row per ``(app_id, model)`` or other ``keys``; exact repeats count once and two different
    scores (a NULL among them counting as a value) fail the job."""
    grouped = model_scores.groupBy(*keys).agg(
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
        F.count("score").alias("filled"),
        F.count(F.lit(1)).alias("rows"),
    )
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("filled") > 0) & (F.col("filled") < F.col("rows")))
    message = F.concat(F.lit("conflicting scores for app_id "), F.col(KEY).cast("string"), F.lit(" and model "), F.col("model"))
    return grouped.select(*keys, F.when(conflict, F.raise_error(message)).otherwise(F.col("lo")).cast("double").alias("score"))


def rank_values(long: DataFrame, group_col: str, value_col: str, rank_col: str) -> DataFrame:
    """Adds the averaged-tie ascending rank of ``value_col`` within ``group_col``.

    NULL values keep a NULL rank.  Rows are collapsed to distinct values before
    ranking, and the ranks join back on ``(group, value)``.
    """
    counts = long.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = value_positions(counts, [group_col], value_col).select(group_col, value_col, averaged_rank().alias(rank_col))
    return long.join(ranked, [group_col, value_col], "left")


def average_rank_scores(model_scores: DataFrame) -> DataFrame:
    """Every application's score ranked within its model (ties share the mean position)."""
    scores = unique_scores(model_scores)
    return rank_values(scores, "model", "score", "score_rank").select(KEY, "model", "score", "score_rank")


def blend_inputs(scores: DataFrame, boosted: Sequence[str], others: Sequence[str]) -> DataFrame:
    """Applications with a row from every model of both groups, with the mean of the
    boosted group's non-null scores and each other model's score as columns."""
    models = list(boosted) + list(others)
    picked = scores.filter(F.col("model").isin(models))
    cols = [F.avg(F.when(F.col("model").isin(list(boosted)), F.col("score"))).alias("group_mean")]
    cols += [F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in others]
    wide = picked.groupBy(KEY).agg(F.count_distinct("model").alias("_models"), *cols)
    return wide.filter(F.col("_models") == len(set(models))).drop("_models")


def rank_columns(wide: DataFrame, columns: Sequence[str], suffix: str = "_rank") -> DataFrame:
    """Adds an averaged-tie rank over all rows for each of ``columns``.

    The columns are unpivoted so that one distributed ranking serves them all.
    """
    long = wide.select(
        KEY,
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])),
    )
    ranked = rank_values(long, "column", "value", "rank")
    if set(wide.columns) == {KEY, *columns}:
        # Every input column is in the long table, so values come back with the
        # ranks and the wide input is not read a second time.
        return ranked.groupBy(KEY).agg(
            *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns],
            *[F.max(F.when(F.col("column") == c, F.col("rank"))).alias(c + suffix) for c in columns],
        )
    per_app = ranked.groupBy(KEY).agg(*[F.max(F.when(F.col("column") == c, F.col("rank"))).alias(c + suffix) for c in columns])
    return wide.join(per_app, KEY, "left")


def rank_blend_groups(model_scores: DataFrame, boosted: Sequence[str], others: Sequence[str]) -> DataFrame:
    """The rank blend for any model groups: ``group_mean`` of the boosted group,
    its rank and each other model's rank, and ``flag`` = mean of the non-null ranks."""
    wide = blend_inputs(unique_scores(model_scores), boosted, others)
    ranked = rank_columns(wide, ["group_mean", *others])
    rank_cols = ["group_mean_rank"] + [f"{m}_rank" for m in others]
    return ranked.withColumn("flag", row_mean(rank_cols))


def rank_blend(
    model_scores: DataFrame,
    boosted: Sequence[str] = ("sol_9", "sol_10", "sol_12", "sol_13"),
    recurrent: Sequence[str] = ("nn_mod1", "nn_mod2", "nn_mod3"),
) -> DataFrame:
    """Final score per application: the mean of the averaged-tie ranks of the
    boosted mean and of each recurrent model, over applications scored by all."""
    blended = rank_blend_groups(model_scores, boosted, recurrent)
    return blended.select(
        KEY,
        F.col("group_mean").alias("mean_boosting"),
        F.col("group_mean_rank").alias("boost_rank"),
        *[F.col(f"{m}_rank").alias(f"nn_{i}_rank") for i, m in enumerate(recurrent, start=1)],
        "flag",
    )


def kept_scores(model_scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unique scores of the listed models, for applications scored by all of them."""
    scores = unique_scores(model_scores).filter(F.col("model").isin(list(models)))
    kept = scores.groupBy(KEY).agg(F.count_distinct("model").alias("_m")).filter(F.col("_m") == len(set(models))).select(KEY)
    return scores.join(kept, KEY, "left_semi")


def score_softmax(scores: DataFrame) -> DataFrame:
    """Softmax of each model's scores down the column, and its averaged-tie rank.

    The tables with one row per model are broadcast; there are as many as models.
    """
    per_model = scores.groupBy("model").agg(F.max("score").alias("_m"))
    shifted = scores.join(F.broadcast(per_model), "model").withColumn("_e", F.exp(F.col("score") - F.col("_m")))
    totals = shifted.groupBy("model").agg(F.sum("_e").alias("_z"))
    soft = shifted.join(F.broadcast(totals), "model").select(KEY, "model", (F.col("_e") / F.col("_z")).alias("softmax"))
    return rank_values(soft, "model", "softmax", "soft_rank").select(KEY, "model", "softmax", "soft_rank")


def labelled(applications: DataFrame) -> DataFrame:
    """``(app_id, flag)`` of labelled applications, exact repeats once."""
    return applications.filter(F.col("flag").isNotNull()).select(KEY, F.col("flag").cast("int").alias("flag")).distinct()


def roc_auc(scored: DataFrame, group_col: str = "model") -> DataFrame:
    """Exact ROC AUC per group of ``(score, flag)`` rows, ties counting one half.

    AUC = (sum of positive ranks - P(P+1)/2) / (P N), with averaged-tie ranks
    from the distributed ranking.  ``n``, ``positives`` and ``auc`` per group.
    """
    pairs = scored.filter(F.col("score").isNotNull() & F.col("flag").isNotNull())
    counts = pairs.groupBy(group_col, "score").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("flag") == 1).alias("pos"))
    return roc_auc_of_counts(counts, group_col, "score")


def roc_auc_of_counts(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """:func:`roc_auc` from one row per group and value: ``cnt`` rows, ``pos`` of them positive."""
    ranked = value_positions(counts, [group_col], value_col)
    sums = ranked.groupBy(group_col).agg(
        F.sum("cnt").alias("n"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("pos") * averaged_rank()).alias("_rank_sum"),
    )
    p = F.col("positives").cast("double")
    neg = (F.col("n") - F.col("positives")).cast("double")
    auc = F.when((p > 0) & (neg > 0), (F.col("_rank_sum") - p * (p + 1) / 2) / (p * neg))
    return sums.select(group_col, "n", "positives", auc.alias("auc"))


def roc_auc_by_model(model_scores: DataFrame, applications: DataFrame) -> DataFrame:
    """Exact ROC AUC of each model's scores against the labels; every model appears."""
    scores = unique_scores(model_scores)
    scored = scores.join(labelled(applications), KEY, "inner")
    models = scores.select("model").distinct()
    auc = roc_auc(scored)
    return models.join(auc, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("positives", F.lit(0)).alias("positives"), "auc"
    )


def row_log_loss(score: str = "score", label: str = "flag", model: str = "model") -> F.Column:
    """Binary cross-entropy of one row: from a logit for ``nn_`` models, from a
    probability clipped to [1e-15, 1 - 1e-15] otherwise."""
    z = F.col(score)
    y = F.col(label).cast("double")
    from_logit = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    p = F.least(F.greatest(z, F.lit(1e-15)), F.lit(1 - 1e-15))
    from_prob = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return F.when(F.col(model).startswith("nn_"), from_logit).otherwise(from_prob)


def log_loss_by_model(model_scores: DataFrame, applications: DataFrame) -> DataFrame:
    """Mean binary cross-entropy per model over labelled applications with a score."""
    scores = unique_scores(model_scores)
    scored = scores.join(labelled(applications), KEY, "inner").filter(F.col("score").isNotNull())
    losses = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(row_log_loss()).alias("log_loss"))
    models = scores.select("model").distinct()
    return models.join(losses, "model", "left").select("model", F.coalesce("n", F.lit(0)).alias("n"), "log_loss")


def blend_quality_report(
    model_scores: DataFrame,
    applications: DataFrame,
    boosted: Sequence[str] = ("sol_9", "sol_10", "sol_12", "sol_13"),
    recurrent: Sequence[str] = ("nn_mod1", "nn_mod2", "nn_mod3"),
) -> DataFrame:
    """ROC AUC of each model and of the blend on labelled applications the blend keeps."""
    blend = rank_blend(model_scores, boosted, recurrent)
    kept = blend.select(KEY)
    scores = unique_scores(model_scores).join(kept, KEY, "left_semi")
    blended = blend.select(KEY, F.lit("blend").alias("model"), F.col("flag").alias("score"))
    both = scores.unionByName(blended)
    scored = both.join(labelled(applications), KEY, "inner")
    models = both.select("model").distinct()
    auc = roc_auc(scored)
    return models.join(auc, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("positives", F.lit(0)).alias("positives"), "auc"
    )


def score_summary_by_product(model_scores: DataFrame, applications: DataFrame) -> DataFrame:
    """Per model and product: scored applications, NULL scores and score mean and range."""
    scores = unique_scores(model_scores)
    apps = applications.select(KEY, "product").distinct()
    joined = scores.join(apps, KEY, "inner")
    return joined.groupBy("model", "product").agg(
        F.count("score").alias("scored"),
        F.count_if(F.col("score").isNull()).alias("nulls"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def score_coverage_audit(model_scores: DataFrame, applications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per model: rows, repeats, conflicts, NULL-only applications, expected
    applications without a score, and scores of unlisted or inactive applications."""
    distinct_rows = model_scores.groupBy("model", KEY, "score").agg(F.count(F.lit(1)).alias("copies"))
    per_app = distinct_rows.groupBy("model", KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.count("score").alias("filled"),
    )
    listed = applications.select(KEY).distinct().withColumn("_listed", F.lit(True))
    active = transactions.select(KEY).distinct().withColumn("_active", F.lit(True))
    flagged = per_app.join(listed, KEY, "left").join(active, KEY, "left")
    listed_c = F.coalesce(F.col("_listed"), F.lit(False))
    active_c = F.coalesce(F.col("_active"), F.lit(False))
    expected_total = listed.join(active, KEY, "inner").count()
    return flagged.groupBy("model").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("variants")).alias("repeated"),
        F.count_if(F.col("variants") > 1).alias("conflicting"),
        F.count_if(F.col("filled") == 0).alias("null_scores"),
        (F.lit(expected_total) - F.count_if(listed_c & active_c)).alias("missing"),
        F.count_if(~listed_c).alias("unlisted"),
        F.count_if(listed_c & ~active_c).alias("no_transactions"),
    )


def calibrated(scored: DataFrame, labels: DataFrame, score_col: str = "flag") -> DataFrame:
    """``(app_id, score, probability)``: default probabilities from final scores.

    The probability is the non-decreasing step function of the score that fits the
    labels best in squared error.  Between labelled scores it keeps the value of the
    one below, and under the lowest the value of that one.  It is NULL where the
    score is, or if nothing is labelled.
    """
    rows = scored.select(KEY, F.col(score_col).cast("double").alias("score"))
    known = rows.filter("score is not null").join(labels, KEY).groupBy("score").agg(
        F.avg(F.col("flag").cast("double")).alias("label"), F.count("*").cast("double").alias("weight")
    )
    known = checkpointed(known)
    if known.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double"))
    fitted = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(known)
    starts, levels = [], []
    # The model lists the first and last score of each step.
    for start, level in zip(fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()):
        if not levels or level != levels[-1]:
            starts.append(start)
            levels.append(level)
    splits = [float("-inf"), *starts[1:], float("inf")]
    steps = rows.sparkSession.createDataFrame(list(enumerate(levels)), "step int, probability double")
    if len(levels) == 1:
        placed = rows.withColumn("_step", F.when(F.col("score").isNotNull(), 0.0))
    else:
        placed = Bucketizer(splits=splits, inputCol="score", outputCol="_step", handleInvalid="keep").transform(rows)
    placed = placed.withColumn("step", F.when(F.col("score").isNotNull(), F.col("_step")).cast("int"))
    return placed.join(steps, "step", "left").select(KEY, "score", "probability")


def approval_cutoffs(scored: DataFrame, labels: DataFrame, score_col: str = "flag") -> DataFrame:
    """What approving the ``percentage`` of applications with the lowest scores means, for 1 to 100.

    ``cutoff`` is the smallest score that at least so many applications do not exceed;
    all with that score are approved.  ``default_rate`` is that of the labelled ones
    among them, and ``declined_default_share`` the share of all defaults above the
    cutoff.  Applications without a score take no part; no rows if none has one.
    """
    rows = scored.select(KEY, F.col(score_col).cast("double").alias("score")).filter("score is not null")
    counts = checkpointed(
        rows.join(labels, KEY, "left")
        .groupBy("score")
        .agg(F.count("*").alias("cnt"), F.count("flag").alias("labelled"), F.coalesce(F.sum("flag"), F.lit(0)).alias("defaults"))
    )
    placed = value_positions(counts.select(F.lit(0).alias("all"), "score", "cnt"), ["all"], "score")
    first = F.floor(100 * F.col("below") / F.col("group_total")) + 1
    last = F.floor(100 * (F.col("below") + F.col("cnt")) / F.col("group_total"))
    reached = placed.filter(first <= last).select(F.explode(F.sequence(first, last).cast("array<int>")).alias("percentage"), F.col("score").alias("cutoff"))
    cutoffs = {r.percentage: r.cutoff for r in reached.collect()}
    spark = scored.sparkSession
    percentages = spark.createDataFrame(sorted(cutoffs.items()), "percentage int, cutoff double")
    lower = F.filter(F.array(*[F.lit(cutoffs[p]) for p in sorted(cutoffs)]), lambda c: c < F.col("score"))
    shares = counts.groupBy((F.size(lower) + 1).alias("percentage")).agg(*[F.sum(c).alias(c) for c in ("cnt", "labelled", "defaults")])
    # At most 100 rows from here on.
    so_far = Window.orderBy("percentage")
    total = F.sum("defaults").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    summed = percentages.join(shares, "percentage", "left").select(
        "percentage",
        "cutoff",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (("cnt", "approved"), ("labelled", "labelled"), ("defaults", "defaults"))],
        total.alias("all_defaults"),
    )
    return summed.select(
        "percentage",
        "cutoff",
        "approved",
        "labelled",
        "defaults",
        F.try_divide("defaults", "labelled").alias("default_rate"),
        F.try_divide(F.col("all_defaults") - F.col("defaults"), F.col("all_defaults")).alias("declined_default_share"),
    )
