"""Runnable jobs over a delivery folder: each takes ``(spark, folder)``.

``folder`` holds the input tables as ``{name}.parquet``.  Jobs that write
results (score files, sequence tables, stored tables) write under a fresh
folder from :func:`spendlens.session.work_dir`, or under the name ``out`` where they
take one, and return what they wrote as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import missing_as_null
from spendlens.operators import approx, drift, features, models, quality, recurrent, reports, scores, sequences
from spendlens.plans import delivery_scores, explanations, feature_reports, feature_table, ingest, scoring
from spendlens.schema import BOOSTED_MODELS, RECURRENT_MODELS
from spendlens.session import checkpointed, work_dir
from spendlens.sources.published import PublishedScores
from spendlens.sources.tables import read_table, table_path


def amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-application statistics of the scaled and de-scaled amount."""
    return features.amount_profile(read_table(spark, folder, "transactions"))


def amount_profile_legacy_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The amount profile under the shifted labels of the trained boosted models."""
    return features.amount_profile(read_table(spark, folder, "transactions"), legacy_labels=True)


def time_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-application statistics of the hour gaps and the days before the application."""
    return features.time_gap_profile(read_table(spark, folder, "transactions"))


def category_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of card types, merchant codes and categories, hours and weeks."""
    return features.category_distinct_counts(read_table(spark, folder, "transactions"))


def category_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value and its share per application and coded feature."""
    return features.category_mode(read_table(spark, folder, "transactions"))


def pivot_amount_by_category(spark: SparkSession, folder: str, feature: str = "mcc") -> DataFrame:
    """Amount pivot cells of one coded feature (merchant code by default)."""
    cells = features.amount_pivot(read_table(spark, folder, "transactions"), [feature])
    return cells.select("app_id", "value", "mean_amnt", "count_amnt")


def pivot_amount_all_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Amount pivot cells of all twelve pivoted features in one long table."""
    return features.amount_pivot(read_table(spark, folder, "transactions"))


def category_value_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Global values of each coded feature with row and application counts."""
    return features.value_catalog(read_table(spark, folder, "transactions"), read_table(spark, folder, "embedding_sizes"))


def zero_amount_features(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-amount rows per application and their share."""
    return features.zero_amount_features(read_table(spark, folder, "transactions"))


def spending_profile_with_favourite_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Spending profile and favourite merchant code per application, with product and label."""
    return reports.spending_profile(read_table(spark, folder, "transactions"), read_table(spark, folder, "applications"))


def product_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Listed, labelled, defaulted and active applications per credit product."""
    return reports.product_label_rates(read_table(spark, folder, "applications"), read_table(spark, folder, "transactions"))


def label_rate_by_favourite_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of labelled applications by their most frequent merchant code."""
    return reports.label_rate_by_favourite_mcc(read_table(spark, folder, "transactions"), read_table(spark, folder, "applications"))


def select_allowlisted_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature columns the feature table keeps, in order."""
    return feature_table.select_allowlisted_features(read_table(spark, folder, "transactions"), read_table(spark, folder, "feature_lists"))


def entity_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide per-application feature table restricted to the allow-list."""
    return feature_table.entity_feature_table(read_table(spark, folder, "transactions"), read_table(spark, folder, "feature_lists"))


def model_input_table(spark: SparkSession, folder: str, list_name: str = "cols_9") -> DataFrame:
    """The input table of one boosted model: its listed columns for listed applications."""
    return feature_table.model_input_table(
        read_table(spark, folder, "transactions"),
        read_table(spark, folder, "applications"),
        read_table(spark, folder, "feature_lists"),
        list_name,
    )


def average_rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's score ranked within its model, ties sharing the mean position."""
    return scores.average_rank_scores(read_table(spark, folder, "model_scores"))


def rank_blend(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The final blended score per application from the seven model scores; also
    publishes it as CSV with the header ``app_id,flag`` under the name ``out``, where it
    replaces that of an earlier run (see :class:`~spendlens.sources.published.PublishedScores`)."""
    blend = checkpointed(scores.rank_blend(read_table(spark, folder, "model_scores")))
    final = blend.select("app_id", F.lit("final").alias("model"), F.col("flag").alias("score"))
    PublishedScores(spark, out or work_dir(spark, "rank-blend")).publish(final, "flag")
    return blend


def rank_blend_model_groups(
    spark: SparkSession,
    folder: str,
    boosted: tuple[str, ...] = ("sol_9", "sol_10", "sol_12"),
    others: tuple[str, ...] = ("nn_mod1", "nn_mod2"),
) -> DataFrame:
    """The rank blend for chosen model groups (three boosted and two recurrent by default)."""
    blended = scores.rank_blend_groups(read_table(spark, folder, "model_scores"), boosted, others)
    return blended.select("app_id", "group_mean", "flag")


def model_score_softmax(spark: SparkSession, folder: str) -> DataFrame:
    """Softmax of each model's scores over the applications the blend keeps, with its rank."""
    kept = scores.kept_scores(read_table(spark, folder, "model_scores"), BOOSTED_MODELS + RECURRENT_MODELS)
    return scores.score_softmax(kept)


def roc_auc_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model against the labels."""
    return scores.roc_auc_by_model(read_table(spark, folder, "model_scores"), read_table(spark, folder, "applications"))


def log_loss_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of each model against the labels."""
    return scores.log_loss_by_model(read_table(spark, folder, "model_scores"), read_table(spark, folder, "applications"))


def blend_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each model and of the blend on the applications the blend keeps."""
    return scores.blend_quality_report(read_table(spark, folder, "model_scores"), read_table(spark, folder, "applications"))


def score_summary_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Scored applications and score mean and range per model and credit product."""
    return scores.score_summary_by_product(read_table(spark, folder, "model_scores"), read_table(spark, folder, "applications"))


def score_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each model's score delivery: missing, null, repeated and stray scores."""
    return scores.score_coverage_audit(
        read_table(spark, folder, "model_scores"),
        read_table(spark, folder, "applications"),
        read_table(spark, folder, "transactions"),
    )


def _prepared(spark: SparkSession, folder: str, n: int = 750) -> DataFrame:
    return sequences.prepare_sequence_buckets(
        read_table(spark, folder, "transactions"),
        read_table(spark, folder, "applications"),
        read_table(spark, folder, "bin_edges"),
        read_table(spark, folder, "length_buckets"),
        n,
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared sequences, written once, for jobs that read them several times."""
    path = work_dir(spark, "sequence-buckets")
    sequences.write_sequence_buckets(_prepared(spark, folder), path)
    return sequences.read_sequence_buckets(spark, path)


def _lengths(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sequence_lengths(*[read_table(spark, folder, t) for t in ("transactions", "applications", "length_buckets")])


def bin_dense_features(spark: SparkSession, folder: str) -> DataFrame:
    """Bin numbers of each transaction's amount, days before and hour gap."""
    edges = sequences.collect_edges(read_table(spark, folder, "bin_edges"))
    return sequences.bin_dense_features(read_table(spark, folder, "transactions"), edges)


def last_n_transactions(spark: SparkSession, folder: str, n: int = 750) -> DataFrame:
    """Each application's latest ``n`` transactions."""
    return sequences.last_n_transactions(read_table(spark, folder, "transactions"), n)


def order_transactions_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Step positions of every transaction; also writes the transactions clustered
    by application and sorted by transaction number."""
    tx = read_table(spark, folder, "transactions")
    sequences.write_ordered(tx, work_dir(spark, "ordered-transactions"))
    return sequences.order_transactions(tx)


def sequence_truncation_report(spark: SparkSession, folder: str, n: int = 750) -> DataFrame:
    """Applications whose history is longer than ``n`` and what truncation drops."""
    return sequences.truncation_report(read_table(spark, folder, "transactions"), n)


def prepare_sequence_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Prepares padded sequences of listed applications, stores them partitioned by
    padded length, and returns the stored table."""
    return _stored(spark, folder)


def read_sequence_buckets(spark: SparkSession, folder: str, lengths: tuple[int, ...] | None = None) -> DataFrame:
    """Stores prepared sequences, then reads back the chosen padded lengths (all by default)."""
    path = work_dir(spark, "sequence-buckets")
    sequences.write_sequence_buckets(_prepared(spark, folder), path)
    return sequences.read_sequence_buckets(spark, path, lengths)


def sequence_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, labels and padding per padded length."""
    return sequences.bucket_summary(_lengths(spark, folder))


def split_sequence_channels(spark: SparkSession, folder: str) -> DataFrame:
    """One padded array per prepared application and channel."""
    return sequences.split_channels(_prepared(spark, folder))


def assign_batches(spark: SparkSession, folder: str, batch_size: int = 128, shards: int = 50) -> DataFrame:
    """Scoring batches that never mix padded lengths or shards."""
    return sequences.assign_batches(_lengths(spark, folder), batch_size, shards)


def shuffle_bucket_order(spark: SparkSession, folder: str, seed: int = 7, epoch: int = 1, shards: int = 50) -> DataFrame:
    """A seeded order of the (shard, padded length) groups for one training epoch."""
    return sequences.shuffle_bucket_order(sequences.assign_batches(_lengths(spark, folder), 128, shards), seed, epoch)


def score_sequence_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepares and stores the sequences once, scores them with the three recurrent
    models, publishes one CSV per model (header ``app_id,score``) under the name ``out``
    and returns the published scores."""
    scores = recurrent.score_sequences(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), RECURRENT_MODELS)
    return scoring.publish_and_read(spark, scores, out or work_dir(spark, "recurrent-scores"), "score")


def embed_sequence_steps(spark: SparkSession, folder: str, model: str = "nn_mod1") -> DataFrame:
    """Concatenated channel embeddings of every step of every prepared sequence."""
    return recurrent.embed_steps(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), model)


def encode_sequences(spark: SparkSession, folder: str, model: str = "nn_mod1") -> DataFrame:
    """Forward and backward GRU states of every step of every prepared sequence."""
    return recurrent.encode_steps(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), model)


def pool_sequence_states(spark: SparkSession, folder: str, model: str = "nn_mod1") -> DataFrame:
    """Pooled states and product embedding per application: a recurrent model's classifier input."""
    return recurrent.pool_states(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), model)


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validates the delivered transactions: writes the clean table and the
    quarantine table and returns the clean rows."""
    result = ingest.ingest_transactions(
        spark, [table_path(folder, "transactions")], read_table(spark, folder, "embedding_sizes"), work_dir(spark, "ingest-transactions")
    )
    return result.clean


def ingest_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the application list: one row per application, invalid rows quarantined."""
    return ingest.ingest_applications(spark, [table_path(folder, "applications")], work_dir(spark, "ingest-applications")).clean


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, conflicting, incomplete and invalid rows per application."""
    sizes = quality.collect_cardinalities(read_table(spark, folder, "embedding_sizes"))
    return quality.transaction_quality_report(read_table(spark, folder, "transactions"), sizes, read_table(spark, folder, "applications"))


def approx_amount_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median amount per application from a quantile sketch."""
    return approx.approx_amount_median(read_table(spark, folder, "transactions"))


def approx_distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of five coded features per application."""
    return approx.approx_distinct_categories(read_table(spark, folder, "transactions"))


def approx_mcc_heavy_hitters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The merchant codes with the most transactions."""
    return approx.heavy_hitters(read_table(spark, folder, "transactions"), "mcc", k)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of each model's scores."""
    return approx.score_quantiles(read_table(spark, folder, "model_scores"))


def approx_sequence_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of transactions per application."""
    return approx.sequence_length_quantiles(read_table(spark, folder, "transactions"))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each model over at most 1000 quantile bins of its scores."""
    return approx.approx_roc_auc(read_table(spark, folder, "model_scores"), read_table(spark, folder, "applications"))


def approx_rank_blend(spark: SparkSession, folder: str) -> DataFrame:
    """The rank blend with approximate ranks."""
    return approx.approx_rank_blend(read_table(spark, folder, "model_scores"))


def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised logistic regression of the label on spending features."""
    design = models.spending_design(read_table(spark, folder, "transactions"), read_table(spark, folder, "applications"))
    return models.fit_logistic_regression(design)


def score_boosted_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fits the four boosted models, publishes one CSV per model (header
    ``app_id,flag``) under the name ``out`` and returns the published scores."""
    scored = scoring.score_boosted_models(
        read_table(spark, folder, "transactions"), read_table(spark, folder, "applications"), read_table(spark, folder, "feature_lists")
    )
    return scoring.publish_and_read(spark, scored, out or work_dir(spark, "boosted-scores"), "flag")


def train_sequence_classifier(spark: SparkSession, folder: str, model: str = "nn_mod1", epochs: int = 5) -> DataFrame:
    """Trains a classifier on pooled sequence features; the mean loss per epoch."""
    return scoring.train_sequence_classifier(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), model, epochs)


def sequence_classifier_holdout_auc(spark: SparkSession, folder: str, model: str = "nn_mod1", epochs: int = 10) -> DataFrame:
    """ROC AUC on held-out applications of the classifier of pooled sequence features, per epoch."""
    return scoring.sequence_classifier_holdout_auc(_stored(spark, folder), read_table(spark, folder, "rnn_weights"), model, epochs)


def score_applications(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole job from raw transactions to one blended final score per application,
    published under names in the folder ``out``."""
    return scoring.score_applications(
        spark,
        read_table(spark, folder, "transactions"),
        read_table(spark, folder, "applications"),
        read_table(spark, folder, "feature_lists"),
        read_table(spark, folder, "bin_edges"),
        read_table(spark, folder, "length_buckets"),
        read_table(spark, folder, "rnn_weights"),
        out or work_dir(spark, "score-applications"),
    )


def score_supplied_boosted_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scores applications with boosted models trained elsewhere, publishes one CSV per
    model (header ``app_id,flag``) under the name ``out`` and returns the published scores."""
    scored = scoring.score_supplied_boosted_models(
        *[read_table(spark, folder, t) for t in ("transactions", "applications", "feature_lists", "boosted_trees")]
    )
    return scoring.publish_and_read(spark, scored, out or work_dir(spark, "supplied-boosted-scores"), "flag")


def explain_boosted_scores(spark: SparkSession, folder: str, reasons: int = 5) -> DataFrame:
    """The features that raise each application's boosted scores most, against a typical applicant."""
    tables = [read_table(spark, folder, t) for t in ("transactions", "applications", "feature_lists", "boosted_trees")]
    return explanations.explain_boosted_scores(*tables, reasons)


def score_by_delivery(spark: SparkSession, folder: str, store: str | None = None, at_once: int = 12) -> DataFrame:
    """Scores of every application after each delivery that touched it, kept in ``store``;
    only deliveries that are not in there yet are scored."""
    tables = [read_table(spark, folder, t) for t in ("transactions", "transaction_deliveries", "applications", "feature_lists", "boosted_trees")]
    return delivery_scores.update_delivery_scores(spark, *tables, store or work_dir(spark, "delivery-scores"), at_once)


def score_drift_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deciles of each model's scores per delivery, and whether they drifted."""
    return drift.score_drift_by_delivery(read_table(spark, folder, "score_deliveries"))


def transaction_drift_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """How far each transaction column moved from one delivery to the next."""
    edges = sequences.collect_edges(read_table(spark, folder, "bin_edges"))
    return drift.transaction_drift_by_delivery(
        read_table(spark, folder, "transactions"), read_table(spark, folder, "transaction_deliveries"), edges
    )


def fit_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Bin edges of the dense transaction columns, derived from the data."""
    return drift.fit_bin_edges(read_table(spark, folder, "transactions"), read_table(spark, folder, "embedding_sizes"))


def feature_table_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and missing share of every kept feature per credit product."""
    return feature_reports.feature_table_by_product(*[read_table(spark, folder, t) for t in ("transactions", "applications", "feature_lists")])


def screen_features_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature alone tells defaults from other applications."""
    return feature_reports.screen_features_by_label(read_table(spark, folder, "transactions"), read_table(spark, folder, "applications"))


def calibrate_final_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Default probabilities from the blended final scores, learned from the labels."""
    blend = checkpointed(scores.rank_blend(read_table(spark, folder, "model_scores")))
    return scores.calibrated(blend, scores.labelled(read_table(spark, folder, "applications")))


def publish_model_scores(spark: SparkSession, folder: str, name: str | None = None, after_run: int | None = None) -> DataFrame:
    """Publishes the scores of every delivery, in order, under one name; what readers then find.

    A delivery replaces all earlier scores of the models that it has.  ``after_run`` looks
    back to what was published after an earlier delivery.
    """
    rows = read_table(spark, folder, "score_deliveries")
    runs = rows.select(F.col("delivery_id").alias("run"), "app_id", "model", missing_as_null("score").alias("score")).distinct()
    published = PublishedScores(spark, name or work_dir(spark, "published-scores"))
    published.publish_runs(runs)
    return published.read(after_run).select("app_id", "model", F.col("run").alias("delivery_id"), "score")


def approval_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """For every approval rate in percent, the final score to cut at and what that means for defaults."""
    blend = checkpointed(scores.rank_blend(read_table(spark, folder, "model_scores")))
    return scores.approval_cutoffs(blend, scores.labelled(read_table(spark, folder, "applications")))
