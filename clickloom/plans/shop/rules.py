"""Rule-based purchase prediction and evaluation jobs."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, isnull, lit

from clickloom.concurrency import map_concurrently
from clickloom.functions.behavior import BEHAVIOR_CODES, USER_ITEM_KEYS, event_day
from clickloom.functions.dates import DayRange
from clickloom.operators import pair_features, rules
from clickloom.operators.entity_features import count_events
from clickloom.operators.evaluation import areas_under_curves, compare_sets, mark_hits
from clickloom.operators.events import (
    filter_events,
    restrict_to_catalog,
    filter_through_day,
)
from clickloom.operators.labels import bought_pairs, label_pairs
from clickloom.operators.ranking import top_per_group, top_rows
from clickloom.operators.tables import union_all
from clickloom.plans.shop.season import (
    FIRST_DAY,
    FORECAST_DAY,
    PROMO_DAY,
    SUBMISSION_SIZE,
    TEST_DAY,
    TRAIN_DAY,
    WINDOW_DAYS,
    read_catalog,
    read_log,
)
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import literal_table, write_table
from clickloom.sources.text import (
    export_delimited,
    write_delimited,
    write_report,
    write_submission,
)
from clickloom.task_size import with_small_tasks
from clickloom.workspace import materialize, output_folder

RULE_SUBMISSION_SIZE = 500


def predict_purchases_by_rule(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule_day: date = TEST_DAY,
    promo_day: date = PROMO_DAY,
    count: int = RULE_SUBMISSION_SIZE,
) -> DataFrame:
    """Predict next-day purchases from the carts left open on ``rule_day`` and write the submission.

    A cart is excluded if its user purchased in the same category that day, or has only purchased on the promotion
    day. The remaining pairs are ranked by click-to-purchase conversion rate.
    """
    output_dir = output_folder(spark, output, "predict_purchases_by_rule")
    candidates = rules.open_cart_candidates(
        read_log(spark, source),
        read_catalog(spark, source),
        DayRange.single(rule_day),
        promo_day,
    )
    top_pairs = write_table(
        top_rows(candidates.drop("event_day"), rules.conversion_sort_order(), count),
        f"{output_dir}/predictions",
    )
    write_submission(
        top_pairs, f"{output_dir}/submission", USER_ITEM_KEYS, order=["place"]
    )
    return top_pairs


@with_small_tasks("behavior_log", store=True)
def backtest_rule_daily(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = TRAIN_DAY,
    promo_day: date = PROMO_DAY,
    count: int = RULE_SUBMISSION_SIZE,
) -> DataFrame:
    """Backtest the open-cart rule against next-day purchases, using only the data available as of each day."""
    log = read_log(spark, source)
    catalog = read_catalog(spark, source)
    days = DayRange(first_day, last_day)
    carts_and_buys = rules.store_daily_carts_and_buys(
        filter_through_day(log, days.next_day), days, catalog
    )
    candidates = rules.open_cart_candidates(
        log, catalog, days, promo_day, carts_and_buys
    )
    candidates = candidates.withColumnRenamed("event_day", "rule_day")
    predicted = top_per_group(
        candidates, ["rule_day"], rules.conversion_sort_order(), count
    )

    buys = filter_events(carts_and_buys, days.shifted(1), ["buy"])
    actual = buys.withColumn("rule_day", date_sub(event_day(buys), 1))
    return compare_sets(
        predicted,
        actual,
        USER_ITEM_KEYS,
        literal_table(spark, zip(days.days()), "rule_day date"),
    )


def predict_with_excluded_users(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = TRAIN_DAY,
    last_day: date = TEST_DAY,
) -> DataFrame:
    """Return daily abandoned carts, omitting ``excluded_users``, for the full log and for catalog items only."""
    days = DayRange(first_day, last_day)
    events = filter_events(read_log(spark, source), days, ["cart", "buy"])
    carts_and_buys = rules.store_daily_carts_and_buys(
        rules.exclude_users(events, read_input(spark, source, "excluded_users")), days
    )
    catalog_events = materialize(
        restrict_to_catalog(carts_and_buys, read_catalog(spark, source))
    )
    scoped_events = carts_and_buys.withColumn("log_scope", lit("all")).union(
        catalog_events.withColumn("log_scope", lit("catalog"))
    )
    return rules.find_abandoned_carts(scoped_events, ["log_scope"]).withColumnRenamed(
        "event_day", "rule_day"
    )


def promo_buyers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Return the promotion day's buyers and export those who purchased only on that day."""
    output_dir = output_folder(spark, output, "promo_buyers")
    buyers = rules.promo_buyers(read_log(spark, source), promo_day)
    flagged_buyers = buyers.select(
        "user_id", isnull("first_regular_buy").alias("only_promo")
    )
    saved_buyers = write_table(flagged_buyers, f"{output_dir}/promo_buyers")
    write_delimited(
        saved_buyers.filter("only_promo").select("user_id"),
        f"{output_dir}/promo_only_users",
    )
    return saved_buyers


def evaluate_cart_rules(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Compare five simple rules by precision, recall and F1 on the target day's catalog purchases."""
    previous_day = DayRange.before(target_day, 1)
    candidate_rules = {
        "cart_not_bought": rules.carted_not_bought(previous_day),
        "strict_1_day": rules.carted_once_and_clicked(previous_day),
        "strict_3_days": rules.carted_once_and_clicked(DayRange.before(target_day, 3)),
        "bought": rules.bought(previous_day),
        "promo_not_bought": rules.active_not_bought(DayRange.single(promo_day)),
    }
    log = read_log(spark, source)
    catalog = read_catalog(spark, source)
    return rules.compare_rules(log, catalog, candidate_rules, target_day, "rule_name")


def cart_rule_hits(
    spark: SparkSession, source: str, *, target_day: date = TEST_DAY, days: int = 1
) -> DataFrame:
    """Return catalog pairs carted but not purchased in the lookback window, flagging target-day purchases as hits."""
    log = read_log(spark, source)
    window = DayRange.before(target_day, days)
    carts_and_buys = filter_events(log, window, ["cart", "buy"])
    find_open_carts = partial(
        rules.rule_candidates, rule=rules.carted_not_bought(window)
    )
    candidates = restrict_to_catalog(
        carts_and_buys, read_catalog(spark, source), find_open_carts
    )
    return mark_hits(candidates, bought_pairs(log, target_day), USER_ITEM_KEYS)


def repurchase_candidates(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = TEST_DAY,
    carts_above: int = 1,
) -> DataFrame:
    """Return repurchase candidates: catalog pairs with a past purchase and more than ``carts_above`` cart events."""
    window = DayRange(first_day, last_day)
    carts_and_buys = filter_events(read_log(spark, source), window, ["cart", "buy"])
    rule = rules.bought_and_repeated(window, "cart", carts_above)
    return restrict_to_catalog(
        carts_and_buys,
        read_catalog(spark, source),
        partial(rules.rule_candidates, rule=rule),
    )


def sweep_repurchase_rule(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_day: date = FIRST_DAY,
    target_day: date = TEST_DAY,
    thresholds: tuple[int, ...] = (0, 1, 2, 3),
) -> DataFrame:
    """Evaluate the repurchase rule (a past purchase and a cart count above the threshold) for each threshold."""
    window = DayRange(first_day, target_day - timedelta(1))
    candidate_rules = {
        threshold: rules.bought_and_repeated(window, "cart", threshold)
        for threshold in thresholds
    }
    carts_and_buys = filter_events(read_log(spark, source), behaviors=["cart", "buy"])
    report = rules.compare_rules(
        carts_and_buys,
        read_catalog(spark, source),
        candidate_rules,
        target_day,
        "carts_above",
    )
    return export_delimited(
        report, f"{output_folder(spark, output, 'sweep_repurchase_rule')}/report"
    )


def predict_repeat_purchases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = FORECAST_DAY,
    window_days: int = 30,
    behaviors: tuple[str, ...] = tuple(BEHAVIOR_CODES),
    thresholds: tuple[int, ...] = (0, 1, 2, 3),
) -> DataFrame:
    """Predict repurchases for pairs whose event count exceeds a threshold, writing one submission per behaviour.

    Each behaviour uses the threshold with the best F1 on the day before the target day, or the lowest if tied.
    """
    output_dir = output_folder(spark, output, "predict_repeat_purchases")
    log = read_log(spark, source)
    catalog = read_catalog(spark, source)
    previous_day = target_day - timedelta(1)
    trials = [
        (behavior, threshold)
        for behavior in dict.fromkeys(behaviors)
        for threshold in sorted(set(thresholds))
    ]
    candidate_rules = dict(
        enumerate(
            rules.bought_and_repeated(
                DayRange.before(previous_day, window_days), *trial
            )
            for trial in trials
        )
    )
    scores = dict(
        zip(
            trials,
            sorted(
                rules.compare_rules(
                    log, catalog, candidate_rules, previous_day, "trial"
                ).collect()
            ),
        )
    )
    write_report(
        spark,
        (trial + metrics[1:] for trial, metrics in scores.items()),
        f"{output_dir}/report",
    )

    history = filter_events(log, DayRange.before(target_day, window_days))
    purchased_pairs = materialize(
        restrict_to_catalog(history, catalog, count_events).filter("buy_n > 0")
    )

    def write_behavior_submission(behavior: str) -> DataFrame:
        best_trial = max(
            (trial for trial in trials if trial[0] == behavior),
            key=lambda trial: scores[trial].f1,
        )
        predicted = purchased_pairs.filter(col(f"{behavior}_n") > best_trial[1])
        write_submission(
            predicted,
            f"{output_dir}/submission_{behavior}",
            USER_ITEM_KEYS,
            order=USER_ITEM_KEYS,
        )
        columns = (
            lit(BEHAVIOR_CODES[behavior]),
            *USER_ITEM_KEYS,
            f"{behavior}_n",
            lit(best_trial[1]),
            lit(scores[best_trial].f1),
        )
        return predicted.select(*columns).toDF(
            "behavior", *USER_ITEM_KEYS, "event_rows", "events_above", "backtest_f1"
        )

    return union_all(
        map_concurrently(spark, write_behavior_submission, dict.fromkeys(behaviors))
    )


@with_small_tasks("behavior_log")
def top_pairs_by_activity(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    window_days: int = WINDOW_DAYS,
    count: int = SUBMISSION_SIZE,
) -> DataFrame:
    """Rank catalog pairs by their activity score, overall and among open carts, as a baseline for the models."""
    scored = _activity_scores(spark, source, DayRange.before(target_day, window_days))
    scored = materialize(
        scored.select(
            *USER_ITEM_KEYS,
            "score",
            pair_features.has_open_cart().alias("has_open_cart"),
        )
    )
    rankings = {"overall": scored, "open_cart": scored.filter("has_open_cart")}
    return union_all(
        top_rows(pairs, [-col("score"), *USER_ITEM_KEYS], count).select(
            lit(name).alias("ranking"), "place", *USER_ITEM_KEYS, "score"
        )
        for name, pairs in rankings.items()
    )


@with_small_tasks("behavior_log")
def activity_score_auc(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC of the activity score as a purchase predictor."""
    scored = _activity_scores(spark, source, DayRange.before(target_day, window_days))
    return areas_under_curves(
        label_pairs(
            scored.select(*USER_ITEM_KEYS, "score"), read_log(spark, source), target_day
        )
    )


def _activity_scores(spark: SparkSession, source: str, window: DayRange) -> DataFrame:
    events = filter_events(read_log(spark, source), window)
    catalog = read_catalog(spark, source)
    pairs = restrict_to_catalog(
        events, catalog, partial(pair_features.recent_activity, window=window)
    )
    return pairs.withColumn("score", pair_features.activity_score())
