"""Streaming queries over the live rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.models.item_cf import ItemModel
from matinee.operators.popularity import popular_list
from matinee.operators.ratings import (
    RATING_KEY,
    invalid_ratings,
    latest_ratings,
    rating_precedence,
    decode_stars,
    valid_ratings,
)
from matinee.operators.requests import user_tier
from matinee.operators.titles import with_display_titles
from matinee.schemas import INPUT_TABLES, RATINGS
from matinee.sources.outputs import Workspace
from matinee.streaming.batch_table import BatchTable, add_up, newest_per
from matinee.streaming.stream import Stream, first_arrivals, in_batches, with_batch_time


def _deduplicate_events(feed_df: DataFrame) -> DataFrame:
    return first_arrivals(valid_ratings(feed_df), ["event_id"])


def upsert_current_ratings(feed_df: DataFrame, workspace: Workspace) -> Stream:
    """Upsert valid events into the current ratings table and quarantine invalid ones.

    The current rating does not depend on arrival order, so a micro-batch does not need to read the stored ratings.
    """
    ratings_table = BatchTable(
        workspace.output("current_ratings"), RATINGS, latest_ratings
    )
    rejected_table = BatchTable(
        workspace.quarantine("rating_feed"),
        f"{INPUT_TABLES['rating_feed']}, reason string",
    )

    def upsert_batch(events_df: DataFrame, batch_id: int) -> None:
        rejected_table.append(batch_id, invalid_ratings(events_df))
        ratings_table.append(batch_id, latest_ratings(events_df))

    return Stream(in_batches(feed_df, workspace, upsert_batch), ratings_table.read)


def _track_rating_changes(feed_df: DataFrame) -> DataFrame:
    """Emit the current ``rating`` and ``old_rating`` for each user-movie pair in a micro-batch, from per-pair state."""
    event = F.struct(rating_precedence().alias("precedence"), "batch_time")
    pairs_df = (
        with_batch_time(valid_ratings(feed_df))
        .groupBy(*RATING_KEY)
        .agg(F.collect_set(event).alias("events"))
    )
    prior_events = F.filter("events", lambda x: x["batch_time"] != F.col("batch_time"))
    new_rating, old_rating = (
        decode_stars(F.array_max(events["precedence"]))
        for events in (F.col("events"), prior_events)
    )
    return with_batch_time(pairs_df).select(
        "movie_id", new_rating.alias("rating"), old_rating.alias("old_rating")
    )


def maintain_popular_list(
    feed_df: DataFrame, movies_df: DataFrame, workspace: Workspace
) -> Stream:
    """Publish the popular list after each micro-batch, from per-movie totals where new ratings replace old ones."""
    totals_table = BatchTable(
        workspace.output("movie_totals"),
        "movie_id bigint, n_ratings bigint, rating_sum bigint",
        add_up("movie_id"),
    )
    popular_table = BatchTable(
        workspace.output("popular_movies"),
        "rank int, movie_id bigint, score double, n_ratings bigint, title string, release_year int",
        newest_per("rank"),
    )

    def refresh_popular_list(changes_df: DataFrame, batch_id: int) -> None:
        deltas_df = changes_df.groupBy("movie_id").agg(
            F.count_if(F.isnull("old_rating")).alias("n_ratings"),
            F.sum(F.col("rating") - F.zeroifnull("old_rating")).alias("rating_sum"),
        )
        totals_table.append(batch_id, deltas_df)
        popular_table.append(
            batch_id,
            with_display_titles(
                popular_list(totals_table.read()).drop("mean_rating"), movies_df
            ),
        )

    return Stream(
        in_batches(_track_rating_changes(feed_df), workspace, refresh_popular_list),
        popular_table.read,
    )


def maintain_monthly_trend(feed_df: DataFrame, workspace: Workspace) -> Stream:
    """Maintain the count of distinct valid events and their mean rating per month of ``rated_on``."""
    schema = "month_start date, n_events bigint, rating_sum bigint"
    monthly_table = BatchTable(
        workspace.output("monthly_trend"), schema, add_up("month_start")
    )

    def aggregate_batch(events_df: DataFrame, batch_id: int) -> None:
        by_month = events_df.groupBy(F.trunc("rated_on", "month").alias("month_start"))
        monthly_table.append(
            batch_id,
            by_month.agg(
                F.count("*").alias("n_events"), F.sum("rating").alias("rating_sum")
            ),
        )

    def read_trend() -> DataFrame:
        return monthly_table.read().selectExpr(
            "month_start", "n_events", "rating_sum / n_events AS mean_rating"
        )

    return Stream(
        in_batches(_deduplicate_events(feed_df), workspace, aggregate_batch), read_trend
    )


def maintain_user_tiers(
    feed_df: DataFrame, history_df: DataFrame, workspace: Workspace
) -> Stream:
    """Track each feed user's rated-movie count and serving tier, before and after applying the feed.

    ``history_df`` is also a stream. It bootstraps the per-user state once and is never read again.
    """
    history_movies_df = valid_ratings(history_df).selectExpr(
        "user_id", "movie_id AS stored"
    )
    feed_movies_df = valid_ratings(feed_df).selectExpr("user_id", "movie_id AS fed")
    movie_sets = (F.collect_set(source).alias(source) for source in ("stored", "fed"))
    users_df = (
        history_movies_df.unionByName(feed_movies_df, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*movie_sets)
        .where("size(fed) > 0")
    )
    counts = {
        "before": F.size("stored"),
        "after": F.size(F.array_union("stored", "fed")),
    }
    updates_df = users_df.select(
        "user_id",
        *(
            count.cast("bigint").alias(f"n_{suffix}")
            for suffix, count in counts.items()
        ),
        *(user_tier(count).alias(f"tier_{suffix}") for suffix, count in counts.items()),
    )
    schema = "user_id bigint, n_before bigint, n_after bigint, tier_before string, tier_after string"
    tiers_table = BatchTable(
        workspace.output("user_tiers"), schema, newest_per("user_id")
    )
    return Stream(
        in_batches(
            updates_df,
            workspace,
            lambda batch_df, batch_id: tiers_table.append(batch_id, batch_df),
        ),
        tiers_table.read,
    )


def monitor_prediction_error(
    feed_df: DataFrame, model: ItemModel, workspace: Workspace
) -> Stream:
    """Track a fixed model's daily prediction error on incoming ratings, to show when it needs retraining."""
    schema = "sent_on date, n_events bigint, n_fallbacks bigint, squared double, absolute double"
    errors_table = BatchTable(
        workspace.output("daily_errors"), schema, add_up("sent_on")
    )

    def evaluate_batch(events_df: DataFrame, batch_id: int) -> None:
        error = F.col("prediction") - F.col("rating")
        error_sums_df = (
            model.predict(events_df)
            .groupBy(F.col("sent_at").cast("date").alias("sent_on"))
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(F.col("n_neighbours") == 0).alias("n_fallbacks"),
                F.sum(error * error).alias("squared"),
                F.sum(F.abs(error)).alias("absolute"),
            )
        )
        errors_table.append(batch_id, error_sums_df)

    def read_daily_errors() -> DataFrame:
        return errors_table.read().selectExpr(
            "sent_on",
            "n_events",
            "n_fallbacks",
            "sqrt(squared / n_events) AS rmse",
            "absolute / n_events AS mae",
        )

    return Stream(
        in_batches(_deduplicate_events(feed_df), workspace, evaluate_batch),
        read_daily_errors,
    )
