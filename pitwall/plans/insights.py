"""Jobs that join several sources: news mentions, driver profiles, the standings check, race previews and title odds.

Like ``jobs``, each takes a SparkSession and the folder of racing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import championship, mentions, profiles, race_order, standings_check
from pitwall.operators import race_preview as preview
from pitwall.plans.jobs import current_typed_results
from pitwall.plans.prepare import complete_results
from pitwall.sources import feed
from pitwall.sources.tables import read_table
from pitwall.storage import materialize


def driver_news_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article that names a driver, under any spelling of the name."""
    return mentions.driver_news_mentions(read_table(spark, data_dir, "news_articles"), read_table(spark, data_dir, "race_results"))


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per driver from results, qualifying, race pace, telemetry and news."""
    tables = [read_table(spark, data_dir, t) for t in ("qualifying_results", "lap_times", "session_drivers", "car_samples")]
    results = current_typed_results(spark, data_dir, written=True)
    return profiles.driver_profiles(results, *tables, driver_news_mentions(spark, data_dir))


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered standings against points and wins summed from the results, those only in the feed included."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    given = feed.standings_rows(feed.latest_valid(feed.judge_payloads(payloads, "standings"), "standings"))
    return standings_check.reconcile_standings(given, complete_results(read_table(spark, data_dir, "race_results"), payloads))


def predict_race_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected finishing order of every race that has qualifying but no results yet."""
    return race_order.predict_race_order(current_typed_results(spark, data_dir), read_table(spark, data_dir, "qualifying_results"))


def race_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known about each driver before every race that has qualifying but no results yet."""
    results = materialize(current_typed_results(spark, data_dir).select(*preview.RESULT_COLUMNS), "current_typed")
    found = preview.race_preview(results, read_table(spark, data_dir, "qualifying_results"), driver_news_mentions(spark, data_dir))
    return materialize(found, "race_preview")


def championship_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's chance of the title in seasons that still have races to come."""
    return championship.championship_odds(current_typed_results(spark, data_dir, written=True), read_table(spark, data_dir, "qualifying_results"))


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each driver and each team contributes to points."""
    return championship.driver_team_effects(current_typed_results(spark, data_dir))
