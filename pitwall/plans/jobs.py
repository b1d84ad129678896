"""Jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the racing tables
(``race_results.parquet``, ``feed_payloads.parquet``, ...), runs one piece of
the product end to end on the whole tables, and returns the result as a
DataFrame.  Jobs that store tables write them under the session's
``spark.checkpoint.dir``.

Most jobs start from the *current results*: the latest version of every
result in ``race_results`` (``current_results``), typed (``coerce_results``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import storage
from pitwall.operators import cleaning, explain, reports, retrieval, splits, stats, timing, windows
from pitwall.operators import forecast as forecasting
from pitwall.operators import model
from pitwall.plans import features as feature_plan
from pitwall.plans import prepare
from pitwall.schemas import CAR_SAMPLES, FEED_PAYLOADS, NEWS_ARTICLES, RESULT_KEY, TYPED_RESULTS
from pitwall.sources import corpus as corpus_io
from pitwall.sources import feed, live, news, store
from pitwall.sources.tables import read_table
from pitwall.storage import new_folder
from pitwall.streaming import current, landing


# Width of the vectors that the hashed encoder makes.
VECTOR_WIDTH = 1024


def landed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_results")


def current_typed_results(
    spark: SparkSession, data_dir: str, keep_ingested_at: bool = False, written: bool = False, by_date: bool = False
) -> DataFrame:
    """The current results, typed: the input of every feature and report job.

    With ``written=True`` they are written once and read back, for jobs that
    read them more than once.  With ``by_date`` their keys and dates are the same in
    every reading, as ``time_split`` needs.
    """
    current = cleaning.current_results(landed_results(spark, data_dir), by_date=by_date)
    typed = cleaning.coerce_results(current, keep_ingested_at=keep_ingested_at)
    return storage.materialize(typed, "current_typed") if written else typed


# ---------------------------------------------------------------- cleaning


def coerce_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed result row typed; copies and re-issues stay."""
    return cleaning.coerce_results(landed_results(spark, data_dir))


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.outcome_flags(current_typed_results(spark, data_dir))


def dnf_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dnf_flag(current_typed_results(spark, data_dir))


def positions_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.positions_gained(current_typed_results(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.calendar_features(current_typed_results(spark, data_dir))


def eligible_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.eligible_drivers(current_typed_results(spark, data_dir), min_races=5)


# ---------------------------------------------------------------- statistics


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric result columns, written once: the statistics and the fill both read them."""
    measures = current_typed_results(spark, data_dir).select(*RESULT_KEY, *stats.RESULT_MEASURES)
    return storage.materialize(measures, "measures")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.impute_median(_measures(spark, data_dir), stats.RESULT_MEASURES)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.impute_median(_measures(spark, data_dir), stats.RESULT_MEASURES, exact=False)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = current_typed_results(spark, data_dir).select(*RESULT_KEY, *stats.RESULT_TEXTS)
    return stats.impute_mode(storage.materialize(texts, "texts"), stats.RESULT_TEXTS)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.flag_outliers(_measures(spark, data_dir), ["position", "grid", "laps", "points"], k=3.0)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.standardize(_measures(spark, data_dir), ["position", "grid", "laps", "points"])


# ---------------------------------------------------------------- windows


def race_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.race_index(current_typed_results(spark, data_dir))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.career_totals(current_typed_results(spark, data_dir))


def driver_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.driver_experience(current_typed_results(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_means(current_typed_results(spark, data_dir), lookback=5)


def rolling_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_consistency(current_typed_results(spark, data_dir))


def rolling_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_best(current_typed_results(spark, data_dir))


def team_rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.team_rolling_points(current_typed_results(spark, data_dir))


def team_race_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.team_race_average(current_typed_results(spark, data_dir))


def driver_circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.driver_circuit_history(current_typed_results(spark, data_dir))


def encode_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.circuit_codes(current_typed_results(spark, data_dir))


def days_since_last_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.days_since_last_race(current_typed_results(spark, data_dir))


def position_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.position_change(current_typed_results(spark, data_dir))


def recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.recent_points(current_typed_results(spark, data_dir), n=3)


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.streaks(current_typed_results(spark, data_dir))


def dnf_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.dnf_counters(current_typed_results(spark, data_dir))


def performance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.performance_timeline(current_typed_results(spark, data_dir), metric="points")


def build_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed feature table, written as Parquet and read back."""
    return storage.materialize(feature_plan.build_race_features(current_typed_results(spark, data_dir)), "features")


def driver_latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_latest_form(current_typed_results(spark, data_dir))


# ---------------------------------------------------------------- reports


def driver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_statistics(current_typed_results(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_form(current_typed_results(spark, data_dir), n_races=5)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_counts(current_typed_results(spark, data_dir))


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_champions(current_typed_results(spark, data_dir))


def team_race_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix of the busiest series season (most results; ties to the smallest name)."""
    results = current_typed_results(spark, data_dir, written=True)
    pick = (
        results.groupBy("series", "season").count()
        .orderBy(F.col("count").desc(), "series", "season").first()
    )
    return reports.team_race_matrix(results, pick["series"], pick["season"])


def position_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.position_histogram(current_typed_results(spark, data_dir), bins=20)


def points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.points_progression(current_typed_results(spark, data_dir), top_n=5)


def compare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the two drivers with the most results (ties to the smallest id)."""
    results = current_typed_results(spark, data_dir, written=True)
    top = results.groupBy("driver_id").count().orderBy(F.col("count").desc(), "driver_id").limit(2).collect()
    return reports.compare_drivers(results, top[0]["driver_id"], top[1]["driver_id"])


def grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grid_vs_finish(current_typed_results(spark, data_dir))


def form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    results = current_typed_results(spark, data_dir, written=True)
    return reports.form_report(reports.driver_statistics(results), reports.recent_form(results))


# ---------------------------------------------------------------- feed ingestion


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def ingest_results(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Flat landed results rows of the latest valid results payloads, and the quarantine."""
    parsed = feed.judge_payloads(_payloads(spark, data_dir), "results")
    return feed.results_as_landed(feed.latest_valid(parsed, "results")), feed.quarantine(parsed)


def _store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    path = new_folder(df.sparkSession, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written dataset with the declared schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def ingest_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten results payloads to typed rows; store them by series and season, quarantine the rest."""
    landed, bad = ingest_results(spark, data_dir)
    typed = cleaning.coerce_results(landed, keep_ingested_at=False)
    _store(bad, "quarantine/results")
    path = _store(typed, "results_feed", ["series", "season"])
    return _read_back(spark, path, typed)


def _ingest_feed(spark: SparkSession, data_dir: str, name: str, flatten, partition_by=None) -> DataFrame:
    parsed = feed.judge_payloads(_payloads(spark, data_dir), name)
    rows = flatten(feed.latest_valid(parsed, name))
    _store(feed.quarantine(parsed), f"quarantine/{name}")
    path = _store(rows, f"{name}_feed", partition_by)
    return _read_back(spark, path, rows)


def ingest_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten qualifying payloads into one row per race and qualifier."""
    return _ingest_feed(spark, data_dir, "qualifying", feed.qualifying_rows)


def ingest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first standings list of each standings payload."""
    return _ingest_feed(spark, data_dir, "standings", feed.standings_rows)


def ingest_lap_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten lap-timing payloads; stored by series, season and round."""
    return _ingest_feed(spark, data_dir, "laps", feed.lap_rows, ["series", "season", "round"])


def ingest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons each series offers within 1950-2024, from valid season payloads."""
    parsed = feed.judge_payloads(_payloads(spark, data_dir), "seasons")
    return feed.season_rows(parsed, start_year=1950, end_year=2024)


def collect_seasons(spark: SparkSession, data_dir: str, start_year: int = 2018, end_year: int = 2024) -> DataFrame:
    """Results, qualifying and standings of a range of seasons as one tagged table.

    The three flat tables are stacked with ``unionByName`` and a ``table``
    column names the table of each row; columns a table lacks are NULL.
    """
    payloads = _payloads(spark, data_dir)
    parts = {}
    for name, flatten in (("results", None), ("qualifying", feed.qualifying_rows), ("standings", feed.standings_rows)):
        parsed = feed.judge_payloads(payloads, name)
        valid = feed.latest_valid(parsed, name)
        if flatten is None:
            rows = cleaning.coerce_results(feed.results_as_landed(valid), keep_ingested_at=False)
        else:
            rows = flatten(valid)
        parts[name] = rows.where(F.col("season").between(start_year, end_year)).withColumn("table", F.lit(name))
    out = parts["results"]
    for name in ("qualifying", "standings"):
        out = out.unionByName(parts[name], allowMissingColumns=True)
    return out


def upsert_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed results into a stored current-results table, twice.

    The second merge of the same rows must leave the table as it was.
    """
    table = new_folder(spark, "current_results")
    landed = landed_results(spark, data_dir)
    store.merge_current_results(spark, landed, table)
    return store.merge_current_results(spark, landed, table)


def export_race_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current results as a CSV dataset with header and read it back."""
    folder = new_folder(spark, "results_csv")
    store.write_csv(cleaning.current_results(landed_results(spark, data_dir)), folder)
    return store.read_csv(spark, folder)


def read_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current results as CSV, then load the history of the driver with the most results."""
    folder = new_folder(spark, "results_csv")
    store.write_csv(cleaning.current_results(landed_results(spark, data_dir)), folder)
    exported = store.read_csv(spark, folder)
    pick = exported.groupBy("driver_id").count().orderBy(F.col("count").desc(), "driver_id").first()["driver_id"]
    return store.read_driver_history(spark, folder, pick)


# ---------------------------------------------------------------- timing


def qualifying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.qualifying_times(read_table(spark, data_dir, "qualifying_results"))


def gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.gap_to_pole(read_table(spark, data_dir, "qualifying_results"))


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.race_pace(read_table(spark, data_dir, "lap_times"))


# ---------------------------------------------------------------- live timing


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.read_sessions(read_table(spark, data_dir, "race_sessions"), year=2024, session_type="Race")


def _busiest_car(samples: DataFrame):
    return samples.groupBy("session_key", "driver_number").count().orderBy(
        F.col("count").desc(), "session_key", "driver_number"
    ).first()


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry of the car with the most samples (ties to the smallest keys)."""
    samples = read_table(spark, data_dir, "car_samples")
    pick = _busiest_car(samples)
    return live.read_telemetry(samples, pick["session_key"], pick["driver_number"])


def read_session_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap records of the first session that has any."""
    laps = read_table(spark, data_dir, "session_laps")
    return live.read_session_laps(laps, laps.agg(F.min("session_key")).first()[0])


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-order records of the first session that has any."""
    positions = read_table(spark, data_dir, "session_positions")
    return live.read_positions(positions, positions.agg(F.min("session_key")).first()[0])


# ---------------------------------------------------------------- splits and preparation


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels depend on dates and keys alone, so no feature is built for them."""
    dated = current_typed_results(spark, data_dir, by_date=True).select(*RESULT_KEY, "date")
    return splits.time_split(storage.materialize(dated, "dated")).select(*RESULT_KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(current_typed_results(spark, data_dir).select(*RESULT_KEY), seed=42)


def write_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = prepare.feature_splits(current_typed_results(spark, data_dir, by_date=True))
    return prepare.write_feature_splits(spark, labelled, new_folder(spark, "feature_splits"))


# ---------------------------------------------------------------- news and retrieval

NEWS_AS_OF = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
NEWS_TERMS = ["Formula 1", "F1"]


def news_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """English articles of the 30 days up to 2024-06-30 mentioning Formula 1."""
    articles = read_table(spark, data_dir, "news_articles")
    return news.news_window(articles, NEWS_AS_OF, NEWS_TERMS, days_back=30, language="en")


def news_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_to_documents(read_table(spark, data_dir, "news_articles"))


def extend_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.extend_corpus(None, read_table(spark, data_dir, "news_corpus")).select("id", "embedding")


def corpus_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus twice to one folder (the second write replaces the first) and load it."""
    folder = new_folder(spark, "corpus")
    stored = read_table(spark, data_dir, "news_corpus")
    corpus_io.write_corpus(stored, folder)
    corpus_io.write_corpus(stored, folder)
    return corpus_io.read_corpus(spark, folder)


def _store_encoded_news(spark: SparkSession, data_dir: str, folder: str, append: bool = False) -> None:
    docs = news.news_to_documents(read_table(spark, data_dir, "news_articles"))
    corpus_io.write_corpus(retrieval.hashed_embeddings(docs, VECTOR_WIDTH), folder, append)


def embed_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the news documents, append them to the stored corpus and read it back.

    The documents already in the corpus are encoded anew, so that all vectors
    come from one encoder and can be compared.
    """
    folder = new_folder(spark, "corpus")
    stored = read_table(spark, data_dir, "news_corpus").drop("embedding")
    corpus_io.write_corpus(retrieval.hashed_embeddings(stored, VECTOR_WIDTH), folder)
    _store_encoded_news(spark, data_dir, folder, append=True)
    return corpus_io.read_corpus(spark, folder)


def forecast_text_evidence(spark: SparkSession, data_dir: str, context_query: str | None = None) -> DataFrame:
    """News sources for every driver with enough races, found by a text query.

    The query is ``context_query``, or the driver's latest name plus fixed words.
    """
    folder = new_folder(spark, "corpus")
    _store_encoded_news(spark, data_dir, folder)
    drivers = current_typed_results(spark, data_dir).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.max_by("driver_name", F.struct("season", "round", "series")).alias("driver_name")
    )
    return explain.evidence_for_text(
        drivers.where(F.col("races") >= 5), corpus_io.read_corpus(spark, folder),
        lambda asked: retrieval.hashed_embeddings(asked, VECTOR_WIDTH, F.col("query_text")), context_query,
    )


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "retrieval_requests")
    corpus = read_table(spark, data_dir, "news_corpus")
    return retrieval.retrieve(requests, corpus, top_k=5, min_score=0.3)


def retrieve_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits(spark, data_dir)


def forecast_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "retrieval_requests")
    corpus = read_table(spark, data_dir, "news_corpus")
    return retrieval.forecast_evidence(requests, _hits(spark, data_dir), corpus)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "retrieval_requests")
    corpus = read_table(spark, data_dir, "news_corpus")
    return retrieval.build_context(requests, _hits(spark, data_dir), corpus)


# ---------------------------------------------------------------- baseline forecasts


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    results = current_typed_results(spark, data_dir)
    return forecasting.sequence_samples(feature_plan.build_race_features(results, columns=forecasting.SAMPLE_COLUMNS))


def normalize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.normalize_target(current_typed_results(spark, data_dir))


def empirical_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.empirical_quantile_forecast(current_typed_results(spark, data_dir))


def quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = forecasting.scored_history(current_typed_results(spark, data_dir))
    return forecasting.quantile_loss(scored)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = forecasting.scored_history(current_typed_results(spark, data_dir), levels=[0.5])
    return forecasting.forecast_metrics(scored.withColumn("predicted", F.get(F.col("_q"), 0)))


def accuracy_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.accuracy_at_k(current_typed_results(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    results = current_typed_results(spark, data_dir, written=True)
    return forecasting.history_with_forecast(results, forecasting.empirical_quantile_forecast(results))


# ---------------------------------------------------------------- explanations of the baseline


def _explain_inputs(spark: SparkSession, data_dir: str):
    results = current_typed_results(spark, data_dir, written=True)
    forecasts = explain.next_race_forecasts(forecasting.empirical_quantile_forecast(results), results)
    requests = read_table(spark, data_dir, "retrieval_requests")
    corpus = read_table(spark, data_dir, "news_corpus")
    hits = storage.materialize(retrieval.retrieve(requests, corpus), "hits")
    return forecasts, requests, hits, corpus


def summarize_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    results = current_typed_results(spark, data_dir, written=True)
    forecasts = explain.next_race_forecasts(forecasting.empirical_quantile_forecast(results), results)
    return explain.summarize_forecasts(forecasts)


def template_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, requests, hits, corpus = _explain_inputs(spark, data_dir)
    return explain.template_explanations(forecasts, requests, hits, corpus)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, requests, hits, corpus = _explain_inputs(spark, data_dir)
    contexts = retrieval.build_context(requests, hits, corpus)
    return explain.build_prompts(forecasts, requests, contexts, max_length=500)


def _explained(spark: SparkSession, forecasts, requests, hits, corpus) -> DataFrame:
    evidence = retrieval.forecast_evidence(requests, hits, corpus)
    out = explain.explain_forecasts(forecasts, requests, evidence, hits, corpus)
    return storage.materialize(out, "explanations")


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanations of the baseline forecasts, written once and read back."""
    forecasts, requests, hits, corpus = _explain_inputs(spark, data_dir)
    return _explained(spark, forecasts, requests, hits, corpus)


# ---------------------------------------------------------------- streaming landings


def _landing_source(data_dir: str, name: str) -> str:
    """Glob of the files landed for table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def _run_twice(start) -> None:
    """Run a landing to completion, then restart it from its checkpoint."""
    for _ in range(2):
        landing.await_all(start())


def stream_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten results payloads as they land; a restart from the checkpoint adds nothing."""
    root = new_folder(spark, "stream_feed_payloads")
    source = _landing_source(data_dir, "feed_payloads")
    schema = FEED_PAYLOADS
    _run_twice(lambda: landing.stream_feed_payloads(
        spark, source, schema, f"{root}/results", f"{root}/quarantine", f"{root}/checkpoint"
    ))
    return spark.read.schema(TYPED_RESULTS).parquet(f"{root}/results").select(*TYPED_RESULTS.names)


def stream_running_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running order of every session after all position records; a restart changes nothing."""
    root = new_folder(spark, "stream_running_order")
    source = _landing_source(data_dir, "session_positions")
    _run_twice(lambda: [current.stream_running_order(spark, source, f"{root}/order", f"{root}/checkpoint")])
    return current.running_order_table(spark, f"{root}/order").read()


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings of every season after all results and corrections; a restart changes nothing."""
    root = new_folder(spark, "stream_standings")
    source = _landing_source(data_dir, "race_results")
    _run_twice(lambda: [current.stream_standings(spark, source, f"{root}/results", f"{root}/standings", f"{root}/checkpoint")])
    return current.standings_table(spark, f"{root}/standings").read()


def stream_car_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land car telemetry partitioned by session; a restart from the checkpoint adds nothing."""
    root = new_folder(spark, "stream_car_samples")
    schema = CAR_SAMPLES
    _run_twice(lambda: [landing.land_rows(
        spark, _landing_source(data_dir, "car_samples"), schema, f"{root}/sink", f"{root}/checkpoint", ["session_key"]
    )])
    return spark.read.schema(schema).parquet(f"{root}/sink").select(*schema.names)


def stream_news_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land refreshed news partitioned by language; a restart from the checkpoint adds nothing."""
    root = new_folder(spark, "stream_news_refresh")
    schema = NEWS_ARTICLES
    _run_twice(lambda: [landing.land_rows(
        spark, _landing_source(data_dir, "news_articles"), schema, f"{root}/sink", f"{root}/checkpoint", ["language"]
    )])
    return spark.read.schema(schema).parquet(f"{root}/sink").select(*schema.names)


# ---------------------------------------------------------------- fitted forecaster


def _fitted(spark: SparkSession, data_dir: str):
    """A forecaster fitted on the training part, the current results and all samples."""
    current = current_typed_results(spark, data_dir).select(*model.RESULT_COLUMNS)
    results = splits.time_split(storage.materialize(current, "current_typed"))
    samples = storage.materialize(model.forecast_samples(results), "samples")
    return model.fit_forecaster(samples), results.drop("split"), samples


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on training samples, save the model, and report validation coverage per horizon and level.

    The validation pinball loss is written next to the model.
    """
    forecaster, _, samples = _fitted(spark, data_dir)
    folder = new_folder(spark, "forecaster")
    model.save_forecaster(spark, forecaster, f"{folder}/model")
    model.coverage(forecaster, samples).write.parquet(f"{folder}/validation")
    return spark.read.parquet(f"{folder}/validation").select("horizon", "quantile", "n", "coverage")


def forecast_driver_points(spark: SparkSession, data_dir: str) -> DataFrame:
    forecaster, results, _ = _fitted(spark, data_dir)
    return model.forecast(forecaster, results, n_races=3)


def forecaster_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted forecaster, and forecast with the reloaded one."""
    forecaster, results, _ = _fitted(spark, data_dir)
    folder = new_folder(spark, "forecaster")
    model.save_forecaster(spark, forecaster, folder)
    again = model.load_forecaster(spark, folder)
    if again != forecaster:
        raise RuntimeError("the reloaded forecaster differs from the saved one")
    return model.forecast(again, results)


def lag_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    forecaster, _, samples = _fitted(spark, data_dir)
    return model.lag_importance(forecaster, samples)


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    forecaster, _, samples = _fitted(spark, data_dir)
    return model.variable_importance(forecaster, samples)


def backtest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every season by a model of the seasons before it, and compare with the median of recent points."""
    samples = model.forecast_samples(current_typed_results(spark, data_dir), baseline=True)
    return model.backtest(storage.materialize(samples, "samples"))


def forecast_race_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and position of every driver's next three races, with a summary that states both."""
    forecaster, results, _ = _fitted(spark, data_dir)
    found = model.outlook(forecaster, results).join(explain.latest_names(results), "driver_id", "left")
    return found.select(
        "driver_id", "race_number", "predicted_points", "confidence_80_lower", "confidence_80_upper", "predicted_position",
        explain.summary_list(F.col("predicted_position")).alias("summary"),
    )


def explain_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanations of the fitted model's next-race forecasts, written once and read back."""
    forecaster, results, _ = _fitted(spark, data_dir)
    forecasts = explain.next_race_forecasts(model.forecast(forecaster, results, n_races=1), results)
    requests = read_table(spark, data_dir, "retrieval_requests")
    corpus = read_table(spark, data_dir, "news_corpus")
    hits = storage.materialize(retrieval.retrieve(requests, corpus), "hits")
    return _explained(spark, forecasts, requests, hits, corpus)


# ---------------------------------------------------------------- further reports


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table for training: nothing in it looks ahead or past the training rows."""
    return feature_plan.build_point_in_time_features(current_typed_results(spark, data_dir, by_date=True))


def fastest_lap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, the holder of the fastest lap and every driver's gap to it."""
    return timing.fastest_lap_report(current_typed_results(spark, data_dir))


def pit_stop_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver, laps that look like pit stops and the time lost."""
    return timing.pit_stop_estimates(read_table(spark, data_dir, "lap_times"))


def race_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who passed whom on which lap of a race."""
    return timing.race_overtakes(read_table(spark, data_dir, "lap_times"))


def lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, throttle and braking of each car lap by lap."""
    laps, samples, drivers = (read_table(spark, data_dir, t) for t in ("session_laps", "car_samples", "session_drivers"))
    return live.lap_telemetry(laps, samples, drivers)


def qualifying_to_race_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean places gained from qualifying to the finish, per driver."""
    qualifying = read_table(spark, data_dir, "qualifying_results")
    return reports.qualifying_to_race_gain(qualifying, current_typed_results(spark, data_dir))


def lap_pace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed laps, median and best lap and slow laps per race and driver."""
    return timing.lap_pace_summary(read_table(spark, data_dir, "lap_times"))


def telemetry_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, throttle and braking statistics per session and car."""
    return live.telemetry_session_stats(read_table(spark, data_dir, "car_samples"))


def team_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams' running points, wins, podiums and standing, round by round."""
    return reports.team_season_form(current_typed_results(spark, data_dir))


def teammate_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races against teammates and the share finished ahead of them, per driver and series season."""
    return reports.teammate_battles(current_typed_results(spark, data_dir))
