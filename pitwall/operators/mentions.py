"""Which news articles name which drivers.

A driver has every spelling of their name that the results hold.  Names and texts are
compared without regard to case and white space; a name must not be part of a longer
word.  Candidates come from a join on a name's first two words, and only those are
looked up in the texts, so articles and names are never paired all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.storage import materialize

WORD = r"[\p{L}\p{N}]+"


def plain_text(text: Column) -> Column:
    """Lower case, with every run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def driver_names(results: DataFrame) -> DataFrame:
    """Each driver's distinct names in plain text; without NULL names and those without a letter or digit."""
    names = results.select("driver_id", plain_text(F.col("driver_name")).alias("name")).distinct()
    return names.where(F.col("driver_id").isNotNull() & F.col("name").rlike(WORD))


def latest_articles(articles: DataFrame) -> DataFrame:
    """One row per url, from its latest fetch, with all its ``text`` in plain form.

    Title, description and content are parted by a mark that no name holds.
    """
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), "title", "description", "content")
    latest = articles.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
    parts = [plain_text(F.coalesce(c, F.lit(""))) for c in ("title", "description", "content")]
    return latest.select("url", "published_at", "title", F.concat_ws("\u0001", *parts).alias("text"))


def word_keys(text: Column) -> Column:
    """Fingerprints of every word and of every two words in a row, each once."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, F.coalesce(b, F.lit(""))))
    return F.array_distinct(F.concat(pairs, F.transform(words, lambda a: F.xxhash64(a, F.lit("")))))


def first_key(name: Column) -> Column:
    """The fingerprint in ``word_keys`` that a text has if it holds the name."""
    words = F.regexp_extract_all(name, F.lit(f"({WORD})"), F.lit(1))
    return F.xxhash64(F.get(words, F.lit(0)), F.coalesce(F.get(words, F.lit(1)), F.lit("")))


def names_in(text: Column, name: Column) -> Column:
    r"""Whether ``text`` holds ``name`` with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])")))


def driver_news_mentions(articles: DataFrame, results: DataFrame) -> DataFrame:
    """One row per driver and article that names them; ``in_title`` tells whether the title does.

    Drivers who share a name each get a row.  The articles are written once, as
    they are read for the candidates and again for the check.
    """
    latest = materialize(latest_articles(articles).withColumn("article", F.xxhash64("url")), "articles")
    names = driver_names(results).withColumn("key", first_key(F.col("name")))
    keys = latest.select("article", F.explode(word_keys(F.col("text"))).alias("key"))
    candidates = keys.join(names, "key").select("article", "driver_id", "name").distinct()
    named = latest.join(candidates, "article").where(names_in(F.col("text"), F.col("name")))
    in_title = names_in(plain_text(F.coalesce("title", F.lit(""))), F.col("name"))
    return named.groupBy("driver_id", "url").agg(
        F.first("published_at").alias("published_at"), F.first("title").alias("title"), F.bool_or(in_title).alias("in_title")
    )


# DuckDB statement of the mentions, used to test them: every name is looked for in every article.
DRIVER_NEWS_MENTIONS_SQL = r"""
WITH a AS (
  SELECT url, published_at, title,
         [trim(regexp_replace(lower(x), '[\s\p{Z}]+', ' ', 'g')) FOR x IN [title, description, content]] AS texts
  FROM news_articles
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, title, description NULLS FIRST, content NULLS FIRST) = 1
), n AS (
  SELECT DISTINCT driver_id, trim(regexp_replace(lower(driver_name), '[\s\p{Z}]+', ' ', 'g')) AS name
  FROM race_results WHERE trim(driver_name) <> ''
), m AS (
  SELECT driver_id, url, published_at, title,
         [regexp_matches(x, '(^|[^\p{L}\p{N}])' || regexp_escape(name) || '($|[^\p{L}\p{N}])') FOR x IN texts] AS found
  FROM a JOIN n ON contains(coalesce(texts[1], '') || chr(1) || coalesce(texts[2], '') || chr(1) || coalesce(texts[3], ''), name)
)
SELECT driver_id, url, any_value(published_at) AS published_at, any_value(title) AS title, bool_or(coalesce(found[1], false)) AS in_title
FROM m WHERE list_bool_or([coalesce(x, false) FOR x IN found]) GROUP BY driver_id, url
"""
