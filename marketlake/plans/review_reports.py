"""Reports on reviews: scores against delivery, answer times and text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import hours_between
from marketlake.functions.text import single_line, words
from marketlake.operators.delivery import delay_bucket
from marketlake.plans import inputs
from marketlake.plans.sql_common import CLEAN_REVIEWS, CURRENT_ORDERS, with_ctes


def review_score_by_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, mean score and share of low scores per delivery-delay bucket."""
    orders = inputs.current_orders(spark, base_dir).select(
        "order_id", delay_bucket(F.col("order_delivered_customer_date"),
                                 F.col("delay_days")).alias("bucket"))
    scores = (inputs.reviews(spark, base_dir).where(F.col("review_score").isNotNull())
              .select("order_id", "review_score"))
    return scores.join(orders, "order_id").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.col("review_score").isin(1, 2).cast("double")).alias("low_share"))


REVIEW_SCORE_BY_DELAY_SQL = with_ctes(CURRENT_ORDERS, CLEAN_REVIEWS) + """
SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN o.delay_days IS NULL THEN 'unknown'
            WHEN o.delay_days < 0 THEN 'early'
            WHEN o.delay_days = 0 THEN 'on_time'
            WHEN o.delay_days <= 7 THEN 'late_1_7'
            ELSE 'late_8_plus' END AS bucket,
       count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM clean_reviews r JOIN current_orders o ON r.order_id = o.order_id
WHERE r.review_score IS NOT NULL GROUP BY 1"""


def review_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean and longest answer time in hours, per review score."""
    rows = inputs.reviews(spark, base_dir).withColumn(
        "hours", hours_between(F.col("review_answer_timestamp"), F.col("review_creation_date")))
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("hours").alias("avg_response_hours"),
        F.max("hours").alias("max_response_hours"))


REVIEW_RESPONSE_TIME_SQL = with_ctes(CLEAN_REVIEWS) + """,
h AS (SELECT review_score,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0
               AS hours
      FROM clean_reviews)
SELECT review_score, count(*) AS reviews, avg(hours) AS avg_response_hours,
       max(hours) AS max_response_hours
FROM h GROUP BY 1"""


def review_text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review messages as single-line text, with their length in code points."""
    rows = inputs.reviews(spark, base_dir).where(F.col("review_comment_message").isNotNull())
    message = single_line(F.col("review_comment_message"))
    return rows.select("review_id", "order_id", message.alias("message"),
                       F.char_length(message).alias("characters"))


REVIEW_TEXT_NORMALIZE_SQL = with_ctes(CLEAN_REVIEWS) + """
SELECT review_id, order_id,
       trim(regexp_replace(review_comment_message, '\\s+', ' ', 'g')) AS message,
       CAST(length(trim(regexp_replace(review_comment_message, '\\s+', ' ', 'g'))) AS INTEGER)
         AS characters
FROM clean_reviews WHERE review_comment_message IS NOT NULL"""


def review_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word in review messages and the reviews using it.

    Only messages with characters from U+0300 on can change under Unicode
    composition, so only those pass through Python.  Each message gives its
    words and its distinct words, and one aggregate, combined before the
    shuffle, counts both.
    """
    messages = (inputs.reviews(spark, base_dir).where(F.col("review_comment_message").isNotNull())
                .select(F.col("review_comment_message").alias("message")))
    composed = F.col("message").rlike(r"^[\x{0}-\x{2FF}]*$")
    plain = messages.where(composed).select(
        F.regexp_extract_all(F.lower("message"), F.lit(r"\p{L}+"), 0).alias("words"))
    other = messages.where(~composed).select(words(F.col("message")).alias("words"))
    once = F.transform(F.array_distinct("words"),
                       lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("review")))
    every = F.transform("words",
                        lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("review")))
    return (plain.union(other).select(F.explode(F.concat(every, once)).alias("use")).select("use.*")
            .groupBy("word").agg(F.sum("n").alias("occurrences"), F.sum("review").alias("reviews")))


REVIEW_WORD_FREQUENCY_SQL = with_ctes(CLEAN_REVIEWS) + """,
msgs AS (SELECT row_number() OVER () AS rid,
                regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\\p{L}+') AS ws
         FROM clean_reviews WHERE review_comment_message IS NOT NULL),
w AS (SELECT rid, unnest(ws) AS word FROM msgs)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM w GROUP BY word"""


BACKLOG_AS_OF = dt.date(2018, 6, 30)
# Age buckets of an unanswered review, in whole days since its creation date.
AGE_BUCKETS = [(1, "0-1"), (3, "2-3"), (7, "4-7")]
OLDEST_BUCKET = "8+"


def review_answer_backlog(spark: SparkSession, base_dir: str,
                          as_of: dt.date = BACKLOG_AS_OF) -> DataFrame:
    """Reviews created by the end of ``as_of`` but not answered by then, per score and age.

    Age is the number of calendar days from the review's creation date to
    ``as_of``.  A review counts once per distinct review row.
    """
    end_of_day = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    open_reviews = inputs.reviews(spark, base_dir).where(
        (F.col("review_creation_date") < end_of_day)
        & (F.col("review_answer_timestamp") >= end_of_day))
    age = F.datediff(F.lit(as_of), F.to_date("review_creation_date"))
    bucket = F.lit(OLDEST_BUCKET)
    for upper, label in reversed(AGE_BUCKETS):
        bucket = F.when(age <= upper, label).otherwise(bucket)
    return (open_reviews.groupBy("review_score", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("reviews")))


REVIEW_ANSWER_BACKLOG_SQL = with_ctes(CLEAN_REVIEWS) + """
SELECT review_score,
       CASE WHEN date_diff('day', CAST(review_creation_date AS DATE), DATE '2018-06-30') <= 1
              THEN '0-1'
            WHEN date_diff('day', CAST(review_creation_date AS DATE), DATE '2018-06-30') <= 3
              THEN '2-3'
            WHEN date_diff('day', CAST(review_creation_date AS DATE), DATE '2018-06-30') <= 7
              THEN '4-7'
            ELSE '8+' END AS age_bucket,
       count(*) AS reviews
FROM clean_reviews
WHERE review_creation_date < TIMESTAMP '2018-07-01'
  AND review_answer_timestamp >= TIMESTAMP '2018-07-01'
GROUP BY 1, 2"""
