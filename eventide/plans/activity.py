"""Jobs over login attempts and follow actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import strip_control
from eventide.operators.patterns import consecutive_pairs
from eventide.sources.tables import read_table


def alert_text(within_s: int = 3) -> Column:
    return F.concat(F.lit("user "), F.col("user_id"), F.lit(f" failed to log in twice within {within_s} s"))


def login_failure_alerts_job(spark: SparkSession, base: str, within_s: int = 3, inclusive: bool = False) -> DataFrame:
    """Two adjacent failed logins of one user less than 3 seconds apart."""
    events = read_table(spark, base, "login_events")
    pairs = consecutive_pairs(events, "user_id", "time", "seq", F.coalesce(F.col("result") == "failure", F.lit(False)),
                              within_s, inclusive)
    return pairs.withColumn("msg", alert_text(within_s))


def login_failures_per_ip_window_job(spark: SparkSession, base: str, size_s: int = 300,
                                     min_failures: int = 3) -> DataFrame:
    """Addresses with at least three failures in a 5-minute window, with distinct users."""
    from eventide.functions.times import window_start
    fails = read_table(spark, base, "login_events").filter((F.col("result") == "failure") & F.col("ip").isNotNull())
    counted = (fails.withColumn("window_start", window_start(F.col("time"), size_s))
               .groupBy("ip", "window_start")
               .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("user_id").alias("users")))
    return counted.filter(F.col("failures") >= min_failures).select(
        "ip", "window_start", (F.col("window_start") + size_s).alias("window_end"), "failures", "users")


def latest_follow_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Final follow / unfollow status per (user, target) by event time, then seq."""
    acts = read_table(spark, base, "follow_actions").withColumn("action", F.lower(strip_control(F.col("action"))))
    kept = acts.filter(F.col("action").isin("follow", "unfollow"))
    last = kept.groupBy("user_id", "target_id").agg(
        F.max_by(F.struct("action", "time", "seq"), F.struct("time", "seq")).alias("_l"))
    return last.select("user_id", "target_id", "_l.action", "_l.time", "_l.seq")


# ---------------------------------------------------------------------------------------------
# SQL stating the results above, for DuckDB over the same tables (registered as views)
# ---------------------------------------------------------------------------------------------

LOGIN_FAILURE_ALERTS_SQL = """
WITH o AS (
  SELECT user_id, seq, time, coalesce(result = 'failure', false) AS hit,
         lag(seq) OVER w AS p_seq, lag(time) OVER w AS p_time, lag(coalesce(result = 'failure', false)) OVER w AS p_hit
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY time, seq)
)
SELECT user_id, p_seq AS first_seq, seq AS second_seq, p_time AS first_time, time AS second_time
FROM o WHERE hit AND p_hit AND time - p_time < 3
"""

LOGIN_FAILURES_PER_IP_SQL = """
SELECT ip, time - (time % 300) AS window_start, time - (time % 300) + 300 AS window_end, count(*) AS failures,
       count(DISTINCT user_id) AS users
FROM login_events WHERE result = 'failure' AND ip IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

LATEST_FOLLOW_STATUS_SQL = r"""
WITH a AS (
  SELECT *, lower(regexp_replace(action, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS act FROM follow_actions
), k AS (SELECT *, row_number() OVER (PARTITION BY user_id, target_id ORDER BY time DESC, seq DESC) AS rn
         FROM a WHERE act IN ('follow', 'unfollow'))
SELECT user_id, target_id, act AS action, time, seq FROM k WHERE rn = 1
"""
