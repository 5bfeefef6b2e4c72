"""Jobs over the access log: parsing, partitioning, running totals, changelogs, upserts,
windows and SQL over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import java_double_text
from eventide.functions.times import window_start, yyyymmddhhmm_to_millis
from eventide.operators.parse import parse_traffic_lines, rejected_traffic_lines
from eventide.operators.running import changelog, exact_sum, running_sum
from eventide.sources.tables import read_table


def access_rows(spark: SparkSession, base: str) -> DataFrame:
    """Parsed access rows ``(seq, time, domain, traffic)``."""
    return parse_traffic_lines(read_table(spark, base, "traffic_lines"))


def parse_traffic_lines_job(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Access rows of the lines that parse; the others are written to ``quarantine`` when given."""
    if quarantine:
        rejected_traffic_lines(read_table(spark, base, "traffic_lines")).write.mode("overwrite").parquet(quarantine)
    return access_rows(spark, base)


def number_range_filter_job(spark: SparkSession, base: str, threshold: int = 5) -> DataFrame:
    """The integers 1..N (N = number of access-log lines) from parallel tasks, keeping those >= 5."""
    n = read_table(spark, base, "traffic_lines").count()
    return spark.range(1, n + 1).filter(F.col("id") >= threshold)


def custom_partition_by_domain(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Place rows in exactly three partitions: ``first`` in 0, ``second`` in 1, all others in 2."""
    target = (F.when(F.col("domain") == first, 0).when(F.col("domain") == second, 1).otherwise(2))
    return rows.repartitionById(3, target)


def custom_partition_by_domain_job(spark: SparkSession, base: str, first: str | None = None,
                                   second: str | None = None) -> DataFrame:
    """Access rows with the partition that physically holds them; by default the two smallest
    domains get partitions 0 and 1."""
    rows = access_rows(spark, base)
    if first is None or second is None:
        smallest = [r["domain"] for r in rows.select("domain").distinct().orderBy("domain").limit(2).collect()]
        smallest += [None] * (2 - len(smallest))
        first, second = smallest[0], smallest[1]
    placed = custom_partition_by_domain(rows, first, second)
    return placed.select("seq", "domain", F.spark_partition_id().alias("partition_id"))


def tag_watched(rows: DataFrame, watch_list: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add ``watched``: the domain equals a line of the side list (exact match).

    The list is de-duplicated, size-checked and broadcast to every task; past ``max_rows``
    it is joined by a shuffle instead.
    """
    from eventide.operators.geo import small_enough_to_broadcast
    names = watch_list.select(F.col("value").alias("_watched")).filter(F.length("_watched") > 0).distinct()
    if small_enough_to_broadcast(names, max_rows):
        names = F.broadcast(names)
    joined = rows.join(names, rows["domain"] == names["_watched"], "left")
    return joined.withColumn("watched", F.col("_watched").isNotNull()).drop("_watched")


def watched_domain_tagging_job(spark: SparkSession, base: str, side_file: str) -> DataFrame:
    """Access rows tagged when their domain is listed in the side file ``side_file`` (one name
    per line); the file's distinct lines are broadcast to every task."""
    watch = spark.read.text(side_file)
    return tag_watched(access_rows(spark, base), watch).select("seq", "domain", "watched")


def render_record_text(rows: DataFrame) -> DataFrame:
    """``Access{time=T, domain='D', traffic=X}`` per row; a null field prints as null."""
    def field(c):
        return F.coalesce(c, F.lit("null"))
    text = F.concat(F.lit("Access{time="), field(F.col("time").cast("string")), F.lit(", domain="),
                    F.coalesce(F.concat(F.lit("'"), F.col("domain"), F.lit("'")), F.lit("null")),
                    F.lit(", traffic="), field(java_double_text(F.col("traffic"))), F.lit("}"))
    return rows.select("seq", text.alias("text"))


def render_record_text_job(spark: SparkSession, base: str) -> DataFrame:
    return render_record_text(access_rows(spark, base))


def traffic_quantiles_approx_job(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of traffic per domain (values taken from the data)."""
    return (access_rows(spark, base).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("traffic", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("traffic", 0.95, accuracy).alias("p95")))


def sequential_sum(values: F.Column) -> F.Column:
    """Sum an ordered array of doubles left to right."""
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def count_windows_per_domain_job(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Windows of five consecutive rows per domain, each with its traffic total."""
    from eventide.operators.windows import count_windows
    ordered = F.sort_array(F.collect_list(F.struct("seq", "traffic")))
    out = count_windows(access_rows(spark, base), ["domain"], "seq", size,
                        [sequential_sum(F.transform(ordered, lambda s: s["traffic"])).alias("total")])
    return out.select("domain", "window_no", "first_seq", "last_seq", "total")


def keyed_count_average_job(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Mean traffic of every three consecutive rows per domain; trailing partial groups emit nothing."""
    from eventide.operators.windows import count_windows
    ordered = F.sort_array(F.collect_list(F.struct("seq", "traffic")))
    out = count_windows(access_rows(spark, base), ["domain"], "seq", size,
                        [(sequential_sum(F.transform(ordered, lambda s: s["traffic"])) / size).alias("average")])
    return out.select("domain", F.col("window_no").alias("group_no"), "last_seq", "average")


def traffic_running_sum(rows: DataFrame) -> DataFrame:
    """One row per access row: the domain's running traffic total, time of its first row."""
    run = running_sum(rows, ["domain"], "seq", "traffic", keep_first=["time"])
    return run.select("seq", F.col("_first_time").alias("time"), "domain", F.col("_running").alias("traffic"))


def traffic_running_sum_job(spark: SparkSession, base: str) -> DataFrame:
    return traffic_running_sum(access_rows(spark, base))


def traffic_changelog_job(spark: SparkSession, base: str, adds_only: bool = False) -> DataFrame:
    """Add / retract rows of the per-domain traffic total."""
    return changelog(access_rows(spark, base), ["domain"], "seq", "traffic", adds_only=adds_only)


def final_totals(rows: DataFrame) -> DataFrame:
    """The last running total per domain, which is its grand total: ``(domain, traffic)``."""
    return rows.groupBy("domain").agg(exact_sum("traffic").alias("traffic"))


def traffic_upsert_by_domain_job(spark: SparkSession, base: str, url: str | None = None,
                                 table: str = "domain_traffic", properties: dict | None = None) -> DataFrame:
    """Current traffic per domain; upserted into ``table`` at ``url`` when given.

    Replacing each domain's value with its latest running total leaves the table holding
    the final totals, so the batch of final totals is what gets merged.
    """
    totals = final_totals(access_rows(spark, base))
    if url:
        from eventide.sinks import jdbc
        jdbc.upsert(totals, url, table, ["domain"], properties, key_types="domain VARCHAR(1024)")
    return totals


def traffic_to_kv_hash_job(spark: SparkSession, base: str, hash_name: str = "domain-traffic", store=None) -> DataFrame:
    """Final traffic per domain as hash rows ``(hash, field=domain, value=text)``."""
    totals = final_totals(access_rows(spark, base))
    out = totals.select(F.lit(hash_name).alias("hash"), F.col("domain").alias("field"),
                        java_double_text(F.col("traffic")).alias("value"), "traffic")
    if store is not None:
        store.write(out)
    return out


def hourly_rows(rows: DataFrame) -> DataFrame:
    """Rows whose time is a valid UTC minute ``yyyyMMddHHmm``, with their hour window."""
    ms = yyyymmddhhmm_to_millis(F.col("time"))
    with_ms = rows.withColumn("_ms", ms).filter(F.col("_ms").isNotNull())
    return with_ms.withColumn("window_start", window_start(F.col("_ms"), 3_600_000)).withColumn(
        "window_end", F.col("window_start") + 3_600_000)


def traffic_window_max_job(spark: SparkSession, base: str) -> DataFrame:
    """Largest single traffic value per domain and hour."""
    return (hourly_rows(access_rows(spark, base)).groupBy("domain", "window_start", "window_end")
            .agg(F.max("traffic").alias("max_traffic"), F.count(F.lit(1)).alias("rows")))


def traffic_window_sum_all_job(spark: SparkSession, base: str) -> DataFrame:
    """Total traffic over all domains per hour."""
    return (hourly_rows(access_rows(spark, base)).groupBy("window_start", "window_end")
            .agg(exact_sum("traffic").alias("total"), F.count(F.lit(1)).alias("rows")))


# Decimals make the sum independent of the order of rows; values that are too large for them are added as doubles.
TRAFFIC_SUM_SQL = """
SELECT domain,
       COALESCE(CAST(SUM(CASE WHEN ABS(traffic) < 1e14 THEN CAST(traffic AS DECIMAL(38,12)) END) AS DOUBLE), 0)
         + COALESCE(SUM(CASE WHEN NOT ABS(traffic) < 1e14 THEN traffic END), 0) AS total,
       COUNT(*) AS rows
FROM access GROUP BY domain
"""
HIGH_TRAFFIC_SQL = "SELECT seq, time, domain, traffic FROM access WHERE traffic > 4000"


def traffic_sum_by_domain_sql_job(spark: SparkSession, base: str) -> DataFrame:
    """SQL grouped sum over a view of the access rows (the batch twin of the updating stream)."""
    access_rows(spark, base).createOrReplaceTempView("access")
    return spark.sql(TRAFFIC_SUM_SQL).select("domain", F.col("total").cast("double").alias("total"), "rows")


def high_traffic_lines_sql_job(spark: SparkSession, base: str) -> DataFrame:
    """Access rows with traffic above 4000, selected by SQL over a view."""
    access_rows(spark, base).createOrReplaceTempView("access")
    return spark.sql(HIGH_TRAFFIC_SQL)


def per_task_setup_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Access rows mapped with a resource set up once per task: the domain's registrable
    name resolved through a per-task cache, and traffic in kilobytes."""
    import pandas as pd

    from eventide.operators.udfs import map_with_setup

    def setup():
        return {}  # stands for a connection or a client opened once per task

    def fn(cache: dict, pdf: pd.DataFrame) -> pd.DataFrame:
        def site(d: str) -> str:
            if d not in cache:
                cache[d] = ".".join(d.split(".")[-2:])
            return cache[d]
        return pd.DataFrame({"seq": pdf["seq"], "domain": pdf["domain"], "site": pdf["domain"].map(site),
                             "traffic_kb": pdf["traffic"] / 1024.0})

    return map_with_setup(access_rows(spark, base), setup, fn,
                          "seq bigint, domain string, site string, traffic_kb double", teardown=lambda c: c.clear())


def partition_batch_calls_job(spark: SparkSession, base: str) -> DataFrame:
    """One call per partition with all its rows: each row's share of its domain's traffic
    within the call's batch, as a bulk client would compute it."""
    import pandas as pd

    from eventide.operators.udfs import map_partitions_whole

    def fn(_conn, pdf: pd.DataFrame) -> pd.DataFrame:
        totals = pdf.groupby("domain")["traffic"].transform("sum")
        return pd.DataFrame({"seq": pdf["seq"], "domain": pdf["domain"], "traffic": pdf["traffic"],
                             "batch_rows": len(pdf), "domain_share": (pdf["traffic"] / totals).where(totals != 0)})

    return map_partitions_whole(access_rows(spark, base), lambda: object(), fn,
                                "seq bigint, domain string, traffic double, batch_rows bigint, domain_share double")


# ---------------------------------------------------------------------------------------------
# SQL stating the results above, for DuckDB over the same tables (registered as views)
# ---------------------------------------------------------------------------------------------

# Access rows parsed with the same rules as parse_traffic_lines.
ACCESS_CTE = r"""
WITH sp AS (
  SELECT seq, line, regexp_replace(line, ',+$', '') AS stripped FROM traffic_lines
), f AS (
  SELECT seq, CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                   ELSE string_split(stripped, ',') END AS parts FROM sp
), t AS (
  SELECT seq, len(parts) AS nf,
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
    regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
    regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
  FROM f
), access AS (
  SELECT seq, TRY_CAST(a AS BIGINT) AS time, b AS domain, TRY_CAST(c AS DOUBLE) AS traffic FROM t
  WHERE nf >= 3 AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL AND length(b) > 0
    AND regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(c AS DOUBLE))
)
"""

PARSE_TRAFFIC_LINES_SQL = ACCESS_CTE + "SELECT seq, time, domain, traffic FROM access"

NUMBER_RANGE_FILTER_SQL = """
SELECT i AS id FROM range(1, (SELECT count(*) FROM traffic_lines) + 1) t(i) WHERE i >= 5
"""

CUSTOM_PARTITION_SQL = ACCESS_CTE + """
, d AS (SELECT domain, row_number() OVER (ORDER BY domain) AS r FROM (SELECT DISTINCT domain FROM access))
SELECT a.seq, a.domain, CAST(CASE WHEN d.r = 1 THEN 0 WHEN d.r = 2 THEN 1 ELSE 2 END AS INTEGER) AS partition_id
FROM access a JOIN d USING (domain)
"""

WATCHED_DOMAINS_SQL = ACCESS_CTE + """
SELECT seq, domain, domain LIKE '%.test' AS watched FROM access
"""

DOMAIN_TOTALS_SQL = ACCESS_CTE + """
SELECT domain, CAST(sum(CAST(traffic AS DECIMAL(38,12))) AS DOUBLE) AS total, count(*) AS rows FROM access GROUP BY domain
"""

TRAFFIC_UPSERT_SQL = ACCESS_CTE + """
SELECT domain, CAST(sum(CAST(traffic AS DECIMAL(38,12))) AS DOUBLE) AS traffic FROM access GROUP BY domain
"""

HIGH_TRAFFIC_LINES_SQL = ACCESS_CTE + "SELECT seq, time, domain, traffic FROM access WHERE traffic > 4000"

COUNT_WINDOWS_SQL = ACCESS_CTE + """
, n AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn FROM access),
g AS (SELECT *, (rn - 1) // 5 + 1 AS window_no FROM n)
SELECT domain, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(CAST(traffic AS DECIMAL(38,12))) AS DOUBLE) AS total
FROM g GROUP BY domain, window_no HAVING count(*) = 5
"""

KEYED_COUNT_AVERAGE_SQL = ACCESS_CTE + """
, n AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn FROM access),
g AS (SELECT *, (rn - 1) // 3 + 1 AS group_no FROM n)
SELECT domain, group_no, max(seq) AS last_seq, CAST(sum(CAST(traffic AS DECIMAL(38,12))) AS DOUBLE) / 3 AS average
FROM g GROUP BY domain, group_no HAVING count(*) = 3
"""

TRAFFIC_RUNNING_SUM_SQL = ACCESS_CTE + """
SELECT seq, first_value(time) OVER (PARTITION BY domain ORDER BY seq) AS time, domain,
       CAST(sum(CAST(traffic AS DECIMAL(38,12))) OVER (PARTITION BY domain ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS traffic
FROM access
"""

TRAFFIC_CHANGELOG_SQL = ACCESS_CTE + """
, r AS (
  SELECT seq, domain, row_number() OVER w AS rn,
         sum(CAST(traffic AS DECIMAL(38,12))) OVER w AS new_total,
         sum(CAST(traffic AS DECIMAL(38,12))) OVER w - CAST(traffic AS DECIMAL(38,12)) AS old_total
  FROM access WINDOW w AS (PARTITION BY domain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT domain, seq, true AS is_add, CAST(new_total AS DOUBLE) AS total FROM r WHERE rn = 1 OR new_total <> old_total
UNION ALL
SELECT domain, seq, false AS is_add, CAST(old_total AS DOUBLE) AS total FROM r WHERE rn > 1 AND new_total <> old_total
"""

HOURLY_CTE = """
, hourly AS (
  SELECT *, epoch_ms(try_strptime(lpad(CAST(time AS VARCHAR), 12, '0'), '%Y%m%d%H%M')) AS ms FROM access
  WHERE time BETWEEN 100001010000 AND 999912312359
), hw AS (SELECT *, ms - (ms % 3600000) AS window_start FROM hourly WHERE ms IS NOT NULL)
"""

TRAFFIC_WINDOW_MAX_SQL = ACCESS_CTE + HOURLY_CTE + """
SELECT domain, window_start, window_start + 3600000 AS window_end, max(traffic) AS max_traffic, count(*) AS rows
FROM hw GROUP BY ALL
"""

TRAFFIC_WINDOW_SUM_ALL_SQL = ACCESS_CTE + HOURLY_CTE + """
SELECT window_start, window_start + 3600000 AS window_end, CAST(sum(CAST(traffic AS DECIMAL(38,12))) AS DOUBLE) AS total,
       count(*) AS rows
FROM hw GROUP BY ALL
"""


def jvm_double_text_sql(x: str) -> str:
    """DuckDB expression rendering the DOUBLE ``x`` in the JVM's double format: plain decimal
    for 1e-3 <= |x| < 1e7, else shortest digits as ``d.dddE±n``."""
    s = f"CAST({x} AS VARCHAR)"
    mant = f"regexp_extract({s}, '^-?([0-9.]+)', 1)"
    ex = f"coalesce(TRY_CAST(regexp_extract({s}, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0)"
    ip = f"split_part({mant}, '.', 1)"
    fp = f"split_part({mant}, '.', 2)"
    alld = f"({ip} || {fp})"
    lead = f"(length({alld}) - length(ltrim({alld}, '0')))"
    digits = f"rtrim(ltrim({alld}, '0'), '0')"
    exp10 = f"({ex} + length({ip}) - 1 - {lead})"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST({exp10} AS VARCHAR)")
    return (f"(CASE WHEN {x} = 0 THEN '0.0' WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN {s} "
            f"ELSE {sci} END)")


RENDER_RECORD_TEXT_SQL = ACCESS_CTE + f"""
SELECT seq, 'Access{{time=' || CAST(time AS VARCHAR) || ', domain=''' || domain || ''', traffic='
            || {jvm_double_text_sql('traffic')} || '}}' AS text
FROM access
"""

TRAFFIC_TO_KV_HASH_SQL = ACCESS_CTE + f"""
, units AS (  -- each value as an exact count of 2^-74, so the total is exact before one rounding
  SELECT domain, CAST(floor(traffic * 1048576) AS HUGEINT) * CAST(18014398509481984 AS HUGEINT)
                 + CAST(floor((traffic - floor(traffic * 1048576) / 1048576) * pow(2, 74)) AS HUGEINT) AS u
  FROM access
), totals AS (
  SELECT domain, CAST(CAST(sum(u) AS VARCHAR) AS DOUBLE) * pow(2, -74) AS traffic FROM units GROUP BY domain
)
SELECT 'domain-traffic' AS hash, domain AS field, {jvm_double_text_sql('traffic')} AS value, traffic FROM totals
"""
