"""Jobs about the people behind the app events: identities, retention, ordered funnels, data cubes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.predicates import present
from eventide.functions.times import MS_PER_DAY, day_text
from eventide.operators.components import connected_components
from eventide.operators.geo import enrich_geo
from eventide.operators.joins import join_with_busy_keys
from eventide.operators.ordered import latest_before, split_busy_keys
from eventide.plans.app_events import APP_EVENTS_CTE, GEO_CTE, app_events
from eventide.session import materialize
from eventide.sources.tables import read_table

# Times outside 2001 to 9999 come from broken clocks or from seconds sent as milliseconds.
FIRST_TIME, END_TIME = 978_307_200_000, 253_402_300_800_000
FUNNEL = ["browse", "click", "cart", "order"]


def plausible_time(col: str = "time") -> Column:
    """Whether an epoch-millisecond time lies in the years 2001 to 9999."""
    return (F.col(col) >= FIRST_TIME) & (F.col(col) < END_TIME)


# ---------------------------------------------------------------------------------------------
# Persons
# ---------------------------------------------------------------------------------------------

def stitch_identities(pairs: DataFrame) -> DataFrame:
    """Persons behind the ids of ``device`` and ``uid``: kind, id, person, devices, uids.

    A row with both links them, and ids linked directly or through others are one person, named by
    its least id (devices first). Null and empty values are no ids. A person's ids may be any number:
    links and counts are aggregated before they are shuffled, and the ids of a huge person stay spread.
    """
    # Nodes are text that sorts devices before uids.
    device = F.when(present(F.col("device")), F.concat(F.lit("0"), F.col("device")))
    uid = F.when(present(F.col("uid")), F.concat(F.lit("1"), F.col("uid")))
    pairs = materialize(pairs.select(device.alias("a"), uid.alias("b")).distinct())
    found = connected_components(pairs.where("a is not null and b is not null"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    placed = materialize(nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("person")))
    is_device = F.col("node").startswith("0")
    sizes = placed.groupBy("person").agg(F.count_if(is_device).alias("devices"), F.count_if(~is_device).alias("uids"),
                                         F.count("*").alias("_rows"))

    def kind(node: str) -> Column:
        return F.when(F.col(node).startswith("0"), "device").otherwise("uid")

    def text(node: str) -> Column:
        return F.substr(F.col(node), F.lit(2))

    return join_with_busy_keys(placed, sizes, "person").select(
        kind("node").alias("kind"), text("node").alias("id"), F.concat(kind("person"), F.lit(":"), text("person")).alias("person"),
        "devices", "uids")


def stitch_identities_job(spark: SparkSession, base: str) -> DataFrame:
    """Device and user ids of the app log joined into persons."""
    return stitch_identities(app_events(spark, base).select("device", "uid"))


# ---------------------------------------------------------------------------------------------
# Ordered funnel
# ---------------------------------------------------------------------------------------------

def purchase_paths(events: DataFrame, steps: list[str] = FUNNEL, within_ms: int = MS_PER_DAY, part_ms: int = 600_000) -> DataFrame:
    """Paths of (device, category, product) with ``reached``, the most steps taken in order within a day.

    A path reaches a step by one event of each step up to it, at strictly rising times, the last at
    most ``within_ms`` after the first. The best start for an event is the latest one that still has
    all steps between, so one number per event carries a path on, from step to step.
    """
    keys = ["device", "category", "product"]
    number = F.array_position(F.array(*map(F.lit, steps)), F.col("event")).cast("int")
    rows = events.select(*keys, "time", number.alias("step")).where(
        "step > 0 and device is not null and category is not null and product is not null")
    # Of events at one time the later steps come first, so that they don't follow the earlier ones.
    order = [F.col("time"), F.col("step").desc()]

    def walk(rows: DataFrame, **parts: Column) -> DataFrame:
        rows = rows.withColumn("start", F.when(F.col("step") == 1, F.col("time")))
        for step in range(2, len(steps) + 1):
            begun = latest_before(rows, keys, order, F.when(F.col("step") == step - 1, F.col("start")), "before", **parts)
            in_time = F.when(F.col("time") - F.col("before") <= within_ms, F.col("before"))
            rows = begun.withColumn("start", F.when(F.col("step") == step, in_time).otherwise(F.col("start"))).drop("before")
        return rows.where("start is not null").groupBy(*keys).agg(F.max("step").alias("reached"))

    ordinary, busy = split_busy_keys(materialize(rows), keys)
    return walk(ordinary).union(walk(busy, part=F.floor(F.col("time") / part_ms), section=F.floor(F.col("time") / MS_PER_DAY)))


def purchase_path_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    """Per category, how many device and product pairs browsed, then clicked, carted and ordered within a day."""
    paths = purchase_paths(app_events(spark, base).where(plausible_time()).select("device", "category", "product", "time", "event"))
    names = ["browsed", "clicked", "carted", "ordered"]
    return paths.groupBy("category").agg(*[F.count_if(F.col("reached") > k).alias(n) for k, n in enumerate(names)])


# ---------------------------------------------------------------------------------------------
# Retention
# ---------------------------------------------------------------------------------------------

def device_retention(events: DataFrame) -> DataFrame:
    """Per day of first activity and days since: devices active again, and the share that they are.

    Each device is reduced to its days before anything else, so a busy device weighs no more than others.
    """
    days = events.where(F.col("device").isNotNull()).select("device", F.floor(F.col("time") / MS_PER_DAY).alias("day")).distinct()
    active = days.groupBy("device").agg(F.min("day").alias("first"), F.collect_list("day").alias("days"))
    counts = active.select("first", F.explode("days").alias("day")).groupBy("first", "day").agg(F.count("*").alias("devices"))
    cohort = F.max(F.when(F.col("day") == F.col("first"), F.col("devices"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_devices", cohort).select(
        day_text(F.col("first") * MS_PER_DAY).alias("cohort_day"), (F.col("day") - F.col("first")).cast("int").alias("days_since"),
        "devices", "cohort_devices", (F.col("devices") / F.col("cohort_devices")).alias("retention"))


def device_retention_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Of the devices first active on a day, how many are active again that many days later."""
    return device_retention(app_events(spark, base).where(plausible_time()).select("device", "time"))


# ---------------------------------------------------------------------------------------------
# Cube
# ---------------------------------------------------------------------------------------------

def event_cube(events: DataFrame, dimensions: list[str]) -> DataFrame:
    """Events and exact distinct devices per day for each subset of ``dimensions``.

    ``by_<dimension>`` tells a subtotal from the group of a null value. Rows are counted per device, which
    keeps busy devices small, and then brought together by day and device. So the copies that the subsets
    need are made and searched for repeats of a device where they are, and never shuffled.
    """
    # The number of partitions is fixed, since Spark would merge them by their size before the copies are made.
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = events.groupBy("day", *dimensions, "device").agg(F.count("*").alias("_events")).repartition(partitions, "day", "device")
    # Each bit of _subset tells whether a dimension is in the subset.
    copies = counted.withColumn("_subset", F.explode(F.sequence(F.lit(0), F.lit((1 << len(dimensions)) - 1))))
    inside = {d: F.col("_subset").bitwiseAND(1 << k) > 0 for k, d in enumerate(dimensions)}
    copies = copies.withColumns({d: F.when(inside[d], F.col(d)) for d in dimensions})
    # A sort finds repeats in less memory than a hash aggregate, which would keep two tables of all copies.
    repeats = Window.partitionBy("device", "day", "_subset", *dimensions).orderBy("day")
    marked = copies.withColumn("_new", F.col("device").isNotNull() & (F.row_number().over(repeats) == 1))
    cube = marked.groupBy("day", "_subset", *dimensions).agg(F.sum("_events").alias("events"), F.count_if("_new").alias("devices"))
    return cube.select("day", *dimensions, *[inside[d].alias(f"by_{d}") for d in dimensions], "events", "devices")


def event_cube_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Events and devices per day for every combination of province, operating system and channel."""
    events = app_events(spark, base).where(plausible_time()).select("time", "ip", "os", "channel", "device")
    located = enrich_geo(events, read_table(spark, base, "ip_ranges"))
    cube = event_cube(located.withColumn("day", day_text(F.col("time"))), ["province", "os", "channel"])
    return cube.select("day", "by_province", "by_os", "by_channel", "province", "os", "channel", "events", "devices")


# ---------------------------------------------------------------------------------------------
# SQL stating the results above, for DuckDB over the same tables (registered as views)
# ---------------------------------------------------------------------------------------------

PLAUSIBLE_SQL = "time >= 978307200000 AND time < 253402300800000"

PURCHASE_PATH_SQL = APP_EVENTS_CTE + f"""
, e AS (SELECT DISTINCT device, category, product, event, time FROM events
        WHERE device IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL AND {PLAUSIBLE_SQL}),
b AS (SELECT * FROM e WHERE event = 'browse'),
c AS (SELECT e.*, b.time AS t0 FROM b JOIN e USING (device, category, product)
      WHERE e.event = 'click' AND e.time > b.time AND e.time <= b.time + 86400000),
k AS (SELECT e.*, c.t0 FROM c JOIN e USING (device, category, product)
      WHERE e.event = 'cart' AND e.time > c.time AND e.time <= c.t0 + 86400000),
o AS (SELECT e.*, k.t0 FROM k JOIN e USING (device, category, product)
      WHERE e.event = 'order' AND e.time > k.time AND e.time <= k.t0 + 86400000),
r AS (SELECT category, device, product, 1 AS step FROM b UNION SELECT category, device, product, 2 FROM c
      UNION SELECT category, device, product, 3 FROM k UNION SELECT category, device, product, 4 FROM o)
SELECT category, count(*) FILTER (step = 1) AS browsed, count(*) FILTER (step = 2) AS clicked,
       count(*) FILTER (step = 3) AS carted, count(*) FILTER (step = 4) AS ordered FROM r GROUP BY category
"""

DEVICE_RETENTION_SQL = APP_EVENTS_CTE + f"""
, d AS (SELECT DISTINCT device, time // 86400000 AS day FROM events WHERE device IS NOT NULL AND {PLAUSIBLE_SQL}),
f AS (SELECT device, min(day) AS first FROM d GROUP BY device),
s AS (SELECT first, count(*) AS cohort_devices FROM f GROUP BY first)
SELECT strftime(make_timestamp(first * 86400000000), '%Y%m%d') AS cohort_day, CAST(day - first AS INTEGER) AS days_since,
       count(*) AS devices, cohort_devices, count(*) / cohort_devices AS retention
FROM d JOIN f USING (device) JOIN s USING (first) GROUP BY first, day, cohort_devices
"""

EVENT_CUBE_SQL = APP_EVENTS_CTE + GEO_CTE + f"""
, c AS (SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, province, os, channel, device FROM located WHERE {PLAUSIBLE_SQL})
SELECT day, grouping(province) = 0 AS by_province, grouping(os) = 0 AS by_os, grouping(channel) = 0 AS by_channel,
       province, os, channel, count(*) AS events, count(DISTINCT device) AS devices
FROM c GROUP BY day, CUBE (province, os, channel)
"""
