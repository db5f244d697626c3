"""Reports over the current facts: the open version of every sales key with its date attributes.

Each report is one aggregation plan over the stored open versions; groupings run with map-side
partial aggregation, per-store windows hold at most one store's weeks, and the only global
ordering (store rank) is computed range-partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import business_key
from tillroll.operators.ranking import dense_rank_desc
from tillroll.operators.star import mean_of, total_of
from tillroll.plans.context import open_warehouse
from tillroll.plans.pipeline_jobs import current_facts_of
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.schemas import ECONOMIC_FACTORS, FACT_KEY, MARKDOWNS

SALES = "store_weekly_sales"


def _current(spark: SparkSession, source_dir: str, dated: bool = True) -> DataFrame:
    return current_facts_of(open_warehouse(spark, source_dir), dated)


def _with_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    s = wh.store_dim().select("store_id", "dept_id", "store_type")
    return current_facts_of(wh, dated=False).join(s, ["store_id", "dept_id"], "left")


def holiday_impact_of(current: DataFrame) -> DataFrame:
    agg = current.where(F.col("isholiday").isNotNull()).groupBy("isholiday").agg(
        F.count_distinct("date_id").alias("dates"),
        F.count(F.lit(1)).alias("row_count"),
        total_of(SALES).alias("total_sales"),
        F.count(SALES).alias("_n"),
    )
    return agg.select(
        "isholiday", "dates", "row_count", "total_sales",
        mean_of(F.col("total_sales"), F.col("_n")).alias("avg_row_sales"),
        mean_of(F.col("total_sales"), F.col("dates")).alias("avg_week_sales"),
    )


def holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales in holiday weeks against other weeks."""
    return holiday_impact_of(_current(spark, source_dir))


def store_performance_of(current: DataFrame) -> DataFrame:
    agg = current.groupBy("store_id").agg(
        total_of(SALES).alias("total_sales"),
        F.count_distinct("date_id").alias("weeks"),
        F.count_distinct("dept_id").alias("depts"),
    )
    agg = agg.withColumn("avg_week_sales", mean_of(F.col("total_sales"), F.col("weeks")))
    return dense_rank_desc(agg, "total_sales", "sales_rank").select(
        "store_id", "total_sales", "weeks", "depts", "avg_week_sales", "sales_rank"
    )


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores ranked by total current sales, with weeks, departments and weekly average."""
    return store_performance_of(_current(spark, source_dir, dated=False))


def dept_performance_of(current: DataFrame) -> DataFrame:
    agg = current.groupBy("dept_id").agg(
        total_of(SALES).alias("total_sales"),
        F.count_distinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("row_count"),
    )
    # Department numbers form a small fixed domain, so the grand total is a window over it.
    grand = F.sum("total_sales").over(Window.partitionBy())
    return agg.select(
        "dept_id", "total_sales", "stores", "row_count",
        F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double")).alias(
            "share"
        ),
    )


def dept_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and share of current sales per department."""
    return dept_performance_of(_current(spark, source_dir, dated=False))


def sales_anomalies_of(current: DataFrame, limit: float = 3.0) -> DataFrame:
    """Facts whose sales lie more than ``limit`` standard deviations from their peers' mean.

    The peers of a fact are all other facts with sales of its store and department. Their mean and
    deviation follow from the series' count, sum and sum of squares, all exact decimals, so one
    shuffle by series is enough. Facts with fewer than two peers, or whose peers all have equal
    sales, are never listed. ``sales_key`` names the fact in one text, as in quality tickets.
    """
    series = Window.partitionBy("store_id", "dept_id")
    x = F.col(SALES)
    facts = current.where(x.isNotNull()).select(*FACT_KEY, SALES).withColumns({
        "_peers": (F.count(x).over(series) - 1).cast("decimal(20,0)"),
        "_sum": F.sum(x).over(series) - x,
        "_squares": F.sum(x * x).over(series) - x * x,
    })
    # The peers' squared deviations, times their number.
    facts = facts.withColumn("_spread", F.col("_peers") * F.col("_squares") - F.col("_sum") * F.col("_sum"))
    peers = F.col("_peers").cast("double")
    deviation = F.sqrt(F.col("_spread").cast("double") / (peers * (peers - 1)))
    scored = facts.where((F.col("_peers") > 1) & (F.col("_spread") > 0)).withColumn(
        "expected_sales", F.col("_sum").cast("double") / peers
    ).withColumn("score", (x.cast("double") - F.col("expected_sales")) / deviation)
    return scored.where(F.abs("score") > limit).select(
        *FACT_KEY, business_key(*FACT_KEY).alias("sales_key"), SALES, "expected_sales", "score"
    )


def sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current facts far from what the same store and department usually sells."""
    return sales_anomalies_of(_current(spark, source_dir, dated=False))


def store_type_summary_of(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("store_type").agg(
        F.count_distinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("row_count"),
        total_of(SALES).alias("total_sales"),
        F.count(SALES).alias("_n"),
    )
    return agg.select(
        "store_type", "stores", "row_count", "total_sales",
        mean_of(F.col("total_sales"), F.col("_n")).alias("avg_row_sales"),
    )


def store_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales by store type (NULL and differently spelled types are their own groups)."""
    return store_type_summary_of(_with_store_type(spark, source_dir))


def economic_correlation_of(current: DataFrame) -> DataFrame:
    """Pearson correlation of sales with each factor over rows where both are present.

    All factors are computed in one aggregation pass (covariance and deviations use Spark's
    numerically stable mergeable aggregates); the single result row is then unpivoted.
    """
    y = F.col(SALES).cast("double")
    aggs = []
    for f in ECONOMIC_FACTORS:
        x = F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [
            F.count(xs).alias(f"{f}__n"),
            F.covar_samp(xs, ys).alias(f"{f}__cov"),
            F.stddev_samp(xs).alias(f"{f}__sx"),
            F.stddev_samp(ys).alias(f"{f}__sy"),
        ]
    one = current.agg(*aggs)
    rows = []
    for f in ECONOMIC_FACTORS:
        sx, sy, cov = F.col(f"{f}__sx"), F.col(f"{f}__sy"), F.col(f"{f}__cov")
        corr = F.when((F.col(f"{f}__n") >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))
        rows.append(F.struct(F.lit(f).alias("factor"), F.col(f"{f}__n").alias("pairs"),
                             corr.alias("correlation")))
    return one.select(F.inline(F.array(*rows)))


def economic_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of weekly sales with each economic factor."""
    return economic_correlation_of(_current(spark, source_dir, dated=False))


def markdown_effect_of(current: DataFrame) -> DataFrame:
    promoted = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in MARKDOWNS])
    c = current.withColumn("_promo", promoted)
    agg = c.groupBy("dept_id").agg(
        F.count(F.when(F.col("_promo"), 1)).alias("promo_rows"),
        F.avg(F.when(F.col("_promo"), F.col(SALES).cast("double"))).alias("promo_avg"),
        F.count(F.when(~F.col("_promo"), 1)).alias("plain_rows"),
        F.avg(F.when(~F.col("_promo"), F.col(SALES).cast("double"))).alias("plain_avg"),
    )
    return agg


def markdown_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department sales in weeks with and without promotional markdowns."""
    return markdown_effect_of(_current(spark, source_dir, dated=False))


def net_return_weeks_of(current: DataFrame) -> DataFrame:
    neg = current.where(F.col(SALES) < 0)
    return neg.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        total_of(SALES).alias("negative_total"),
        F.count_distinct("store_id").alias("stores"),
    )


def net_return_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current facts with net returns (negative weekly sales), per department."""
    return net_return_weeks_of(_current(spark, source_dir, dated=False))


def holiday_week_lift_of(current: DataFrame) -> DataFrame:
    c = current.where(F.col("isholiday").isNotNull())
    s = F.col(SALES).cast("double")
    agg = c.groupBy("dept_id").agg(
        F.avg(F.when(F.col("isholiday"), s)).alias("holiday_avg"),
        F.avg(F.when(~F.col("isholiday"), s)).alias("normal_avg"),
    )
    return agg.select(
        "dept_id", "holiday_avg", "normal_avg",
        F.when(F.col("normal_avg") != 0, F.col("holiday_avg") / F.col("normal_avg") - 1).alias(
            "lift"
        ),
    )


def holiday_week_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much holiday weeks lift each department's average sales."""
    return holiday_week_lift_of(_current(spark, source_dir))


def sales_rollup_of(typed: DataFrame) -> DataFrame:
    agg = typed.rollup("store_type", "store_id").agg(
        total_of(SALES).alias("total_sales"),
        F.count(F.lit(1)).alias("row_count"),
        F.grouping_id("store_type", "store_id").alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "type").otherwise("all")
    return agg.select(
        level.alias("level"), "store_type", "store_id", "total_sales", "row_count"
    )


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales by store type and store, with type subtotals and a grand total."""
    return sales_rollup_of(_with_store_type(spark, source_dir))


def store_weeks(current: DataFrame) -> DataFrame:
    """Per store and date, the sum of current sales (0 when all are NULL)."""
    return current.groupBy("store_id", "date").agg(total_of(SALES).alias("week_sales"))


def week_over_week_of(current: DataFrame) -> DataFrame:
    sw = store_weeks(current)
    prev = sw.select(
        "store_id", F.date_add("date", 7).alias("date"), F.col("week_sales").alias("prev_week_sales")
    )
    j = sw.join(prev, ["store_id", "date"], "left")
    return j.select(
        "store_id", "date", "week_sales", "prev_week_sales",
        (F.col("week_sales") - F.col("prev_week_sales")).cast("decimal(38,2)").alias("change"),
    )


def week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's week sales against the week before."""
    return week_over_week_of(_current(spark, source_dir))


def year_over_year_of(current: DataFrame) -> DataFrame:
    sw = store_weeks(current)
    ago = sw.select(
        "store_id", F.date_add("date", 364).alias("date"), F.col("week_sales").alias("year_ago_sales")
    )
    j = sw.join(ago, ["store_id", "date"], "left")
    return j.select(
        "store_id", "date", "week_sales", "year_ago_sales",
        F.when(F.col("year_ago_sales") != 0,
               F.col("week_sales").cast("double") / F.col("year_ago_sales").cast("double") - 1)
        .alias("growth"),
    )


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store week against the same week 364 days earlier."""
    return year_over_year_of(_current(spark, source_dir))


def like_for_like_of(current: DataFrame) -> DataFrame:
    """Per date, sales against 364 days earlier, apart for pairs of store and department with facts on
    both dates, those that opened since and those that closed since.

    Every fact counts for its own date and for the one 364 days later, so that both meet by grouping.
    """
    sold = current.where(F.col(SALES).isNotNull() & F.col("date").isNotNull())
    sides = F.array(F.struct(F.col("date").alias("date"), F.lit(False).alias("ago")),
                    F.struct(F.date_add("date", 364).alias("date"), F.lit(True).alias("ago")))
    ago = F.col("side.ago")
    pairs = sold.select("store_id", "dept_id", SALES, F.explode(sides).alias("side")).groupBy(
        F.col("side.date").alias("date"), "store_id", "dept_id"
    ).agg(F.sum(F.when(~ago, F.col(SALES))).alias("now"), F.sum(F.when(ago, F.col(SALES))).alias("ago"))
    both = F.col("now").isNotNull() & F.col("ago").isNotNull()
    dates = pairs.groupBy("date").agg(
        F.count("now").alias("_now"), F.count("ago").alias("_ago"),
        total_of(F.when(both, F.col("now"))).alias("like_sales"),
        total_of(F.when(both, F.col("ago"))).alias("like_year_ago"),
        total_of(F.when(~both, F.col("now"))).alias("opened_sales"),
        total_of(F.when(~both, F.col("ago"))).alias("closed_sales"),
    ).where("_now > 0 and _ago > 0").drop("_now", "_ago")
    before = F.col("like_year_ago").cast("double")
    return dates.withColumn("like_growth", F.when(before != 0, F.col("like_sales").cast("double") / before - 1))


def like_for_like_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each week's growth over the year before: existing departments, openings and closings."""
    return like_for_like_of(_current(spark, source_dir))


def rolling_four_weeks_of(current: DataFrame) -> DataFrame:
    sw = store_weeks(current).withColumn("_day", F.unix_date("date"))
    # One store's weeks per window partition: bounded by the sales span, never by store count.
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-21, 0)
    return sw.select(
        "store_id", "date", "week_sales",
        F.sum("week_sales").over(w).cast("decimal(38,2)").alias("rolling_4w"),
        F.count(F.lit(1)).over(w).alias("weeks_in_window"),
    )


def rolling_four_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-week rolling total of each store's sales."""
    return rolling_four_weeks_of(_current(spark, source_dir))


def year_to_date_sales_of(current: DataFrame) -> DataFrame:
    sw = store_weeks(current)
    w = (Window.partitionBy("store_id", F.year("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sw.select(
        "store_id", "date", "week_sales",
        F.sum("week_sales").over(w).cast("decimal(38,2)").alias("ytd_sales"),
    )


def year_to_date_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative sales of each store within each calendar year."""
    return year_to_date_sales_of(_current(spark, source_dir))


def _store_dept_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("store_id", "dept_id").agg(total_of(SALES).alias("total_sales"))


def top_depts_per_store_of(current: DataFrame, k: int = 3) -> DataFrame:
    t = _store_dept_totals(current)
    w = Window.partitionBy("store_id").orderBy(F.col("total_sales").desc(), F.col("dept_id"))
    ranked = t.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "dept_id", "total_sales")


def top_depts_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling departments of each store."""
    return top_depts_per_store_of(_current(spark, source_dir, dated=False))


def dept_share_of_store_of(current: DataFrame) -> DataFrame:
    t = _store_dept_totals(current).withColumnRenamed("total_sales", "dept_sales")
    store_sales = F.sum("dept_sales").over(Window.partitionBy("store_id")).cast("decimal(38,2)")
    t = t.withColumn("store_sales", store_sales)
    return t.select(
        "store_id", "dept_id", "dept_sales", "store_sales",
        F.when(F.col("store_sales") != 0,
               F.col("dept_sales").cast("double") / F.col("store_sales").cast("double"))
        .alias("share"),
    )


def dept_share_of_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's share of its store's total current sales."""
    return dept_share_of_store_of(_current(spark, source_dir, dated=False))


def dept_openings_of(current: DataFrame) -> DataFrame:
    c = current.where(F.col("date").isNotNull())
    agg = c.groupBy("store_id", "dept_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("weeks"),
    )
    store_first = F.min("first_date").over(Window.partitionBy("store_id"))
    return agg.select(
        "store_id", "dept_id", "first_date", "last_date", "weeks",
        (F.col("first_date") > store_first).alias("opened_late"),
    )


def dept_openings(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each store's departments first reported sales, and whether that was late."""
    return dept_openings_of(_current(spark, source_dir))


def sales_per_area_of(current: DataFrame, store_dim: DataFrame) -> DataFrame:
    totals = current.groupBy("store_id").agg(total_of(SALES).alias("total_sales"))
    sizes = store_dim.groupBy("store_id").agg(F.max("store_size").alias("store_size"))
    j = totals.join(sizes, "store_id", "left")
    return j.select(
        "store_id", "total_sales", "store_size",
        F.when(F.col("store_size") != 0,
               F.col("total_sales").cast("double") / F.col("store_size").cast("double"))
        .alias("sales_per_area"),
    )


def sales_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales per unit of store floor area."""
    wh = open_warehouse(spark, source_dir)
    return sales_per_area_of(current_facts_of(wh, dated=False), wh.store_dim())


def approx_sales_quantiles_of(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department: exact count and approximate median and 90th percentile of sales.

    ``percentile_approx`` keeps a mergeable sketch per department, so the hot department is
    summarised map-side instead of being gathered; ``accuracy`` bounds the rank error at
    ``n / accuracy``.
    """
    c = current.where(F.col(SALES).isNotNull())
    return c.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(SALES, 0.5, accuracy).alias("p50"),
        F.percentile_approx(SALES, 0.9, accuracy).alias("p90"),
    )


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly sales per department."""
    return approx_sales_quantiles_of(_current(spark, source_dir, dated=False))


# SQL statements of the reports above; the tests run them on DuckDB and compare them with the jobs.

_TYPED = "current c LEFT JOIN store_dim sd ON sd.store_id = c.store_id AND sd.dept_id = c.dept_id"
_SW = """store_weeks AS (
  SELECT store_id, date, CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS week_sales
  FROM current GROUP BY store_id, date
)"""

HOLIDAY_IMPACT_SQL = WAREHOUSE_CTES + """
SELECT isholiday, count(DISTINCT date_id) AS dates, count(*) AS row_count,
       CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) / nullif(count(store_weekly_sales), 0)
         AS avg_row_sales,
       CAST(coalesce(sum(store_weekly_sales), 0) AS DOUBLE) / nullif(count(DISTINCT date_id), 0)
         AS avg_week_sales
FROM current WHERE isholiday IS NOT NULL GROUP BY isholiday
"""
STORE_PERFORMANCE_SQL = WAREHOUSE_CTES + """
, per_store AS (
  SELECT store_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales,
         count(DISTINCT date_id) AS weeks, count(DISTINCT dept_id) AS depts
  FROM current GROUP BY store_id
)
SELECT store_id, total_sales, weeks, depts, CAST(total_sales AS DOUBLE) / nullif(weeks, 0)
         AS avg_week_sales,
       dense_rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM per_store
"""
DEPT_PERFORMANCE_SQL = WAREHOUSE_CTES + """
, per_dept AS (
  SELECT dept_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales,
         count(DISTINCT store_id) AS stores, count(*) AS row_count
  FROM current GROUP BY dept_id
)
SELECT dept_id, total_sales, stores, row_count,
       CAST(total_sales AS DOUBLE) / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) AS share
FROM per_dept
"""
STORE_TYPE_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT sd.store_type, count(DISTINCT c.store_id) AS stores, count(*) AS row_count,
       CAST(coalesce(sum(c.store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(c.store_weekly_sales), 0) AS DOUBLE)
         / nullif(count(c.store_weekly_sales), 0) AS avg_row_sales
FROM {_TYPED} GROUP BY sd.store_type
"""
ECONOMIC_CORRELATION_SQL = WAREHOUSE_CTES + """
, pairs AS (
  SELECT f.factor, CAST(c.store_weekly_sales AS DOUBLE) AS y,
         CAST(CASE f.factor WHEN 'temperature' THEN c.temperature WHEN 'fuel_price' THEN c.fuel_price
              WHEN 'cpi' THEN c.cpi WHEN 'unemployment' THEN c.unemployment
              WHEN 'markdown1' THEN c.markdown1 WHEN 'markdown2' THEN c.markdown2
              WHEN 'markdown3' THEN c.markdown3 WHEN 'markdown4' THEN c.markdown4
              ELSE c.markdown5 END AS DOUBLE) AS x
  FROM current c, (VALUES ('temperature'), ('fuel_price'), ('cpi'), ('unemployment'),
       ('markdown1'), ('markdown2'), ('markdown3'), ('markdown4'), ('markdown5')) f(factor)
)
SELECT factor, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND var_samp(x) FILTER (WHERE y IS NOT NULL) > 0
             AND var_samp(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(y, x) END AS correlation
FROM pairs GROUP BY factor
"""
MARKDOWN_EFFECT_SQL = WAREHOUSE_CTES + """
, flagged AS (
  SELECT *, (markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
             OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS promo
  FROM current
)
SELECT dept_id, count(*) FILTER (WHERE promo) AS promo_rows,
       avg(CAST(store_weekly_sales AS DOUBLE)) FILTER (WHERE promo) AS promo_avg,
       count(*) FILTER (WHERE NOT promo) AS plain_rows,
       avg(CAST(store_weekly_sales AS DOUBLE)) FILTER (WHERE NOT promo) AS plain_avg
FROM flagged GROUP BY dept_id
"""
NET_RETURN_WEEKS_SQL = WAREHOUSE_CTES + """
SELECT dept_id, count(*) AS negative_rows,
       CAST(sum(store_weekly_sales) AS DECIMAL(38,2)) AS negative_total,
       count(DISTINCT store_id) AS stores
FROM current WHERE store_weekly_sales < 0 GROUP BY dept_id
"""
HOLIDAY_WEEK_LIFT_SQL = WAREHOUSE_CTES + """
, means AS (
  SELECT dept_id,
         avg(CAST(store_weekly_sales AS DOUBLE)) FILTER (WHERE isholiday) AS holiday_avg,
         avg(CAST(store_weekly_sales AS DOUBLE)) FILTER (WHERE NOT isholiday) AS normal_avg
  FROM current WHERE isholiday IS NOT NULL GROUP BY dept_id
)
SELECT dept_id, holiday_avg, normal_avg, holiday_avg / nullif(normal_avg, 0) - 1 AS lift FROM means
"""
SALES_ROLLUP_SQL = WAREHOUSE_CTES + f"""
SELECT CASE grouping(sd.store_type, c.store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'type'
            ELSE 'all' END AS level,
       sd.store_type, c.store_id,
       CAST(coalesce(sum(c.store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS row_count
FROM {_TYPED}
GROUP BY GROUPING SETS ((sd.store_type, c.store_id), (sd.store_type), ())
"""
WEEK_OVER_WEEK_SQL = WAREHOUSE_CTES + f"""
, {_SW}
SELECT a.store_id, a.date, a.week_sales, b.week_sales AS prev_week_sales,
       CAST(a.week_sales - b.week_sales AS DECIMAL(38,2)) AS change
FROM store_weeks a LEFT JOIN store_weeks b
  ON b.store_id = a.store_id AND b.date = a.date - INTERVAL 7 DAY
"""
YEAR_OVER_YEAR_SQL = WAREHOUSE_CTES + f"""
, {_SW}
SELECT a.store_id, a.date, a.week_sales, b.week_sales AS year_ago_sales,
       CAST(a.week_sales AS DOUBLE) / nullif(CAST(b.week_sales AS DOUBLE), 0) - 1 AS growth
FROM store_weeks a LEFT JOIN store_weeks b
  ON b.store_id = a.store_id AND b.date = a.date - INTERVAL 364 DAY
"""
ROLLING_FOUR_WEEKS_SQL = WAREHOUSE_CTES + f"""
, {_SW}
SELECT a.store_id, a.date, a.week_sales,
       CAST(sum(b.week_sales) AS DECIMAL(38,2)) AS rolling_4w, count(*) AS weeks_in_window
FROM store_weeks a JOIN store_weeks b
  ON b.store_id = a.store_id AND b.date BETWEEN a.date - INTERVAL 21 DAY AND a.date
GROUP BY a.store_id, a.date, a.week_sales
"""
YEAR_TO_DATE_SALES_SQL = WAREHOUSE_CTES + f"""
, {_SW}
SELECT a.store_id, a.date, a.week_sales,
       CAST(sum(b.week_sales) AS DECIMAL(38,2)) AS ytd_sales
FROM store_weeks a JOIN store_weeks b
  ON b.store_id = a.store_id AND year(b.date) = year(a.date) AND b.date <= a.date
GROUP BY a.store_id, a.date, a.week_sales
"""
_SDT = """sdt AS (
  SELECT store_id, dept_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total
  FROM current GROUP BY store_id, dept_id
)"""
TOP_DEPTS_PER_STORE_SQL = WAREHOUSE_CTES + f"""
, {_SDT}, ranked AS (
  SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY total DESC, dept_id) AS rank,
         dept_id, total AS total_sales
  FROM sdt
)
SELECT * FROM ranked WHERE rank <= 3
"""
DEPT_SHARE_OF_STORE_SQL = WAREHOUSE_CTES + f"""
, {_SDT}
SELECT store_id, dept_id, total AS dept_sales,
       CAST(sum(total) OVER (PARTITION BY store_id) AS DECIMAL(38,2)) AS store_sales,
       CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY store_id) AS DOUBLE), 0)
         AS share
FROM sdt
"""
SALES_ANOMALIES_SQL = WAREHOUSE_CTES + """
, scored AS (
  SELECT store_id, dept_id, date_id, store_weekly_sales,
         avg(store_weekly_sales) OVER peers AS expected_sales,
         stddev_samp(CAST(store_weekly_sales AS DOUBLE)) OVER peers AS deviation,
         min(store_weekly_sales) OVER peers < max(store_weekly_sales) OVER peers AS varied
  FROM current WHERE store_weekly_sales IS NOT NULL
  WINDOW peers AS (PARTITION BY store_id, dept_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT store_id, dept_id, date_id, concat_ws('-', store_id, dept_id, date_id) AS sales_key,
       store_weekly_sales, expected_sales,
       (store_weekly_sales - expected_sales) / deviation AS score
FROM scored WHERE varied AND abs((store_weekly_sales - expected_sales) / deviation) > 3
"""
DEPT_OPENINGS_SQL = WAREHOUSE_CTES + """
, spans AS (
  SELECT store_id, dept_id, min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT date) AS weeks
  FROM current WHERE date IS NOT NULL GROUP BY store_id, dept_id
)
SELECT store_id, dept_id, first_date, last_date, weeks,
       first_date > min(first_date) OVER (PARTITION BY store_id) AS opened_late
FROM spans
"""
SALES_PER_AREA_SQL = WAREHOUSE_CTES + """
, totals AS (
  SELECT store_id, CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales
  FROM current GROUP BY store_id
), sizes AS (SELECT store_id, max(store_size) AS store_size FROM store_dim GROUP BY store_id)
SELECT t.store_id, t.total_sales, s.store_size,
       CAST(t.total_sales AS DOUBLE) / nullif(CAST(s.store_size AS DOUBLE), 0) AS sales_per_area
FROM totals t LEFT JOIN sizes s USING (store_id)
"""

LIKE_FOR_LIKE_SALES_SQL = WAREHOUSE_CTES + """
, sold AS (
  SELECT date, store_id, dept_id, store_weekly_sales AS sales FROM current
  WHERE store_weekly_sales IS NOT NULL
), pairs AS (
  SELECT coalesce(n.date, CAST(a.date + INTERVAL 364 DAY AS DATE)) AS date, n.sales AS now, a.sales AS ago
  FROM sold n FULL JOIN sold a
    ON a.store_id = n.store_id AND a.dept_id = n.dept_id AND a.date + INTERVAL 364 DAY = n.date
), sums AS (
  SELECT date,
         CAST(coalesce(sum(now) FILTER (ago IS NOT NULL), 0) AS DECIMAL(38,2)) AS like_sales,
         CAST(coalesce(sum(ago) FILTER (now IS NOT NULL), 0) AS DECIMAL(38,2)) AS like_year_ago,
         CAST(coalesce(sum(now) FILTER (ago IS NULL), 0) AS DECIMAL(38,2)) AS opened_sales,
         CAST(coalesce(sum(ago) FILTER (now IS NULL), 0) AS DECIMAL(38,2)) AS closed_sales
  FROM pairs GROUP BY date HAVING count(now) > 0 AND count(ago) > 0
)
SELECT *, CAST(like_sales AS DOUBLE) / nullif(CAST(like_year_ago AS DOUBLE), 0) - 1 AS like_growth FROM sums
"""
