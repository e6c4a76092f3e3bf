"""DuckDB SQL stating what some queries return, used to test them.

Each statement reads the tables as views named after them.
"""

SEGMENT_ORDER_VALUE = """
WITH v AS (
  SELECT c.segment, o.unit_price * o.units_sold AS value
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
), g AS (
  SELECT segment, count(*) AS orders, avg(value) AS mean_value
  FROM v WHERE segment IS NOT NULL AND value IS NOT NULL GROUP BY segment
)
SELECT segment, orders, mean_value,
       CAST(row_number() OVER (ORDER BY mean_value DESC, segment) AS INTEGER) AS rank,
       CASE WHEN count(*) OVER () >= 2
            THEN 100.0 * (max(mean_value) OVER () - min(mean_value) OVER ())
                 / greatest(abs(min(mean_value) OVER ()), 1) END AS gap_pct
FROM g
"""


SALARY_GAP_BY_DEPARTMENT = """
WITH g AS (
  SELECT department, count(*) AS n, avg(salary) AS mean
  FROM staff_records WHERE department IS NOT NULL AND salary IS NOT NULL GROUP BY department
)
SELECT department, n, mean,
       CAST(row_number() OVER (ORDER BY mean DESC, department) AS INTEGER) AS rank,
       CASE WHEN count(*) OVER () >= 2
            THEN 100.0 * (max(mean) OVER () - min(mean) OVER ()) / greatest(abs(min(mean) OVER ()), 1) END
         AS gap_pct
FROM g
"""

SPEND_BY_CHANNEL = """
WITH g AS (
  SELECT channel, sum(spend) AS total FROM ad_campaigns
  WHERE channel IS NOT NULL AND spend IS NOT NULL GROUP BY channel
), r AS (
  SELECT channel, total,
         CASE WHEN sum(total) OVER () = 0 THEN 0.0 ELSE total / sum(total) OVER () END AS share,
         CAST(row_number() OVER (ORDER BY total DESC, channel) AS INTEGER) AS rank
  FROM g
)
SELECT channel, total, share, rank, rank = 1 AS is_top, rank = max(rank) OVER () AS is_bottom FROM r
"""

DUPLICATE_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after"
    for t in ("shop_orders", "shop_customers", "staff_records", "ad_campaigns", "property_units",
              "viewing_sessions"))

MINUTES_ANOMALIES = """
WITH s AS (SELECT avg(minutes_watched) AS mu, stddev_pop(minutes_watched) AS sd FROM viewing_sessions)
SELECT v.session_id, v.viewer_id, v.minutes_watched, (v.minutes_watched - s.mu) / s.sd AS z
FROM viewing_sessions v, s
WHERE s.sd > 0 AND v.minutes_watched IS NOT NULL AND abs((v.minutes_watched - s.mu) / s.sd) > 3
"""

CONVERSION_PEAK_TROUGH = """
WITH t AS (SELECT report_date, CAST(conversions AS DOUBLE) AS y FROM ad_campaigns
           WHERE report_date IS NOT NULL AND conversions IS NOT NULL)
SELECT (SELECT min(report_date) FROM t WHERE y = (SELECT max(y) FROM t)) AS peak_date,
       (SELECT max(y) FROM t) AS peak_value,
       (SELECT min(report_date) FROM t WHERE y = (SELECT min(y) FROM t)) AS trough_date,
       (SELECT min(y) FROM t) AS trough_value
"""

QUERIES = {
    "segment_order_value": SEGMENT_ORDER_VALUE,
    "segment_gap": SALARY_GAP_BY_DEPARTMENT,
    "category_contribution": SPEND_BY_CHANNEL,
    "drop_duplicates": DUPLICATE_ROWS,
    "zscore_anomalies": MINUTES_ANOMALIES,
    "peak_trough": CONVERSION_PEAK_TROUGH,
}


#: What each month's delivery of orders changes: all months against the versions delivered up to them.
REFRESH_ORDERS = """
WITH o AS (SELECT order_id, ingested_at, unit_price * units_sold AS v, date_trunc('month', ingested_at)::DATE AS m,
                  row_number() OVER () AS stored FROM shop_orders),
d AS (SELECT order_id, m, count(*) AS n, min(min(m)) OVER (PARTITION BY order_id) AS first FROM o GROUP BY order_id, m),
last AS (SELECT order_id, m, v FROM o
         QUALIFY row_number() OVER (PARTITION BY order_id, m ORDER BY ingested_at DESC, stored DESC) = 1),
cur AS (SELECT t.m AS month, last.order_id, last.v FROM (SELECT DISTINCT m FROM o) t JOIN last ON last.m <= t.m
        QUALIFY row_number() OVER (PARTITION BY t.m, last.order_id ORDER BY last.m DESC) = 1)
SELECT month, received, added, updated, orders, mean_value
FROM (SELECT m AS month, sum(n)::BIGINT AS received, count(*) FILTER (m = first) AS added,
             count(*) FILTER (m > first) AS updated FROM d GROUP BY m)
JOIN (SELECT month, count(*) AS orders, avg(v) AS mean_value FROM cur GROUP BY month) USING (month)
"""

#: One version of each order, the last to arrive, and labels as they compare.
_LATEST_ORDERS = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER () AS stored FROM shop_orders)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, stored DESC) = 1)
"""


def _folded(column: str) -> str:
    return rf"lower(trim(regexp_replace({column}, '[\s\x{{00A0}}]+', ' ', 'g')))"


#: Sales against plan; revenue text counts without currency signs, commas and %, and isn't a percentage here.
TARGET_ATTAINMENT = f"""
WITH {_LATEST_ORDERS}, sold AS (
  SELECT date_trunc('month', created_at)::DATE AS month, {_folded('product_category')} AS category, {_folded('sales_channel')} AS channel,
         CASE WHEN regexp_full_match(trim(regexp_replace(revenue, '[$€£,%]', '', 'g')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN trim(regexp_replace(revenue, '[$€£,%]', '', 'g'))::DOUBLE END AS revenue, units_sold AS units
  FROM latest
), plan AS (
  SELECT date_trunc('month', any_value(target_month))::DATE AS month, {_folded('any_value(product_category)')} AS category,
         {_folded('any_value(sales_channel)')} AS channel, any_value(target_revenue) AS revenue, any_value(target_units) AS units
  FROM sales_targets GROUP BY target_id
), a AS (SELECT month, category, channel, sum(revenue) AS revenue, sum(units)::BIGINT AS units FROM sold GROUP BY ALL),
p AS (SELECT month, category, channel, sum(revenue) AS revenue, sum(units)::BIGINT AS units FROM plan GROUP BY ALL)
SELECT coalesce(a.month, p.month), coalesce(a.category, p.category), coalesce(a.channel, p.channel), p.revenue, a.revenue, p.units, a.units,
       a.revenue / nullif(p.revenue, 0)
FROM a FULL JOIN p ON a.month = p.month AND a.category IS NOT DISTINCT FROM p.category AND a.channel IS NOT DISTINCT FROM p.channel
"""

#: Each month's change in order value by label of four dimensions.
CHANGE_SOURCES = f"""
WITH {_LATEST_ORDERS}, known AS (
  SELECT customer_id, region, segment FROM (SELECT *, row_number() OVER () AS stored FROM shop_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stored DESC) = 1
), o AS (
  SELECT date_trunc('month', created_at)::DATE AS month, unit_price * units_sold AS v, {_folded('product_category')} AS product_category,
         {_folded('sales_channel')} AS sales_channel, {_folded('region')} AS region, {_folded('segment')} AS segment
  FROM latest LEFT JOIN known USING (customer_id) WHERE unit_price * units_sold IS NOT NULL
), cells AS ({" UNION ALL ".join(f"SELECT month, '{d}' AS dimension, {d} AS label, v FROM o"
                                 for d in ("product_category", "sales_channel", "region", "segment"))}
), months AS (
  SELECT unnest(generate_series((SELECT min(month) FROM o) + INTERVAL 1 MONTH, (SELECT max(month) FROM o), INTERVAL 1 MONTH))::DATE AS month
), pairs AS (
  SELECT m.month, dimension, label, coalesce(sum(v) FILTER (c.month = m.month), 0) AS value, coalesce(sum(v) FILTER (c.month < m.month), 0) AS previous
  FROM months m JOIN cells c ON c.month IN (m.month, (m.month - INTERVAL 1 MONTH)::DATE) GROUP BY ALL
), turned AS (SELECT *, value - previous AS change, sign(sum(value - previous) OVER (PARTITION BY month, dimension)) AS way FROM pairs)
SELECT month, dimension, label, value, previous, change, CAST(row_number() OVER (
  PARTITION BY month, dimension ORDER BY CASE WHEN way < 0 THEN change ELSE -change END, label NULLS LAST) AS INTEGER) FROM turned
"""

#: Days without reports, each held against the campaign's status over the whole day.
REPORTING_GAPS = """
WITH days AS (SELECT DISTINCT campaign_id, report_date AS day FROM ad_campaigns),
gaps AS (SELECT campaign_id, before + 1 AS gap_start, day - 1 AS gap_end
         FROM (SELECT *, lag(day) OVER (PARTITION BY campaign_id ORDER BY day) AS before FROM days) WHERE day - before > 1),
entries AS (SELECT campaign_id, changed_at, arg_max(lower(new_status), change_id) AS status FROM campaign_changes GROUP BY ALL),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY campaign_id ORDER BY changed_at) AS until FROM entries),
off AS (SELECT campaign_id, gap_start, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS day FROM gaps),
running AS (  -- days with a moment on which the campaign ran
  SELECT DISTINCT o.campaign_id, o.day FROM off o JOIN spans s ON o.campaign_id = s.campaign_id AND s.status = 'running'
    AND s.changed_at < o.day + INTERVAL 1 DAY AND (s.until IS NULL OR s.until > o.day)
  UNION
  SELECT o.campaign_id, o.day FROM off o LEFT JOIN (SELECT campaign_id, min(changed_at) AS first FROM entries GROUP BY ALL) f
    ON o.campaign_id = f.campaign_id WHERE f.first IS NULL OR f.first > o.day)
SELECT g.campaign_id, g.gap_start, g.gap_end, g.gap_end - g.gap_start + 1 AS days, count(*) FILTER (r.day IS NULL) AS paused_days, count(r.day) AS missing_days
FROM gaps g JOIN off o USING (campaign_id, gap_start) LEFT JOIN running r ON r.campaign_id = o.campaign_id AND r.day = o.day
GROUP BY g.campaign_id, g.gap_start, g.gap_end
"""
