"""SQL restatements of the named queries, for checking them on an independent engine.

Each constant is a complete DuckDB query over the landed tables registered as
views under their own names (``order_items``, ``order_item_options``,
``order_items_incoming``, ``date_dim``, ``extract_marks``). Shared steps are
written once as common table expressions and prepended where needed. The
tests run both engines on the same files and compare results.

Rounded ratios use whole numbers: a ratio n/d (d > 0) rounded half away from
zero to hundredths is sign(n) * ((2*|n| + d) // (2*d)) hundredths when n is
already counted in hundredths of the unit.
"""

from __future__ import annotations

AS_OF = "DATE '2024-06-30'"
RUN_STAMP = "'20240701T030000'"

_VALID_TIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g') END"
)
_PRICE = "CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({c} AS DECIMAL(10,2)) END"


def _hundredths(n_hundredths: str, d: str, dtype: str) -> str:
    """Round n/d half away from zero, where n counts hundredths; NULL unless d > 0."""
    n = f"CAST({n_hundredths} AS HUGEINT)"
    dd = f"CAST({d} AS HUGEINT)"
    h = f"(sign({n}) * ((2 * abs({n}) + {dd}) // (2 * {dd})))"
    return f"CASE WHEN {dd} > 0 THEN CAST(CAST({h} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


def _typed_items(source: str, stamp: str = "pulled_at") -> str:
    t = _VALID_TIME.format(c="creation_time_utc")
    p = _PRICE.format(c="item_price")
    return f"""
        SELECT user_id, CAST(order_id AS VARCHAR) AS order_id, CAST(lineitem_id AS VARCHAR) AS lineitem_id,
               restaurant_id, {t} AS creation_time_utc, CAST({t} AS DATE) AS order_date,
               {p} AS item_price, item_quantity, item_category, is_loyalty,
               CAST({p} * item_quantity AS DECIMAL(21,2)) AS line_revenue, {stamp} AS pulled_at
        FROM {source}"""


_ITEM_ORDER = (
    "pulled_at DESC, creation_time_utc DESC NULLS LAST, item_price DESC NULLS LAST, "
    "item_quantity DESC NULLS LAST, item_category DESC NULLS LAST, user_id DESC NULLS LAST, "
    "restaurant_id DESC NULLS LAST, is_loyalty DESC NULLS LAST"
)
_SILVER_COLUMNS = (
    "user_id, order_id, lineitem_id, restaurant_id, creation_time_utc, order_date, item_price, "
    "item_quantity, item_category, is_loyalty, line_revenue, pulled_at"
)


def _newest_version(typed: str) -> str:
    return f"""
        SELECT {_SILVER_COLUMNS} FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id, lineitem_id ORDER BY {_ITEM_ORDER}) AS rn
            FROM ({typed}) typed) ranked
        WHERE rn = 1"""


SILVER_ITEMS_CTE = f"silver_order_items AS ({_newest_version(_typed_items('order_items'))})"

SILVER_OPTIONS_CTE = """silver_order_options AS (
    SELECT order_id, lineitem_id, option_group_name, option_name, option_price, option_quantity, pulled_at FROM (
        SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(lineitem_id AS VARCHAR) AS lineitem_id,
               option_group_name, option_name, option_price, option_quantity, pulled_at,
               row_number() OVER (PARTITION BY order_id, lineitem_id, option_group_name, option_name
                                  ORDER BY option_price DESC NULLS LAST, option_quantity DESC NULLS LAST) AS rn
        FROM order_item_options
        WHERE pulled_at = (SELECT max(pulled_at) FROM order_item_options) AND option_quantity > 0) r
    WHERE rn = 1)"""

OPTION_REVENUE_CTE = """option_revenue_per_line AS (
    SELECT order_id, lineitem_id, CAST(sum(option_price * option_quantity) AS DECIMAL(38,2)) AS option_revenue
    FROM silver_order_options GROUP BY order_id, lineitem_id)"""

LINE_TOTAL_CTE = """line_total_revenue AS (
    SELECT i.order_id, i.lineitem_id, i.user_id, i.order_date, i.line_revenue,
           CAST(coalesce(o.option_revenue, 0) AS DECIMAL(38,2)) AS option_revenue,
           CAST(i.line_revenue + coalesce(o.option_revenue, 0) AS DECIMAL(38,2)) AS total_revenue
    FROM silver_order_items i
    LEFT JOIN option_revenue_per_line o ON i.order_id = o.order_id AND i.lineitem_id = o.lineitem_id)"""

DAILY_SPEND_CTE = """customer_daily_spend AS (
    SELECT user_id, order_date, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS daily_spend,
           count(DISTINCT order_id) AS daily_order_count
    FROM line_total_revenue GROUP BY user_id, order_date)"""

RUNNING_CLV_CTE = """running_clv AS (
    SELECT user_id, order_date AS snapshot_date, daily_spend, daily_order_count,
           CAST(sum(daily_spend) OVER w AS DECIMAL(38,2)) AS cumulative_spend,
           CAST(sum(daily_order_count) OVER w AS BIGINT) AS order_count_to_date,
           CAST(sum(daily_spend) OVER w AS DECIMAL(38,2)) AS clv_to_date
    FROM customer_daily_spend
    WINDOW w AS (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

LATEST_CLV_CTE = """latest_clv AS (
    SELECT user_id, snapshot_date, clv_to_date, order_count_to_date FROM (
        SELECT *, max(snapshot_date) OVER (PARTITION BY user_id) AS last_date FROM running_clv
        WHERE user_id IS NOT NULL AND snapshot_date IS NOT NULL) d
    WHERE snapshot_date = last_date)"""

EXACT_CUTOFFS_CTE = """clv_cutoffs_exact AS (
    SELECT CAST(min(CASE WHEN cum * 5 >= n THEN v END) AS DECIMAL(38,2)) AS p20,
           CAST(min(CASE WHEN cum * 5 >= 4 * n THEN v END) AS DECIMAL(38,2)) AS p80
    FROM (SELECT clv_to_date AS v,
                 count(*) OVER (ORDER BY clv_to_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                 count(*) OVER () AS n
          FROM latest_clv WHERE clv_to_date IS NOT NULL) ranked
    HAVING count(*) > 0)"""

RFM_BASE_CTE = f"""rfm_base AS (
    SELECT user_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
           CAST(sum(line_revenue) AS DECIMAL(38,2)) AS monetary,
           CAST(date_diff('day', max(order_date), {AS_OF}) AS INTEGER) AS recency_days
    FROM silver_order_items
    WHERE order_date >= CAST({AS_OF} - INTERVAL 6 MONTH AS DATE) AND order_date <= {AS_OF}
    GROUP BY user_id)"""

RFM_SCORES_CTE = """rfm_scores AS (
    SELECT user_id, last_order_date, frequency, monetary, recency_days,
           CAST(CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 30 THEN 3 ELSE 1 END AS SMALLINT) AS r_score,
           CAST(CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 3 THEN 3 ELSE 1 END AS SMALLINT) AS f_score,
           CAST(CASE WHEN monetary >= 500 THEN 5 WHEN monetary >= 100 THEN 3 ELSE 1 END AS SMALLINT) AS m_score
    FROM rfm_base)"""

RFM_SEGMENTS_CTE = """customer_rfm_segments AS (
    SELECT user_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS INTEGER) AS frequency,
           CAST(monetary AS DECIMAL(12,2)) AS monetary, r_score, f_score, m_score,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP'
                WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customer'
                WHEN r_score <= 2 AND f_score <= 2 THEN 'Churn Risk'
                ELSE 'Regular' END AS segment,
           last_order_date
    FROM rfm_scores)"""

ORDER_GAPS_CTE = f"""order_gaps AS (
    SELECT user_id, order_date, day_spend, previous_order_date,
           CAST(date_diff('day', previous_order_date, order_date) AS INTEGER) AS gap_days
    FROM (SELECT user_id, order_date, day_spend,
                 lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS previous_order_date
          FROM (SELECT user_id, order_date, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS day_spend
                FROM silver_order_items WHERE order_date IS NOT NULL AND order_date <= {AS_OF}
                GROUP BY user_id, order_date) days) lagged)"""

ORDER_CADENCE_CTE = f"""order_cadence AS (
    SELECT user_id, max(order_date) AS last_order_date,
           {_hundredths('100 * sum(gap_days)', 'count(gap_days)', 'DECIMAL(8,2)')} AS avg_inter_order_gap_days
    FROM order_gaps GROUP BY user_id)"""

PERIOD_SPEND_CTE = f"""period_spend AS (
    SELECT user_id,
           CAST(coalesce(sum(CASE WHEN user_id IS NOT NULL AND order_date >= {AS_OF} - 30 THEN day_spend END), 0) AS DECIMAL(38,2)) AS recent_spend,
           CAST(coalesce(sum(CASE WHEN user_id IS NOT NULL AND order_date >= {AS_OF} - 60 AND order_date < {AS_OF} - 30 THEN day_spend END), 0) AS DECIMAL(38,2)) AS prior_spend
    FROM order_gaps GROUP BY user_id)"""

SPEND_CHANGE_CTE = f"""spend_change AS (
    SELECT user_id, recent_spend, prior_spend,
           CASE WHEN prior_spend > 0 THEN
               {_hundredths('10000 * (recent_spend - prior_spend) * 100', 'prior_spend * 100', 'DECIMAL(12,2)')}
           END AS spend_change_pct
    FROM period_spend)"""

CHURN_CTE = f"""customer_churn_indicators AS (
    SELECT c.user_id, CAST(date_diff('day', c.last_order_date, {AS_OF}) AS INTEGER) AS days_since_last_order,
           c.avg_inter_order_gap_days, s.spend_change_pct,
           date_diff('day', c.last_order_date, {AS_OF}) > 45 AS is_at_risk
    FROM order_cadence c JOIN spend_change s ON c.user_id IS NOT DISTINCT FROM s.user_id)"""

CALENDAR_CTE = """calendar AS (
    SELECT DISTINCT date_key, year, month, day_of_month, week, day_name, is_weekend, is_holiday
    FROM date_dim WHERE pulled_at = (SELECT max(pulled_at) FROM date_dim))"""

DAILY_SALES_CTE = """daily_sales AS (
    SELECT order_date AS sales_date, restaurant_id, item_category,
           CAST(sum(line_revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS order_count
    FROM silver_order_items GROUP BY order_date, restaurant_id, item_category)"""

SALES_TRENDS_CTE = """sales_trends_daily AS (
    SELECT s.sales_date, s.restaurant_id, s.item_category, CAST(s.total_revenue AS DECIMAL(12,2)) AS total_revenue,
           CAST(s.order_count AS INTEGER) AS order_count, c.year, c.month, c.day_of_month, c.week, c.day_name,
           c.is_weekend, c.is_holiday
    FROM daily_sales s LEFT JOIN calendar c ON s.sales_date = c.date_key)"""

LOYALTY_CUSTOMERS_CTE = """loyalty_customers AS (
    SELECT g.user_id, g.is_loyalty, g.spend, g.order_count, greatest(g.order_count - 1, 0) AS repeat_orders,
           l.clv_to_date AS latest_clv
    FROM (SELECT user_id, is_loyalty, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS spend,
                 count(DISTINCT order_id) AS order_count
          FROM silver_order_items GROUP BY user_id, is_loyalty) g
    LEFT JOIN latest_clv l ON g.user_id = l.user_id)"""

LOYALTY_COMPARISON_CTE = f"""loyalty_program_comparison AS (
    SELECT is_loyalty,
           {_hundredths('100 * sum(spend)', 'count(spend)', 'DECIMAL(10,2)')} AS avg_spend,
           CAST(sum(repeat_orders) AS INTEGER) AS repeat_orders,
           {_hundredths('100 * sum(latest_clv)', 'count(latest_clv)', 'DECIMAL(12,2)')} AS avg_clv,
           CAST(count(DISTINCT user_id) AS INTEGER) AS customer_count
    FROM loyalty_customers GROUP BY is_loyalty)"""

LOCATION_METRICS_CTE = f"""location_metrics AS (
    SELECT restaurant_id, total_revenue, order_count, active_days,
           {_hundredths('100 * total_revenue', 'order_count', 'DECIMAL(10,2)')} AS avg_order_value,
           {_hundredths('100 * order_count', 'active_days', 'DECIMAL(10,2)')} AS orders_per_day
    FROM (SELECT restaurant_id, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS total_revenue,
                 count(DISTINCT order_id) AS order_count, count(DISTINCT order_date) AS active_days
          FROM silver_order_items GROUP BY restaurant_id) t)"""

LOCATION_PERFORMANCE_CTE = """location_performance AS (
    SELECT restaurant_id, CAST(total_revenue AS DECIMAL(12,2)) AS total_revenue, avg_order_value, orders_per_day,
           CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
    FROM location_metrics)"""

DISCOUNT_FLAGS_CTE = """discount_flags AS (
    SELECT order_id, min(option_price) AS min_option_price, min(option_price) < 0 AS has_discount
    FROM silver_order_options GROUP BY order_id)"""

ORDER_REVENUE_CTE = """order_revenue AS (
    SELECT r.order_id, r.order_revenue, coalesce(f.has_discount, false) AS has_discount
    FROM (SELECT order_id, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS order_revenue
          FROM silver_order_items GROUP BY order_id) r
    LEFT JOIN discount_flags f ON r.order_id = f.order_id)"""

DISCOUNT_EFFECTIVENESS_CTE = f"""discount_effectiveness AS (
    SELECT has_discount, CAST(count(*) AS INTEGER) AS order_count,
           {_hundredths('100 * sum(order_revenue)', 'count(order_revenue)', 'DECIMAL(10,2)')} AS avg_order_revenue,
           CAST(sum(order_revenue) AS DECIMAL(14,2)) AS total_revenue
    FROM order_revenue GROUP BY has_discount)"""

PROFILE_CTE = f"""customer_profile AS (
    SELECT l.user_id, l.snapshot_date, l.clv_to_date,
           CASE WHEN l.clv_to_date >= k.p80 THEN 'High' WHEN l.clv_to_date <= k.p20 THEN 'Low' ELSE 'Medium' END AS clv_tier,
           r.segment, c.days_since_last_order, c.is_at_risk
    FROM latest_clv l CROSS JOIN clv_cutoffs_exact k
    LEFT JOIN customer_rfm_segments r ON l.user_id = r.user_id
    LEFT JOIN customer_churn_indicators c ON l.user_id = c.user_id)"""

# Which building blocks each block needs, in dependency order.
_BLOCKS = {
    "silver_order_items": SILVER_ITEMS_CTE,
    "silver_order_options": SILVER_OPTIONS_CTE,
    "option_revenue_per_line": OPTION_REVENUE_CTE,
    "line_total_revenue": LINE_TOTAL_CTE,
    "customer_daily_spend": DAILY_SPEND_CTE,
    "running_clv": RUNNING_CLV_CTE,
    "latest_clv": LATEST_CLV_CTE,
    "clv_cutoffs_exact": EXACT_CUTOFFS_CTE,
    "rfm_base": RFM_BASE_CTE,
    "rfm_scores": RFM_SCORES_CTE,
    "customer_rfm_segments": RFM_SEGMENTS_CTE,
    "order_gaps": ORDER_GAPS_CTE,
    "order_cadence": ORDER_CADENCE_CTE,
    "period_spend": PERIOD_SPEND_CTE,
    "spend_change": SPEND_CHANGE_CTE,
    "customer_churn_indicators": CHURN_CTE,
    "calendar": CALENDAR_CTE,
    "daily_sales": DAILY_SALES_CTE,
    "sales_trends_daily": SALES_TRENDS_CTE,
    "loyalty_customers": LOYALTY_CUSTOMERS_CTE,
    "loyalty_program_comparison": LOYALTY_COMPARISON_CTE,
    "location_metrics": LOCATION_METRICS_CTE,
    "location_performance": LOCATION_PERFORMANCE_CTE,
    "discount_flags": DISCOUNT_FLAGS_CTE,
    "order_revenue": ORDER_REVENUE_CTE,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS_CTE,
    "customer_profile": PROFILE_CTE,
}
_NEEDS = {
    "option_revenue_per_line": ["silver_order_options"],
    "line_total_revenue": ["silver_order_items", "option_revenue_per_line"],
    "customer_daily_spend": ["line_total_revenue"],
    "running_clv": ["customer_daily_spend"],
    "latest_clv": ["running_clv"],
    "clv_cutoffs_exact": ["latest_clv"],
    "rfm_base": ["silver_order_items"],
    "rfm_scores": ["rfm_base"],
    "customer_rfm_segments": ["rfm_scores"],
    "order_gaps": ["silver_order_items"],
    "order_cadence": ["order_gaps"],
    "period_spend": ["order_gaps"],
    "spend_change": ["period_spend"],
    "customer_churn_indicators": ["order_cadence", "spend_change"],
    "daily_sales": ["silver_order_items"],
    "sales_trends_daily": ["daily_sales", "calendar"],
    "loyalty_customers": ["silver_order_items", "latest_clv"],
    "loyalty_program_comparison": ["loyalty_customers"],
    "location_metrics": ["silver_order_items"],
    "location_performance": ["location_metrics"],
    "discount_flags": ["silver_order_options"],
    "order_revenue": ["silver_order_items", "discount_flags"],
    "discount_effectiveness": ["order_revenue"],
    "customer_profile": ["latest_clv", "clv_cutoffs_exact", "customer_rfm_segments", "customer_churn_indicators"],
}


def _with(*blocks: str) -> str:
    """A WITH clause holding ``blocks`` and everything they depend on, in order."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        for dep in _NEEDS.get(name, []):
            visit(dep)
        if name not in ordered:
            ordered.append(name)

    for b in blocks:
        visit(b)
    return "WITH " + ",\n".join(_BLOCKS[b] for b in ordered) + "\n"


def _select_all(block: str) -> str:
    return _with(block) + f"SELECT * FROM {block}"


SILVER_ORDER_ITEMS_SQL = _select_all("silver_order_items")
SILVER_ORDER_OPTIONS_SQL = _select_all("silver_order_options")
OPTION_REVENUE_PER_LINE_SQL = _select_all("option_revenue_per_line")
LINE_TOTAL_REVENUE_SQL = _select_all("line_total_revenue")
CUSTOMER_DAILY_SPEND_SQL = _select_all("customer_daily_spend")
RUNNING_CLV_SQL = _select_all("running_clv")
LATEST_CLV_SQL = _select_all("latest_clv")
CLV_CUTOFFS_EXACT_SQL = _select_all("clv_cutoffs_exact")
CLV_SERVING_COLUMNS_SQL = _with("running_clv") + f"""
SELECT user_id, snapshot_date, CAST(cumulative_spend AS DECIMAL(12,2)) AS cumulative_spend,
       CAST(order_count_to_date AS INTEGER) AS order_count_to_date,
       {_hundredths('100 * cumulative_spend', 'order_count_to_date', 'DECIMAL(10,2)')} AS avg_order_value,
       CAST(date_diff('day', min(snapshot_date) OVER (PARTITION BY user_id), snapshot_date) AS INTEGER) AS days_since_first_order,
       TIMESTAMP '2024-07-01 03:00:00' AS insert_date
FROM running_clv"""
CLV_HISTORY_SQL = _with("running_clv") + """
SELECT user_id, snapshot_date, daily_spend, cumulative_spend, order_count_to_date FROM running_clv
WHERE user_id IN ('0', '1000000001', '1000000002') AND snapshot_date IS NOT NULL"""
CLV_DECREASES_SQL = _with("running_clv") + """
SELECT user_id, snapshot_date, previous_cumulative_spend, cumulative_spend, daily_spend FROM (
    SELECT *, lag(cumulative_spend) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS previous_cumulative_spend
    FROM running_clv WHERE snapshot_date IS NOT NULL) d
WHERE cumulative_spend < previous_cumulative_spend"""

RFM_BASE_SQL = _select_all("rfm_base")
RFM_SCORES_SQL = _select_all("rfm_scores")
CUSTOMER_RFM_SEGMENTS_SQL = _select_all("customer_rfm_segments")
SEGMENT_KPIS_SQL = _with("customer_rfm_segments") + """
SELECT count(DISTINCT user_id) AS customers, count(*) FILTER (WHERE segment = 'VIP') AS vip_customers,
       count(*) FILTER (WHERE segment = 'Churn Risk') AS churn_risk_customers
FROM customer_rfm_segments"""
SEGMENT_COUNTS_SQL = _with("customer_rfm_segments") + """
SELECT segment, count(*) AS customer_count FROM customer_rfm_segments GROUP BY segment
ORDER BY customer_count DESC, segment ASC"""
SEGMENT_POINTS_SQL = _with("customer_rfm_segments") + """
SELECT user_id, frequency, monetary, recency_days, segment FROM customer_rfm_segments"""

ORDER_GAPS_SQL = _select_all("order_gaps")
ORDER_CADENCE_SQL = _select_all("order_cadence")
PERIOD_SPEND_SQL = _select_all("period_spend")
SPEND_CHANGE_SQL = _select_all("spend_change")
CUSTOMER_CHURN_INDICATORS_SQL = _select_all("customer_churn_indicators")
CHURN_KPIS_SQL = _with("customer_churn_indicators") + """
SELECT count(*) FILTER (WHERE is_at_risk) AS at_risk_customers,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE is_at_risk) AS DOUBLE) / count(*) END AS at_risk_share,
       avg(CAST(days_since_last_order AS DOUBLE)) AS avg_days_inactive,
       avg(CAST(avg_inter_order_gap_days AS DOUBLE)) AS avg_gap_days
FROM customer_churn_indicators"""
INACTIVITY_HISTOGRAM_SQL = _with("customer_churn_indicators") + """
, vals AS (SELECT CAST(days_since_last_order AS DOUBLE) AS d FROM customer_churn_indicators
           WHERE days_since_last_order IS NOT NULL)
, span AS (SELECT min(d) AS lo, (max(d) - min(d)) / 40 AS w FROM vals)
SELECT bin, lo + (bin - 1) * w AS bin_start, lo + (bin - 1) * w + w AS bin_end, customer_count FROM (
    SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((d - lo) / w) + 1, 40) END AS INTEGER) AS bin,
           count(*) AS customer_count, any_value(lo) AS lo, any_value(w) AS w
    FROM vals, span GROUP BY 1) b"""
AT_RISK_CUSTOMERS_SQL = _with("customer_churn_indicators") + """
SELECT user_id, days_since_last_order, avg_inter_order_gap_days, spend_change_pct
FROM customer_churn_indicators WHERE is_at_risk
ORDER BY days_since_last_order DESC, user_id ASC NULLS LAST"""

CUSTOMER_PROFILE_SQL = _select_all("customer_profile")
AT_RISK_HIGH_VALUE_SQL = _with("customer_profile") + """
SELECT user_id, clv_to_date, days_since_last_order, segment FROM customer_profile
WHERE clv_tier = 'High' AND is_at_risk ORDER BY clv_to_date DESC, user_id ASC"""

DAILY_SALES_SQL = _select_all("daily_sales")
SALES_TRENDS_DAILY_SQL = _select_all("sales_trends_daily")
WEEKLY_SALES_SQL = _with("silver_order_items") + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, restaurant_id, item_category,
       CAST(sum(line_revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM silver_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""
SALES_CATEGORIES_SQL = _with("sales_trends_daily") + """
SELECT DISTINCT item_category FROM sales_trends_daily WHERE item_category IS NOT NULL
ORDER BY item_category COLLATE C"""
FILTER_CATEGORIES_SQL = _with("sales_trends_daily") + """
SELECT * FROM sales_trends_daily WHERE item_category IN ('Entrees', 'Drinks')"""
DAILY_REVENUE_SQL = _with("sales_trends_daily") + """
SELECT sales_date, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM sales_trends_daily
WHERE sales_date IS NOT NULL GROUP BY sales_date"""
MONTHLY_REVENUE_SQL = _with("sales_trends_daily") + """
SELECT year, month, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM sales_trends_daily
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""
WEEKEND_REVENUE_SQL = _with("sales_trends_daily") + """
SELECT is_weekend, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(sum(day_revenue) AS DOUBLE) / sum(n) AS avg_row_revenue,
       avg(CAST(day_revenue AS DOUBLE)) AS avg_daily_revenue
FROM (SELECT is_weekend, sales_date, sum(total_revenue) AS day_revenue, count(total_revenue) AS n
      FROM sales_trends_daily WHERE is_weekend IS NOT NULL GROUP BY is_weekend, sales_date) d
GROUP BY is_weekend"""

LOYALTY_CUSTOMERS_SQL = _select_all("loyalty_customers")
LOYALTY_PROGRAM_COMPARISON_SQL = _select_all("loyalty_program_comparison")
REPEAT_RATE_SQL = _with("loyalty_customers") + """
SELECT is_loyalty, count(*) AS customer_count, count(*) FILTER (WHERE order_count > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE order_count > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM loyalty_customers WHERE user_id IS NOT NULL GROUP BY is_loyalty"""
LOYALTY_REPORT_SQL = _with("loyalty_program_comparison") + """
SELECT is_loyalty, CASE WHEN is_loyalty THEN 'Loyalty' WHEN NOT is_loyalty THEN 'Non-Loyalty' END AS program,
       avg_spend, repeat_orders, avg_clv, customer_count
FROM loyalty_program_comparison"""

LOCATION_METRICS_SQL = _select_all("location_metrics")
LOCATION_PERFORMANCE_SQL = _select_all("location_performance")
LOCATION_KPIS_SQL = _with("location_performance") + """
SELECT count(*) AS location_count, max(total_revenue) AS max_revenue,
       median(CAST(avg_order_value AS DOUBLE)) AS median_avg_order_value
FROM location_performance"""
TOP_LOCATIONS_SQL = _with("location_performance") + """
SELECT * FROM location_performance ORDER BY revenue_rank ASC NULLS LAST, restaurant_id COLLATE C ASC NULLS LAST LIMIT 15"""
TRAFFIC_VS_TICKET_SQL = _with("location_performance") + """
SELECT restaurant_id, orders_per_day, avg_order_value, total_revenue FROM location_performance"""

DISCOUNT_FLAGS_SQL = _select_all("discount_flags")
ORDER_REVENUE_SQL = _select_all("order_revenue")
DISCOUNT_EFFECTIVENESS_SQL = _select_all("discount_effectiveness")
DISCOUNT_REPORT_SQL = _with("discount_effectiveness") + """
SELECT has_discount, CASE WHEN has_discount THEN 'Discounted' WHEN NOT has_discount THEN 'Full Price' END AS order_type,
       order_count, avg_order_revenue, total_revenue
FROM discount_effectiveness"""

DUPLICATE_ITEM_KEYS_SQL = """
SELECT order_id, lineitem_id, count(*) AS row_count, count(DISTINCT pulled_at) AS pull_count,
       min(pulled_at) AS first_pull, max(pulled_at) AS last_pull
FROM order_items GROUP BY order_id, lineitem_id HAVING count(*) > 1"""
INVALID_ITEM_VALUES_SQL = f"""
SELECT order_id, lineitem_id, pulled_at, 'creation_time_utc' AS bad_column, creation_time_utc AS raw_value
FROM order_items WHERE creation_time_utc IS NOT NULL AND ({_VALID_TIME.format(c='creation_time_utc')}) IS NULL
UNION ALL
SELECT order_id, lineitem_id, pulled_at, 'item_price', item_price
FROM order_items WHERE item_price IS NOT NULL AND NOT regexp_full_match(item_price, '-?[0-9]+([.][0-9]+)?')"""
LATE_ARRIVALS_SQL = f"""
SELECT pulled_at, CAST(strptime(substr(pulled_at, 1, 8), '%Y%m%d') AS DATE) AS pull_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE CAST({_VALID_TIME.format(c='creation_time_utc')} AS DATE)
                               < CAST(strptime(substr(pulled_at, 1, 8), '%Y%m%d') AS DATE) - 1) AS late_rows
FROM order_items GROUP BY pulled_at"""
ORPHAN_OPTIONS_SQL = _with("silver_order_items", "silver_order_options") + """
SELECT o.order_id, o.lineitem_id, o.option_group_name, o.option_name, o.option_price, o.option_quantity
FROM silver_order_options o ANTI JOIN silver_order_items i ON o.order_id = i.order_id AND o.lineitem_id = i.lineitem_id"""
_MARK = "coalesce((SELECT max(last_watermark) FROM extract_marks WHERE table_name = 'order_items'), '2020-01-01 00:00:00.000')"
LOST_LATE_ROWS_SQL = f"""
WITH src AS (
    SELECT order_id, lineitem_id, user_id, restaurant_id, {_VALID_TIME.format(c='creation_time_utc')} AS t
    FROM order_items_incoming),
lost AS (
    SELECT * FROM src
    WHERE t <= strptime({_MARK}, '%Y-%m-%d %H:%M:%S.%g')
      AND NOT EXISTS (SELECT 1 FROM order_items l WHERE l.order_id = src.order_id AND l.lineitem_id = src.lineitem_id))
SELECT order_id, lineitem_id, max(t) AS creation_time_utc, arg_max(user_id, t) AS user_id,
       arg_max(restaurant_id, t) AS restaurant_id
FROM lost GROUP BY order_id, lineitem_id"""
EXTRACT_ORDER_ITEMS_INCREMENTAL_SQL = f"""
SELECT user_id, order_id, lineitem_id, restaurant_id, creation_time_utc, item_price, item_quantity, item_category,
       is_loyalty, {RUN_STAMP} AS pulled_at
FROM order_items_incoming
WHERE {_VALID_TIME.format(c='creation_time_utc')} > strptime({_MARK}, '%Y-%m-%d %H:%M:%S.%g')"""
_TIME_VALUE = _VALID_TIME.format(c="creation_time_utc")
_LANDED_KEYS = "SELECT order_id, lineitem_id FROM"
EXTRACT_LATE_ROWS_SQL = f"""
WITH first_mark AS (SELECT strptime({_MARK}, '%Y-%m-%d %H:%M:%S.%g') AS mark),
first_landed AS (SELECT *, {_TIME_VALUE} AS t FROM order_items_incoming WHERE {_TIME_VALUE} > (SELECT mark FROM first_mark)),
second_mark AS (SELECT coalesce((SELECT max(t) FROM first_landed), mark) AS mark FROM first_mark),
second_landed AS (SELECT * FROM order_items_next WHERE {_TIME_VALUE} > (SELECT mark FROM second_mark)),
first_late AS (
    SELECT * FROM order_items_incoming
    WHERE (order_id, lineitem_id) NOT IN ({_LANDED_KEYS} order_items UNION {_LANDED_KEYS} first_landed)),
second_late AS (
    SELECT * FROM order_items_next
    WHERE (order_id, lineitem_id) NOT IN (
        {_LANDED_KEYS} order_items UNION {_LANDED_KEYS} first_landed UNION {_LANDED_KEYS} first_late UNION {_LANDED_KEYS} second_landed))
SELECT user_id, order_id, lineitem_id, restaurant_id, creation_time_utc, item_price, item_quantity, item_category, is_loyalty, pulled_at
FROM (SELECT *, '20240701T030000' AS pulled_at FROM first_late UNION ALL BY NAME SELECT *, '20240702T030000' AS pulled_at FROM second_late)"""
LAND_FULL_SNAPSHOTS_SQL = f"""
SELECT date_key, year, month, day_of_month, week, day_name, is_weekend, is_holiday, {RUN_STAMP} AS pulled_at
FROM date_dim WHERE pulled_at = (SELECT max(pulled_at) FROM date_dim)"""
MERGE_INCOMING_INTO_SILVER_SQL = f"""
WITH landed_and_incoming AS (
    {_typed_items('order_items')}
    UNION ALL
    {_typed_items('order_items_incoming', RUN_STAMP)})
{_newest_version('SELECT * FROM landed_and_incoming')}"""

MISSING_REQUIRED_KEYS_SQL = _with(
    "customer_rfm_segments",
    "customer_churn_indicators",
    "sales_trends_daily",
    "loyalty_program_comparison",
    "location_performance",
    "discount_effectiveness",
    "running_clv",
    "latest_clv",
) + """
SELECT 'customer_clv_daily' AS table_name, 'user_id' AS column_name,
       (SELECT count(*) FROM running_clv WHERE user_id IS NULL AND EXISTS (SELECT 1 FROM latest_clv WHERE clv_to_date IS NOT NULL)) AS null_rows
UNION ALL SELECT 'customer_clv_daily', 'snapshot_date',
       (SELECT count(*) FROM running_clv WHERE snapshot_date IS NULL AND EXISTS (SELECT 1 FROM latest_clv WHERE clv_to_date IS NOT NULL))
UNION ALL SELECT 'customer_rfm_segments', 'user_id', (SELECT count(*) FROM customer_rfm_segments WHERE user_id IS NULL)
UNION ALL SELECT 'customer_churn_indicators', 'user_id', (SELECT count(*) FROM customer_churn_indicators WHERE user_id IS NULL)
UNION ALL SELECT 'sales_trends_daily', 'sales_date', (SELECT count(*) FROM sales_trends_daily WHERE sales_date IS NULL)
UNION ALL SELECT 'loyalty_program_comparison', 'is_loyalty', (SELECT count(*) FROM loyalty_program_comparison WHERE is_loyalty IS NULL)
UNION ALL SELECT 'location_performance', 'restaurant_id', (SELECT count(*) FROM location_performance WHERE restaurant_id IS NULL)
UNION ALL SELECT 'discount_effectiveness', 'has_discount', (SELECT count(*) FROM discount_effectiveness WHERE has_discount IS NULL)"""

REVENUE_RECONCILIATION_SQL = _with(
    "silver_order_items", "daily_sales", "location_metrics", "discount_effectiveness", "line_total_revenue"
) + """
, sums AS (
    SELECT (SELECT CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM silver_order_items) AS silver_revenue,
           (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM daily_sales) AS sales_revenue,
           (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM location_metrics) AS location_revenue,
           (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM discount_effectiveness) AS discount_revenue,
           (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM line_total_revenue) AS revenue_with_options)
SELECT *, (silver_revenue IS NOT DISTINCT FROM sales_revenue AND silver_revenue IS NOT DISTINCT FROM location_revenue
           AND silver_revenue IS NOT DISTINCT FROM discount_revenue) AS is_consistent
FROM sums"""

# Query name -> SQL restating its result.


def _ten_thousandths(n: str, d: str, dtype: str) -> str:
    """Round n/d half away from zero to four places, for d > 0."""
    return f"CAST(sign({n}) * ((20000 * abs(CAST({n} AS HUGEINT)) + {d}) // (2 * {d})) * 0.0001 AS {dtype})"


ORDER_GAP_TREND_SQL = _with("order_gaps") + f"""
, numbered AS (
    SELECT user_id, gap_days AS y, row_number() OVER (PARTITION BY user_id ORDER BY order_date) AS x
    FROM order_gaps WHERE user_id IS NOT NULL AND gap_days IS NOT NULL
), sums AS (
    SELECT user_id, count(*) AS k, count(*) * sum(x * y) - sum(x) * sum(y) AS n, count(*) * sum(x * x) - sum(x) * sum(x) AS d
    FROM numbered GROUP BY user_id HAVING count(*) >= 2
)
SELECT user_id, k AS gap_count, {_ten_thousandths('n', 'd', 'DECIMAL(12,4)')} AS gap_slope FROM sums"""
RETENTION_COHORTS_SQL = _with("silver_order_items") + f"""
, known AS (
    SELECT user_id, date_trunc('month', order_date) AS month, line_revenue FROM silver_order_items
    WHERE user_id IS NOT NULL AND order_date <= {AS_OF}
), cohorts AS (SELECT user_id, min(month) AS cohort FROM known GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort),
months AS (SELECT cohort, size, unnest(generate_series(cohort, date_trunc('month', {AS_OF}), INTERVAL 1 MONTH)) AS month FROM sizes),
counted AS (
    SELECT m.cohort, m.month, m.size, count(DISTINCT k.user_id) AS active, coalesce(sum(k.line_revenue), 0) AS revenue
    FROM months m LEFT JOIN (SELECT * FROM known JOIN cohorts USING (user_id)) k ON k.cohort = m.cohort AND k.month = m.month
    GROUP BY ALL
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, size AS cohort_size,
       active AS active_customers, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_ten_thousandths('active', 'size', 'DECIMAL(5,4)')} AS retention
FROM counted"""
PROMOTION_RESULTS_SQL = _with("silver_order_items", "silver_order_options") + f"""
, given AS (
    SELECT o.* FROM silver_order_options o SEMI JOIN silver_order_items i ON o.order_id = i.order_id AND o.lineitem_id = i.lineitem_id
    WHERE o.option_price < 0
), discounts AS (
    SELECT option_group_name AS g, option_name AS o, count(DISTINCT order_id) AS orders, sum(option_price * option_quantity) AS discount
    FROM given GROUP BY ALL
), revenues AS (
    SELECT g, o, sum(line_revenue) AS revenue
    FROM (SELECT DISTINCT option_group_name AS g, option_name AS o, order_id FROM given) JOIN silver_order_items USING (order_id) GROUP BY ALL
)
SELECT d.g AS option_group_name, d.o AS option_name, orders AS order_count, CAST(discount AS DECIMAL(38,2)) AS discount_total,
       CAST(revenue AS DECIMAL(38,2)) AS order_revenue, {_hundredths('-discount * 1000000', 'revenue * 100', 'DECIMAL(18,2)')} AS discount_pct
FROM discounts d JOIN revenues r ON d.g IS NOT DISTINCT FROM r.g AND d.o IS NOT DISTINCT FROM r.o"""

SEGMENT_MIGRATION_SQL = _with("silver_order_items") + """
, ends AS (SELECT last_day(DATE '2023-06-01' + to_months(CAST(n AS INTEGER))) AS month_end FROM range(13) r(n)
), figures AS (
    SELECT month_end, user_id, date_diff('day', max(order_date), month_end) AS recency, count(DISTINCT order_id) AS orders, sum(line_revenue) AS spend
    FROM silver_order_items JOIN ends ON order_date BETWEEN CAST(month_end - INTERVAL 6 MONTH AS DATE) AND month_end
    WHERE user_id IS NOT NULL GROUP BY month_end, user_id
), segments AS (
    SELECT month_end, user_id,
           CASE WHEN recency <= 7 AND orders >= 10 AND spend >= 500 THEN 'VIP' WHEN recency <= 7 AND orders < 3 THEN 'New Customer'
                WHEN recency > 30 AND orders < 3 THEN 'Churn Risk' ELSE 'Regular' END AS segment
    FROM figures
)
SELECT month_end, b.segment AS from_segment, a.segment AS to_segment, count(*) AS customer_count
FROM segments a FULL JOIN (SELECT last_day(month_end + 1) AS month_end, user_id, segment FROM segments) b USING (month_end, user_id)
WHERE month_end BETWEEN DATE '2023-07-31' AND DATE '2024-06-30' GROUP BY ALL"""

DISCOUNTED_FIRST_ORDERS_SQL = _with("line_total_revenue", "discount_flags") + f"""
, lines AS (
    SELECT user_id, order_id, order_date, total_revenue, min(order_date) OVER (PARTITION BY user_id) AS first_day
    FROM line_total_revenue WHERE order_date IS NOT NULL AND user_id <> '0'
), customers AS (
    SELECT user_id, coalesce(bool_or(f.has_discount) FILTER (WHERE order_date = first_day), false) AS has_discount,
           bool_or(order_date > first_day AND order_date <= first_day + 90) AS returned,
           sum(total_revenue) FILTER (WHERE order_date = first_day) AS first_revenue,
           sum(total_revenue) FILTER (WHERE order_date > first_day AND order_date <= first_day + 90) AS later_revenue
    FROM lines LEFT JOIN discount_flags f USING (order_id) WHERE first_day + 90 <= {AS_OF} GROUP BY user_id
)
SELECT has_discount, count(*) AS customer_count, count(*) FILTER (WHERE returned) AS returning_customers,
       CAST((20000 * count(*) FILTER (WHERE returned) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(5,4)) AS return_rate,
       CAST(coalesce(sum(first_revenue), 0) AS DECIMAL(38,2)) AS first_day_revenue,
       CAST(coalesce(sum(later_revenue), 0) AS DECIMAL(38,2)) AS later_revenue
FROM customers GROUP BY has_discount"""

LOYALTY_JOINING_EFFECT_SQL = _with("silver_order_items") + f"""
, named AS (SELECT * FROM silver_order_items WHERE order_date IS NOT NULL AND user_id <> '0'
), members AS (
    SELECT user_id, min(order_date) FILTER (WHERE is_loyalty) AS joined FROM named GROUP BY user_id
    HAVING min(order_date) + 90 <= joined AND joined + 90 <= {AS_OF}
)
SELECT CAST(date_trunc('month', joined) AS DATE) AS join_month, count(DISTINCT user_id) AS customer_count,
       count(DISTINCT (user_id, order_id)) FILTER (WHERE order_date BETWEEN joined - 90 AND joined - 1) AS orders_before,
       count(DISTINCT (user_id, order_id)) FILTER (WHERE order_date BETWEEN joined + 1 AND joined + 90) AS orders_after,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE order_date BETWEEN joined - 90 AND joined - 1), 0) AS DECIMAL(38,2)) AS spend_before,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE order_date BETWEEN joined + 1 AND joined + 90), 0) AS DECIMAL(38,2)) AS spend_after
FROM named JOIN members USING (user_id) GROUP BY join_month"""

ORACLE_SQL: dict[str, str] = {
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "discounted_first_orders": DISCOUNTED_FIRST_ORDERS_SQL,
    "loyalty_joining_effect": LOYALTY_JOINING_EFFECT_SQL,
    "order_gap_trend": ORDER_GAP_TREND_SQL,
    "retention_cohorts": RETENTION_COHORTS_SQL,
    "promotion_results": PROMOTION_RESULTS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_order_options": SILVER_ORDER_OPTIONS_SQL,
    "option_revenue_per_line": OPTION_REVENUE_PER_LINE_SQL,
    "line_total_revenue": LINE_TOTAL_REVENUE_SQL,
    "customer_daily_spend": CUSTOMER_DAILY_SPEND_SQL,
    "running_clv": RUNNING_CLV_SQL,
    "latest_clv": LATEST_CLV_SQL,
    "clv_cutoffs_exact": CLV_CUTOFFS_EXACT_SQL,
    "clv_serving_columns": CLV_SERVING_COLUMNS_SQL,
    "clv_history": CLV_HISTORY_SQL,
    "clv_decreases": CLV_DECREASES_SQL,
    "rfm_base": RFM_BASE_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "customer_rfm_segments": CUSTOMER_RFM_SEGMENTS_SQL,
    "segment_kpis": SEGMENT_KPIS_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "segment_points": SEGMENT_POINTS_SQL,
    "order_gaps": ORDER_GAPS_SQL,
    "order_cadence": ORDER_CADENCE_SQL,
    "period_spend": PERIOD_SPEND_SQL,
    "spend_change": SPEND_CHANGE_SQL,
    "customer_churn_indicators": CUSTOMER_CHURN_INDICATORS_SQL,
    "churn_kpis": CHURN_KPIS_SQL,
    "inactivity_histogram": INACTIVITY_HISTOGRAM_SQL,
    "at_risk_customers": AT_RISK_CUSTOMERS_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "at_risk_high_value": AT_RISK_HIGH_VALUE_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "sales_trends_daily": SALES_TRENDS_DAILY_SQL,
    "weekly_sales": WEEKLY_SALES_SQL,
    "sales_categories": SALES_CATEGORIES_SQL,
    "filter_categories": FILTER_CATEGORIES_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "weekend_revenue": WEEKEND_REVENUE_SQL,
    "loyalty_customers": LOYALTY_CUSTOMERS_SQL,
    "loyalty_program_comparison": LOYALTY_PROGRAM_COMPARISON_SQL,
    "repeat_rate": REPEAT_RATE_SQL,
    "loyalty_report": LOYALTY_REPORT_SQL,
    "location_metrics": LOCATION_METRICS_SQL,
    "location_performance": LOCATION_PERFORMANCE_SQL,
    "location_kpis": LOCATION_KPIS_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "traffic_vs_ticket": TRAFFIC_VS_TICKET_SQL,
    "discount_flags": DISCOUNT_FLAGS_SQL,
    "order_revenue": ORDER_REVENUE_SQL,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS_SQL,
    "discount_report": DISCOUNT_REPORT_SQL,
    "duplicate_item_keys": DUPLICATE_ITEM_KEYS_SQL,
    "invalid_item_values": INVALID_ITEM_VALUES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "orphan_options": ORPHAN_OPTIONS_SQL,
    "lost_late_rows": LOST_LATE_ROWS_SQL,
    "extract_order_items_incremental": EXTRACT_ORDER_ITEMS_INCREMENTAL_SQL,
    "extract_late_rows": EXTRACT_LATE_ROWS_SQL,
    "land_full_snapshots": LAND_FULL_SNAPSHOTS_SQL,
    "merge_incoming_into_silver": MERGE_INCOMING_INTO_SILVER_SQL,
    "missing_required_keys": MISSING_REQUIRED_KEYS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
}
