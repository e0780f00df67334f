"""DuckDB SQL queries for the dashboard summaries, as of 15 October 2025."""

from billfold.functions.sql import (
    blank,
    day,
    id_key,
    money,
    truncate_to_month,
    order_key,
    matches_publisher,
    text_key,
    total,
)
from billfold.plans.reports.sql import (
    JOB_MATCHES,
    JOB_REPORT,
    LINE_STRATEGIC_OWNERS,
    MARKET_LINES,
    ORDER_REPORT,
)
from billfold.sources.sql import TYPED_INVOICE_FEED, TYPED_JOB_FEED, TYPED_ORDER_FEED

MSP_REVENUE_BY_REP = f"""
SELECT *, rank() OVER (PARTITION BY fiscal_year, period_no ORDER BY revenue DESC) AS place
FROM (
    SELECT fiscal_year, period_no, {text_key("full_name_lf")} AS rep, count(*) AS job_count,
           {total("sum_of_revenue")} AS revenue,
           {total("sum_of_revenue", "verified_strategic = 1")} AS strategic_revenue,
           {total("sum_of_revenue", "welcome_back > verified_strategic")} AS welcome_back_revenue,
           {total("sum_of_revenue", "welcome_back + verified_strategic = 0")} AS regular_revenue
    FROM ({JOB_REPORT}) WHERE msp_label = 'MSP' GROUP BY 1, 2, 3)
"""

MARKET_PERIOD_TOTALS = f"""
SELECT CASE grouping(market, fiscal_year, period_no)
           WHEN 0 THEN 'period' WHEN 1 THEN 'year' WHEN 3 THEN 'market' ELSE 'all' END AS grain,
       market, fiscal_year, period_no, count(*) AS line_count,
       count(DISTINCT whole_job_number) AS job_count, {total("revenue", "revenue > 0")} AS charges,
       {total("revenue", "revenue < 0")} AS credits, {total("revenue")} AS revenue
FROM ({MARKET_LINES}) GROUP BY ROLLUP (market, fiscal_year, period_no)
"""

CATEGORY_REVENUE_BY_MONTH = f"""
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY ad_month), 0)
              AS month_share
FROM (
    SELECT {truncate_to_month("publication_date")} AS ad_month, msp AS category, count(*) AS order_count,
           {total("sum_of_net")} AS revenue,
           {total("sum_of_net", "verified_strategic = 1")} AS strategic_revenue,
           {total("sum_of_net", "wb_3_6 = 1")} AS welcome_back_revenue
    FROM ({ORDER_REPORT}) GROUP BY 1, 2)
"""

PUBLISHER_MONTHLY_TREND = f"""
WITH lines AS (
    SELECT publisher, {truncate_to_month("ad_date")} AS ad_month, amount, export_date
    FROM (
        SELECT 'Alder', TRY_CAST(fiscal_year || '-' || period_no || '-1' AS DATE), revenue,
               export_date
        FROM ({TYPED_JOB_FEED})
        UNION ALL
        SELECT 'Birch', publication_date, net, export_date FROM ({TYPED_ORDER_FEED})
        UNION ALL
        SELECT 'Cedar', {day("insert_date")}, {money("insert_net_price")}, export_date
        FROM line_feed
        UNION ALL
        SELECT 'Dogwood', issue_date, revenue, export_date FROM ({TYPED_INVOICE_FEED})
    ) AS feeds(publisher, ad_date, amount, export_date)
    WHERE year(ad_date) BETWEEN 2000 AND 2099),
calendar AS (
    SELECT publisher,
           CAST(unnest(generate_series(min(ad_month), max(ad_month), INTERVAL 1 MONTH)) AS DATE)
               AS ad_month
    FROM lines GROUP BY publisher),
monthly AS (
    SELECT publisher, ad_month, count(export_date) AS line_count, {total("amount")} AS revenue,
           {total("amount", "date_diff('month', ad_month, export_date) >= 2")} AS late_revenue
    FROM calendar LEFT JOIN lines USING (publisher, ad_month) GROUP BY publisher, ad_month)
SELECT *,
       CAST(sum(revenue) OVER (PARTITION BY publisher, year(ad_month) ORDER BY ad_month)
            AS DECIMAL(28, 4)) AS year_to_date,
       lag(revenue, 12) OVER (PARTITION BY publisher ORDER BY ad_month) AS prior_year
FROM monthly
"""

OWNER_TRANSFERS = f"""
SELECT flag_source, {text_key("f.operator_name")} AS from_owner,
       {text_key("o.operator_name")} AS to_owner, count(*) AS line_count,
       count(DISTINCT nullif({order_key("order_urn")}, '')) AS order_count,
       {total(money("insert_net_price"))} AS revenue
FROM line_feed f JOIN ({LINE_STRATEGIC_OWNERS}) o USING (seq)
WHERE from_owner IS DISTINCT FROM to_owner GROUP BY 1, 2, 3
"""

INVOICE_DELAY = f"""
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_days,
       delays[(9 * len(delays) + 9) // 10] AS p90_days, delays[-1] AS max_days
FROM (
    SELECT {truncate_to_month("issue_date")} AS ad_month, {text_key("channel_group")} AS channel,
           count(*) AS line_count, count(*) FILTER ({blank("invoice_no")}) AS uninvoiced_lines,
           {total("revenue", blank("invoice_no"))} AS uninvoiced_revenue,
           list_sort(list(CAST(invoice_date - issue_date AS INT)) FILTER (invoice_date IS NOT NULL))
               AS delays
    FROM ({TYPED_INVOICE_FEED}) WHERE issue_date IS NOT NULL GROUP BY 1, 2)
"""

TOP_ACCOUNTS_BY_MARKET = f"""
SELECT market, fiscal_year, account,
       row_number() OVER (PARTITION BY market, fiscal_year ORDER BY revenue DESC, account) AS place,
       revenue, line_count,
       EXISTS (FROM strategic_accounts
               WHERE {matches_publisher("company", repr("Alder"))} AND {id_key("account_number")} = account)
           AS listed
FROM (
    SELECT market, fiscal_year, {id_key("child_acct_no")} AS account,
           {total("revenue")} AS revenue, count(*) AS line_count
    FROM ({MARKET_LINES}) WHERE fiscal_year IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY place <= 10
"""

STRATEGIC_EXPIRY_EXPOSURE = f"""
SELECT matched_by,
       {id_key("if(matched_by = 'account', child_acct_no, child_acct_name)")} AS list_key,
       strategic_end, CAST(CAST(strategic_end AS DATE) - DATE '2025-10-15' AS INT) AS days_left,
       count(*) AS job_count, {total("sum_of_revenue")} AS revenue,
       {total("sum_of_revenue", "first_issue_date BETWEEN '2024-10-15' AND '2025-10-14'")}
           AS recent_revenue
FROM ({JOB_MATCHES})
WHERE strategic_end >= DATE '2025-10-15' AND strategic_end < DATE '2025-10-15' + 90
GROUP BY 1, 2, 3
"""

RETURNING_ADVERTISERS = f"""
WITH sales AS (
    SELECT *, {text_key("customer_name")} AS advertiser FROM ({ORDER_REPORT}) WHERE sum_of_net > 0),
returns AS (
    SELECT *, (SELECT max(e.publication_date) FROM sales e
               WHERE e.advertiser = s.advertiser AND e.publication_date < s.publication_date)
                  AS previous_date
    FROM sales s)
SELECT order_no, advertiser, publication_date, previous_date,
       CAST(date_diff('month', previous_date, publication_date) AS INT) AS months_away,
       CASE WHEN months_away <= 6 THEN '3-6' WHEN months_away <= 12 THEN '7-12' ELSE '12+' END
           AS band,
       sum_of_net, wb_3_6
FROM returns WHERE months_away >= 3
"""

CROSS_PUBLISHER_ADVERTISERS = f"""
SELECT {text_key("name")} AS advertiser, count(DISTINCT publisher) AS publisher_count,
       CAST(sum(amount) FILTER (publisher = 'Alder') AS DECIMAL(28, 4)) AS alder_revenue,
       CAST(sum(amount) FILTER (publisher = 'Birch') AS DECIMAL(28, 4)) AS birch_revenue,
       CAST(sum(amount) FILTER (publisher = 'Cedar') AS DECIMAL(28, 4)) AS cedar_revenue,
       CAST(sum(amount) FILTER (publisher = 'Dogwood') AS DECIMAL(28, 4)) AS dogwood_revenue,
       {total("amount")} AS total_revenue
FROM (
    SELECT 'Alder', child_acct_name, coalesce({money("revenue")}, 0) FROM job_feed
    UNION ALL SELECT 'Birch', customer_name, coalesce({money("net")}, 0) FROM order_feed
    UNION ALL SELECT 'Cedar', customer_name, coalesce({money("insert_net_price")}, 0) FROM line_feed
    UNION ALL SELECT 'Dogwood', child_acct, coalesce({money("revenue")}, 0) FROM invoice_feed
) AS lines(publisher, name, amount)
WHERE advertiser IS NOT NULL GROUP BY 1 HAVING publisher_count > 1
"""
