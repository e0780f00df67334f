"""DuckDB queries for the reports, with an as-of date of 15 October 2025."""

from billfold.functions.sql import (
    day,
    first_non_null_values,
    flag,
    id_key,
    lower_key,
    mark,
    money,
    order_key,
    strip_whitespace,
    text_key,
    parse_timestamp,
    total,
)
from billfold.sources.sql import (
    TYPED_INVOICE_FEED,
    TYPED_JOB_FEED,
    TYPED_ORDER_FEED,
    strategic_accounts_sql,
    rostered_agents_sql,
    order_list_sql,
)


def _account_terms_sql(publisher: str, key_col: str) -> str:
    return f"""
    SELECT {id_key(key_col)} AS list_key, first(end_time ORDER BY seq) AS end_time,
           last(salesperson ORDER BY seq) AS owner
    FROM ({strategic_accounts_sql(publisher)}) GROUP BY 1
    """


def _strategic_orders_sql(publisher: str) -> str:
    return f"""
    SELECT list_key, last(salesperson ORDER BY seq) AS owner
    FROM ({order_list_sql(publisher, "strategic")}) GROUP BY 1
    """


def _welcome_back_terms_sql(publisher: str) -> str:
    return f"""
    SELECT list_key, first(end_time ORDER BY seq) AS end_time
    FROM ({order_list_sql(publisher, "welcome_back")}) WHERE end_time IS NOT NULL GROUP BY 1
    """


def _period_dates_sql(start_date_col: str) -> str:
    return f"""
    SELECT list_key,
           strftime(last(start + to_years(2025 - year(start)) ORDER BY seq), '%-m/%-d/%y')
               AS revenue_date
    FROM (SELECT seq, {id_key("period_num")} AS list_key, {day(start_date_col)} AS start
          FROM fiscal_calendar)
    WHERE start IS NOT NULL GROUP BY 1
    """


MARKET_LINES = f"""
SELECT *, coalesce(market, '') || job_number_plus AS job_number
FROM (
    SELECT l.* EXCLUDE (job_number), l.job_number AS whole_job_number,
           coalesce(CAST(l.job_number AS VARCHAR), '<NA>') AS job_number_plus,
           nullif(nullif(nullif({strip_whitespace("m.market")}, ''), 'nan'), 'None') AS market
    FROM ({TYPED_JOB_FEED}) l JOIN pub_markets m ON {lower_key("l.pub")} = {lower_key("m.pub")})
"""

REVENUE_BY_MARKET_JOB = f"""
SELECT job_number, {total("revenue")} AS sum_of_revenue, count(*) AS count_of_matches,
       {first_non_null_values("fiscal_year", "period_no", "job_number_plus", "child_acct_no", "inches")},
       {first_non_null_values("ad_type", "section_name", "class_code", "worev_bill_cycle")},
       {first_non_null_values("child_acct_name", "first_issue_date", "full_name_lf", "business_unit_gl")},
       {first_non_null_values("gl_lob_l1", "pub", "revenue")}
FROM ({MARKET_LINES}) GROUP BY job_number HAVING sum_of_revenue <> 0
"""

IS_PLACEHOLDER = (
    f"coalesce({text_key('full_name_lf')} IN ('assigned, not', 'house, house'), false)"
)

# Each job left-joined to its matches in the reference lists.
JOB_MATCHES = f"""
SELECT j.*, {IS_PLACEHOLDER} AS placeholder, r.agent IS NOT NULL AS rostered, g.listed_agent,
       CASE WHEN a.end_time IS NOT NULL THEN 'account' WHEN n.end_time IS NOT NULL THEN 'name' END
           AS matched_by,
       coalesce(a.end_time, n.end_time) AS strategic_end, o.list_key IS NOT NULL AS listed,
       w.end_time AS welcome_back_end, c.revenue_date
FROM ({REVENUE_BY_MARKET_JOB}) j
LEFT JOIN ({rostered_agents_sql("Alder")}) r ON r.agent = {text_key("j.full_name_lf")}
LEFT JOIN (SELECT {strip_whitespace("order_number")} AS list_key,
                  nullif(last({strip_whitespace("salesperson")} ORDER BY seq), '') AS listed_agent
           FROM order_lists WHERE list_name = 'job_agents' GROUP BY 1) g
    ON g.list_key = j.job_number_plus
LEFT JOIN ({_account_terms_sql("Alder", "account_number")}) a
    ON a.list_key = {id_key("j.child_acct_no")}
LEFT JOIN ({_account_terms_sql("Alder", "complete_name")}) n
    ON n.list_key = {id_key("j.child_acct_name")}
LEFT JOIN ({_strategic_orders_sql("Alder")}) o ON o.list_key = j.job_number_plus
LEFT JOIN ({_welcome_back_terms_sql("Alder")}) w ON w.list_key = j.job_number_plus
LEFT JOIN ({_period_dates_sql("alder_start")}) c ON c.list_key = CAST(j.period_no AS VARCHAR)
"""

ATTRIBUTED_JOBS = f"""
WITH reassigned AS (
    SELECT *,
           if(placeholder, coalesce(listed_agent, 'House, House'), full_name_lf) AS rep,
           if(placeholder, listed_agent IS NOT NULL, rostered) AS is_msp,
           bool_or(placeholder) OVER () AS any_placeholder,
           coalesce(ad_type ILIKE '%legal%', false) AS is_legal
    FROM ({JOB_MATCHES})),
judged AS (
    SELECT *, coalesce(
        any_placeholder AND {strip_whitespace("section_name")} = 'House Death Notices'
        AND {strip_whitespace("rep")} IN ('Orvack, Tessamy', 'zzDruvel, Olwyth', 'zzFenosk, Maribet',
                                  'zzKelumb, Joravy', 'zzWenirth, Pasko'), false) AS at_desk
    FROM reassigned)
SELECT * REPLACE (if(at_desk, 'House, House', rep) AS full_name_lf),
       if(is_msp AND NOT at_desk, 'MSP', 'Non-MSP') AS msp_label,
       {flag("listed OR (first_issue_date < strategic_end AND NOT is_legal)")}
           AS verified_strategic,
       {flag("first_issue_date < welcome_back_end")} AS welcome_back
FROM judged
"""

JOB_REPORT = f"""
SELECT job_number, sum_of_revenue, fiscal_year, period_no, job_number_plus, child_acct_no, inches,
       ad_type, section_name, class_code, worev_bill_cycle, child_acct_name, first_issue_date,
       full_name_lf, msp_label, business_unit_gl, gl_lob_l1, pub, revenue, count_of_matches,
       verified_strategic, welcome_back, revenue_date
FROM ({ATTRIBUTED_JOBS})
"""

JOB_REP_ATTRIBUTION = f"""
SELECT job_number, job_number_plus, full_name_lf, msp_label FROM ({ATTRIBUTED_JOBS})
"""

JOB_STRATEGIC_FLAGS = f"""
SELECT job_number, matched_by, strategic_end, verified_strategic FROM ({ATTRIBUTED_JOBS})
"""

JOB_WELCOME_BACK = f"""
SELECT job_number, first_issue_date, welcome_back_end, welcome_back FROM ({ATTRIBUTED_JOBS})
"""

JOB_REVENUE_DATES = f"SELECT job_number, period_no, revenue_date FROM ({JOB_MATCHES})"

SECTION_OVERRIDE_REASSIGN = f"""
SELECT job_number,
       CASE decided_by WHEN 'listed' THEN named WHEN 'section' THEN 'House, House'
           ELSE full_name_lf END AS full_name_lf,
       if(decided_by = 'roster' AND rostered, 'MSP', 'Non-MSP') AS msp_label, decided_by
FROM (
    SELECT *, CASE WHEN named IS NOT NULL THEN 'listed'
                   WHEN contains(section_name, 'House Death Notices') THEN 'section'
                   ELSE 'roster' END AS decided_by
    FROM ({JOB_MATCHES})
    LEFT JOIN (SELECT order_number, last(salesperson ORDER BY seq) AS named FROM order_lists
               WHERE list_name = 'job_agents' AND salesperson IS NOT NULL GROUP BY 1)
        ON order_number = job_number_plus)
"""

REVENUE_BY_ORDER = f"""
SELECT order_no, {total("net")} AS sum_of_net,
       {first_non_null_values("booking_person", "pat", "publication_date", "media", "section_name")},
       {first_non_null_values("customer_name", "ad_no")}, order_no AS order_no_plus,
       {first_non_null_values("gross", "extra", "discount", "agency_comm", "pct_disc")},
       count(*) AS count_of_matches
FROM ({TYPED_ORDER_FEED}) WHERE order_no IS NOT NULL GROUP BY order_no HAVING sum_of_net <> 0
"""

ORDER_REPORT = f"""
SELECT order_no, sum_of_net, booking_person, pat, publication_date, media, section_name,
       coalesce(c.category, 'Other') AS msp, customer_name, ad_no, order_no_plus, gross, extra,
       discount, agency_comm, pct_disc, count_of_matches, '10/1/25' AS revenue_date,
       {flag("publication_date < w.end_time")} AS wb_3_6,
       {flag("o.list_key IS NOT NULL OR publication_date < n.end_time")} AS verified_strategic
FROM ({REVENUE_BY_ORDER})
LEFT JOIN ({_account_terms_sql("Birch", "complete_name")}) n ON n.list_key = {id_key("customer_name")}
LEFT JOIN ({_strategic_orders_sql("Birch")}) o ON o.list_key = CAST(order_no AS VARCHAR)
LEFT JOIN ({_welcome_back_terms_sql("Birch")}) w ON w.list_key = CAST(order_no AS VARCHAR)
LEFT JOIN (SELECT {text_key("class_code")} AS code, first(ad_category ORDER BY seq) AS category
           FROM class_categories GROUP BY 1) c ON c.code = {text_key("section_name")}
"""

EXPORT_ORDERED_REPORT = f"""
SELECT row_number() OVER (ORDER BY order_no) AS row_no, order_no, sum_of_net, publication_date,
       nullif(customer_name, '') AS customer_name, nullif(booking_person, '') AS booking_person,
       nullif(msp, '') AS msp, verified_strategic
FROM ({ORDER_REPORT})
"""

FLAGGED_LINES = f"""
SELECT seq, export_date, order_urn, immigration_ad, {order_key("order_urn")} AS order_key,
       {mark("immigration_ad")} AS mark
FROM line_feed
"""

ORDER_FLAG_OVERRIDES = f"""
SELECT {order_key("order_number")} AS order_key,
       if(first({lower_key("immigration_order")} ORDER BY seq) IN ('1', 'true'), 'Y', 'N') AS ruling
FROM order_lists WHERE list_name = 'immigration' GROUP BY 1
"""

LINE_FLAG_REPAIR = f"""
SELECT seq, order_key, if(repaired, ruling, immigration_ad) AS immigration_ad, repaired
FROM (
    SELECT *, count(DISTINCT mark) OVER (PARTITION BY order_key) > 1 AND ruling IS NOT NULL
                  AS repaired
    FROM ({FLAGGED_LINES}) LEFT JOIN ({ORDER_FLAG_OVERRIDES}) USING (order_key))
"""

LINE_STRATEGIC_OWNERS = f"""
SELECT seq, {flag("flag_source IS NOT NULL")} AS strategic_flag, flag_source,
       coalesce(CASE flag_source WHEN 'account' THEN account_owner
                                 WHEN 'order' THEN order_owner END,
                operator_name) AS operator_name
FROM (
    SELECT seq, operator_name, coalesce(a.owner, n.owner) AS account_owner, o.owner AS order_owner,
           CASE WHEN {parse_timestamp("insert_date")} < coalesce(a.end_time, n.end_time) THEN 'account'
                WHEN o.list_key IS NOT NULL THEN 'order' END AS flag_source
    FROM line_feed
    LEFT JOIN ({_account_terms_sql("Cedar", "account_number")}) a
        ON a.list_key = {id_key("customer_urn")}
    LEFT JOIN ({_account_terms_sql("Cedar", "complete_name")}) n
        ON n.list_key = {id_key("customer_name")}
    LEFT JOIN ({_strategic_orders_sql("Cedar")}) o ON o.list_key = {text_key("order_urn")})
"""

LINE_REPORT = f"""
SELECT f.* EXCLUDE (export_date, lineitem_id, original_sold_amount)
           REPLACE (r.immigration_ad AS immigration_ad, o.operator_name AS operator_name),
       o.strategic_flag
FROM line_feed f
JOIN ({LINE_FLAG_REPAIR}) r ON r.seq = f.seq
JOIN ({LINE_STRATEGIC_OWNERS}) o ON o.seq = f.seq
"""

INVOICE_REPORT = f"""
SELECT seq, child_acct_no, business_unit, job_no, order_no, issue_date, invoice_date, invoice_no,
       revenue, channel_group, edition_pub, fiscal_week_no, section_name, ad_vertical,
       fiscal_period_no, entry_date
FROM ({TYPED_INVOICE_FEED})
"""

UNIFIED_REVENUE_LEDGER = f"""
SELECT publisher, row_key, {text_key("advertiser")} AS advertiser, {text_key("rep")} AS rep,
       ad_date, CAST(coalesce(revenue, 0) AS DECIMAL(28, 4)) AS revenue, strategic, welcome_back
FROM (
    SELECT 'Alder', job_number, child_acct_name, full_name_lf, first_issue_date, sum_of_revenue,
           verified_strategic, welcome_back
    FROM ({JOB_REPORT})
    UNION ALL
    SELECT 'Birch', CAST(order_no AS VARCHAR), customer_name, booking_person, publication_date,
           sum_of_net, verified_strategic, wb_3_6
    FROM ({ORDER_REPORT})
    UNION ALL
    SELECT 'Cedar', CAST(seq AS VARCHAR), customer_name, operator_name, {day("insert_date")},
           {money("insert_net_price")}, strategic_flag, NULL
    FROM ({LINE_REPORT})
    UNION ALL
    SELECT 'Dogwood', CAST(seq AS VARCHAR), child_acct, sales_rep, issue_date, revenue, NULL, NULL
    FROM ({TYPED_INVOICE_FEED})
) AS reports(publisher, row_key, advertiser, rep, ad_date, revenue, strategic, welcome_back)
"""

MONTH_END_CLOSE = f"""
SELECT publisher, count(row_key) AS report_rows, {total("revenue")} AS revenue,
       if(publisher = 'Dogwood', NULL, count(*) FILTER (strategic = 1)) AS strategic_rows,
       if(publisher IN ('Cedar', 'Dogwood'), NULL, count(*) FILTER (welcome_back = 1))
           AS welcome_back_rows
FROM (VALUES ('Alder'), ('Birch'), ('Cedar'), ('Dogwood')) AS publishers(publisher)
LEFT JOIN ({UNIFIED_REVENUE_LEDGER}) USING (publisher)
GROUP BY publisher
"""

COMMISSION_AND_RENEWAL_COLUMNS = f"""
WITH sales AS (
    SELECT 'Alder' AS publisher, job_number AS row_key,
           if(msp_label = 'MSP', {strip_whitespace("full_name_lf")}, NULL) AS commission_rep,
           {text_key("child_acct_name")} AS advertiser,
           if(sum_of_revenue > 0, first_issue_date, NULL) AS sold_on, sum_of_revenue AS revenue
    FROM ({JOB_REPORT})
    UNION ALL
    SELECT 'Birch', CAST(order_no AS VARCHAR),
           if({text_key("booking_person")} IN ({rostered_agents_sql("Birch")}),
              {strip_whitespace("booking_person")}, NULL),
           {text_key("customer_name")}, if(sum_of_net > 0, publication_date, NULL), sum_of_net
    FROM ({REVENUE_BY_ORDER})),
days AS (SELECT publisher, advertiser, sold_on, {total("revenue")} AS bill FROM sales GROUP BY ALL),
placed AS (
    SELECT s.publisher, row_key, commission_rep, max(d.sold_on) AS previous_date,
           arg_max(d.bill, d.sold_on) AS prior_bill,
           min(date_diff('month', d.sold_on, s.sold_on)) AS months
    FROM sales s LEFT JOIN days d
        ON d.publisher = s.publisher AND d.advertiser = s.advertiser AND d.sold_on < s.sold_on
    GROUP BY ALL)
SELECT * EXCLUDE (months), {flag("months < 3")} AS renewal,
       {flag("months BETWEEN 7 AND 12")} AS wb_7_12, {flag("months > 12")} AS wb_12_plus
FROM placed
"""

INVOICE_ORDER_TAKER_ATTRIBUTION = f"""
WITH listed AS (
    SELECT {order_key("order_number")} AS list_key,
           arg_max(named, seq) FILTER (list_name = 'legal') AS legal_desk,
           arg_max(named, seq) FILTER (list_name = 'obituary') AS obit_desk
    FROM (SELECT *, {strip_whitespace("order_taker")} AS named FROM order_takers)
    WHERE named <> '' GROUP BY list_key HAVING list_key <> ''),
takers AS (
    SELECT seq, child_acct, nullif({strip_whitespace("sales_rep")}, '') AS seller,
           coalesce(nullif({strip_whitespace("ad_vertical")}, ''), classification) AS kind,
           nullif({strip_whitespace("order_taker")}, '') AS taker,
           coalesce(legal_desk, if(kind ILIKE '%legal%', taker, NULL)) AS legal_order_taker,
           coalesce(obit_desk, if(kind ILIKE '%obit%', taker, NULL)) AS obit_order_taker
    FROM invoice_feed LEFT JOIN listed ON list_key = {order_key("order_no")})
SELECT r.*, coalesce(obit_order_taker, legal_order_taker, seller) AS employee_name,
       legal_order_taker, obit_order_taker, c.revenue_date,
       {flag("issue_date < coalesce(a.end_time, n.end_time)")} AS strategic_flag
FROM ({INVOICE_REPORT}) r JOIN takers t ON t.seq = r.seq
LEFT JOIN ({_account_terms_sql("Dogwood", "account_number")}) a
    ON a.list_key = {id_key("CAST(child_acct_no AS VARCHAR)")}
LEFT JOIN ({_account_terms_sql("Dogwood", "complete_name")}) n ON n.list_key = {id_key("child_acct")}
LEFT JOIN ({_period_dates_sql("dogwood_start")}) c
    ON c.list_key = {id_key("CAST(fiscal_period_no AS VARCHAR)")}
"""
