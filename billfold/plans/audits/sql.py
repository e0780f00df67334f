"""DuckDB SQL queries for the audits."""

from billfold.functions.sql import (
    blank,
    day,
    id_key,
    lower_key,
    money,
    parse_number,
    order_key,
    matches_publisher,
    strip_whitespace,
    text_key,
    parse_timestamp,
    total,
    whole,
)
from billfold.plans.reports.sql import (
    JOB_MATCHES,
    JOB_REPORT,
    FLAGGED_LINES,
    MARKET_LINES,
    ORDER_FLAG_OVERRIDES,
    REVENUE_BY_MARKET_JOB,
)
from billfold.sources.sql import (
    TYPED_ORDER_FEED,
    strategic_accounts_sql,
    order_list_sql,
)

_ALDER = "'Alder'"
_FEED_AMOUNTS = {
    "job_feed": "revenue",
    "order_feed": "net",
    "line_feed": "insert_net_price",
    "invoice_feed": "revenue",
}

IMMIGRATION_CONFLICTS = f"""
SELECT order_key, count(*) AS line_count, count(DISTINCT mark) AS mark_count,
       min(seq) AS first_seq, ruling, ruling IS NULL AS unresolved
FROM ({FLAGGED_LINES}) LEFT JOIN ({ORDER_FLAG_OVERRIDES}) USING (order_key)
GROUP BY order_key, ruling HAVING mark_count > 1
"""

CONFLICT_SUMMARY = f"""
WITH stages(stage) AS (VALUES ('before'), ('after')),
covered AS (
    SELECT stage, order_key, order_urn, seq
    FROM ({FLAGGED_LINES}) JOIN ({IMMIGRATION_CONFLICTS}) USING (order_key)
    JOIN stages ON stage = 'before' OR unresolved),
spellings AS (
    SELECT stage, order_urn, min(seq) AS first_seq FROM covered WHERE order_urn IS NOT NULL
    GROUP BY stage, order_urn
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY first_seq) <= 5),
examples AS (
    SELECT stage, string_agg(order_urn, '|' ORDER BY first_seq) AS ids FROM spellings GROUP BY 1)
SELECT stage, count(DISTINCT order_key) AS order_count, count(seq) AS line_count,
       coalesce(any_value(ids), '') AS examples
FROM stages LEFT JOIN covered USING (stage) LEFT JOIN examples USING (stage) GROUP BY stage
"""

_ALL_CELLS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, column_name, cell
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (seq, export_date)) AS VARCHAR) FROM {feed})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for feed in _FEED_AMOUNTS
)

PROFILE_COLUMNS = f"""
WITH feed_columns AS (
    SELECT table_name, column_name, CAST(ordinal_position - 2 AS INT) AS ordinal, data_type
    FROM information_schema.columns
    WHERE table_name IN {tuple(_FEED_AMOUNTS)} AND ordinal_position > 2),
cells AS (
    SELECT *, {blank("cell")} OR cell IN ('NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN',
                                          'nan', 'None') AS missing,
           {parse_number("cell")} IS NOT NULL AS is_number
    FROM ({_ALL_CELLS}))
SELECT table_name, column_name, ordinal, count(missing) AS row_count,
       count(*) FILTER (missing) AS missing_count,
       CASE WHEN missing_count = row_count OR data_type = 'DOUBLE' THEN 'float'
            WHEN missing_count = 0 AND (data_type = 'BIGINT'
                OR bool_and(is_number AND NOT regexp_matches(cell, '[.eE]'))) THEN 'int'
            WHEN data_type = 'BIGINT' OR bool_and(missing OR is_number) THEN 'float'
            WHEN missing_count = 0 AND bool_and({lower_key("cell")} IN ('true', 'false'))
                THEN 'bool'
            ELSE 'str' END AS inferred_type
FROM feed_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, ordinal, data_type
"""

DECLARED_TYPE_VIOLATIONS = f"""
WITH cells AS (
    SELECT export_date, seq, column_name, cell, {blank("cell")} AS is_blank,
           NOT is_blank AND if(
               column_name IN ('hj_columns', 'number_of_pages', 'house_ad', 'insert_text_version'),
               {whole("cell")}, {parse_number("cell")}) IS NULL AS is_junk
    FROM line_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        customer_number, agency_number, ft_campaign_id, lineitem_id, number_dates, hj_columns,
        hj_depth, hj_width, hj_lines, insert_net_price, insert_gross_price, insert_tax,
        insert_tax_rate, row_net_price, row_gross_price, physical_inserts, number_of_pages,
        ad_source, scrutiny, house_ad, insert_text_version, contract_id, original_sold_amount)))
SELECT export_date, column_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_cells,
       count(*) FILTER (is_junk) AS junk_cells, min(seq) FILTER (is_junk) AS first_junk_seq,
       arg_min(cell, seq) FILTER (is_junk) AS first_junk,
       max(junk_cells) OVER (PARTITION BY export_date) > 0 AS export_rejected
FROM cells GROUP BY export_date, column_name
"""

REPEATED_BILLING_LINES = " UNION ALL ".join(f"""
    SELECT '{feed}' AS table_name, first_seq, last_seq, copies, export_count,
           CAST(coalesce({money(amount)}, 0) * (copies - 1) AS DECIMAL(28, 4)) AS excess_revenue
    FROM (SELECT * EXCLUDE (seq, export_date), min(seq) AS first_seq, max(seq) AS last_seq,
                 count(*) AS copies, count(DISTINCT export_date) AS export_count
          FROM {feed} GROUP BY ALL)
    WHERE copies > 1
    """ for feed, amount in _FEED_AMOUNTS.items())

CREDIT_MATCHING = f"""
WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY order_no, net ORDER BY seq) AS turn
    FROM ({TYPED_ORDER_FEED}))
SELECT credit.seq, credit.order_no, credit.net AS amount, charge.seq AS charge_seq,
       CAST(credit.export_date - charge.export_date AS INT) AS days_between
FROM queued credit LEFT JOIN queued charge
    ON charge.order_no = credit.order_no AND charge.net = -credit.net AND charge.turn = credit.turn
WHERE credit.net < 0
"""

REVENUE_BRIDGE = f"""
SELECT export_date, count(*) AS line_count, count(*) FILTER (is_junk) AS junk_lines,
       {total("amount")} AS feed_revenue, count(*) FILTER (listings = 0) AS unlisted_lines,
       {total("amount", "listings = 0")} AS unlisted_revenue,
       {total("amount * (listings - 1)", "listings > 0")} AS recounted_revenue,
       CAST(feed_revenue - unlisted_revenue + recounted_revenue AS DECIMAL(28, 4))
           AS reported_revenue
FROM (
    SELECT export_date, {money("revenue")} AS amount,
           amount IS NULL AND NOT {blank("revenue")} AS is_junk,
           (SELECT count(*) FROM pub_markets m WHERE {lower_key("m.pub")} = {lower_key("f.pub")})
               AS listings
    FROM job_feed f)
GROUP BY export_date
"""

ZERO_NET_JOBS = f"""
SELECT job_number, count(*) AS count_of_matches, {total("revenue", "revenue > 0")} AS charges,
       CASE WHEN charges > 0 THEN 'reversed' WHEN bool_or(revenue IS NULL) THEN 'unreadable'
            ELSE 'free' END AS reason,
       max(export_date) AS last_export
FROM ({MARKET_LINES}) GROUP BY job_number HAVING {total("revenue")} = 0
"""

JOB_KEY_COLLISIONS = f"""
SELECT job_number, job_number_plus, market, count(*) AS line_count, {total("revenue")} AS revenue,
       count(*) OVER (PARTITION BY job_number) AS pair_count
FROM ({MARKET_LINES}) GROUP BY job_number, job_number_plus, market QUALIFY pair_count > 1
"""

MIXED_ATTRIBUTE_JOBS = f"""
WITH keyed AS (
    SELECT job_number, seq, revenue, {id_key("child_acct_no")} AS child_acct_no,
           {text_key("full_name_lf")} AS full_name_lf, {text_key("ad_type")} AS ad_type
    FROM ({MARKET_LINES})),
cells AS (
    SELECT *, first(cell) OVER (PARTITION BY job_number, column_name ORDER BY seq) AS first_key
    FROM keyed UNPIVOT (cell FOR column_name IN (child_acct_no, full_name_lf, ad_type)))
SELECT job_number, column_name, count(DISTINCT cell) AS value_count, first_key,
       count(*) FILTER (cell <> first_key) AS other_lines,
       {total("revenue", "cell <> first_key")} AS other_revenue
FROM cells GROUP BY job_number, column_name, first_key HAVING value_count > 1
"""

NON_MSP_REVIEW = f"""
SELECT job_number, full_name_lf, child_acct_name, sum_of_revenue,
       CASE WHEN {blank("full_name_lf")} THEN 'no_rep' WHEN placeholder THEN 'placeholder'
            WHEN {text_key("full_name_lf")} IN (SELECT {text_key("agent_names")} FROM rep_roster)
                THEN 'other_publisher'
            ELSE 'not_listed' END AS reason
FROM ({JOB_MATCHES}) WHERE NOT rostered
"""

RECONCILE_SUPPLIED_REPORT = f"""
SELECT s.job_number, if(j.job_number IS NULL, 'missing', 'found') AS status,
       {money("s.sum_of_revenue")} AS supplied_revenue, j.sum_of_revenue AS computed_revenue,
       CAST(computed_revenue - supplied_revenue AS DECIMAL(28, 4)) AS difference,
       s.full_name_lf AS supplied_rep, j.full_name_lf AS computed_rep
FROM supplied_report s LEFT JOIN ({REVENUE_BY_MARKET_JOB}) j ON j.job_number = s.job_number
"""

ATTRIBUTION_AUDIT_SAMPLE = f"""
SELECT job_number, msp_label, verified_strategic, welcome_back, full_name_lf, sum_of_revenue,
       CAST(row_number() OVER (stratum ORDER BY sha256('audit:' || job_number)) AS INT) AS draw_no,
       count(*) OVER stratum AS stratum_jobs
FROM ({JOB_REPORT})
WINDOW stratum AS (PARTITION BY msp_label, verified_strategic, welcome_back)
QUALIFY draw_no <= 25
"""

LIST_READINESS = f"""
WITH entries AS (
    SELECT 'rep_roster' AS list_name, systems AS scope, {text_key("agent_names")} AS list_key,
           list_key <> 'house, house' AS usable
    FROM rep_roster
    UNION ALL
    SELECT 'strategic_accounts', company, {id_key("complete_name")},
           {parse_timestamp("strategic_end_date")} IS NOT NULL
    FROM strategic_accounts
    UNION ALL
    SELECT list_name, company, {text_key("order_number")},
           if(list_name = 'strategic', NOT {blank("order_number")}, {parse_timestamp("end_date")} IS NOT NULL)
    FROM order_lists),
grid AS (
    SELECT publisher,
           unnest(['rep_roster', 'strategic_accounts', 'strategic', 'welcome_back']) AS list_name
    FROM (VALUES ('Alder'), ('Birch'), ('Cedar'), ('Dogwood')) AS publishers(publisher))
SELECT publisher, g.list_name, count(scope) AS serving_rows,
       count(*) FILTER (usable) AS usable_rows,
       count(DISTINCT list_key) FILTER (usable) AS distinct_keys,
       usable_rows = 0 AND (g.list_name = 'strategic_accounts' AND publisher <> 'Dogwood'
           OR g.list_name = 'welcome_back' AND publisher IN ('Alder', 'Birch')) AS blocks_run
FROM grid g LEFT JOIN entries e ON e.list_name = g.list_name AND {matches_publisher("scope", "publisher")}
GROUP BY publisher, g.list_name
"""

DUPLICATE_LIST_KEYS = f"""
SELECT list_name, list_key, count(*) AS entries,
       row_number() OVER (PARTITION BY list_name ORDER BY entries DESC, list_key) AS place
FROM (
    SELECT 'rep_roster' AS list_name, agent_names AS list_key FROM rep_roster
    WHERE {matches_publisher("systems", _ALDER)}
    UNION ALL
    SELECT 'pub_markets', {lower_key("pub")} FROM pub_markets
    UNION ALL
    SELECT 'strategic_accounts', {id_key("account_number")} FROM strategic_accounts
    WHERE {matches_publisher("company", _ALDER)}
    UNION ALL
    SELECT list_name, {strip_whitespace("order_number")} FROM order_lists WHERE list_name = 'job_agents'
    UNION ALL
    SELECT list_name, {text_key("order_number")} FROM order_lists
    WHERE list_name IN ('strategic', 'welcome_back') AND {matches_publisher("company", _ALDER)})
WHERE NOT {blank("list_key")} GROUP BY list_name, list_key HAVING entries > 1
"""

EFFECTIVE_STRATEGIC_ACCOUNTS = f"""
WITH usable AS (
    SELECT publisher, seq, salesperson, {parse_timestamp("strategic_end_date")} AS end_time,
           {id_key("account_number")} AS account, {id_key("complete_name")} AS name
    FROM strategic_accounts JOIN (VALUES ('Alder'), ('Birch'), ('Cedar')) AS publishers(publisher)
        ON {matches_publisher("company", "publisher")}
    WHERE end_time IS NOT NULL)
SELECT publisher, key_kind, list_key, count(*) AS entries,
       first(end_time ORDER BY seq) AS strategic_end, last(salesperson ORDER BY seq) AS salesperson,
       max(end_time) AS latest_end, latest_end > strategic_end AS renewal_ignored
FROM usable UNPIVOT (list_key FOR key_kind IN (account, name))
GROUP BY publisher, key_kind, list_key
"""

MATCH_STATISTICS = f"""
SELECT metric, total FROM (
    SELECT count(*) AS jobs, count(*) FILTER (placeholder) AS placeholder_jobs,
           count(listed_agent) FILTER (placeholder) AS placeholder_hits,
           (SELECT count(*) FROM ({strategic_accounts_sql("Alder")})) AS strategic_usable,
           count(*) FILTER (matched_by = 'account') AS strategic_by_account,
           count(*) FILTER (matched_by = 'name') AS strategic_by_name,
           count(strategic_end) FILTER (first_issue_date IS NOT NULL) AS strategic_dated,
           count(*) FILTER (first_issue_date < strategic_end) AS strategic_flagged,
           (SELECT count(end_time) FROM ({order_list_sql("Alder", "welcome_back")})) AS welcome_usable,
           count(welcome_back_end) AS welcome_matched,
           count(welcome_back_end) FILTER (first_issue_date IS NOT NULL) AS welcome_dated,
           count(*) FILTER (first_issue_date < welcome_back_end) AS welcome_flagged,
           (SELECT count({day("alder_start")}) FROM fiscal_calendar
            WHERE {id_key("period_num")} IS NOT NULL) AS calendar_usable,
           count(revenue_date) AS periods_matched
    FROM ({JOB_MATCHES})
) UNPIVOT (total FOR metric IN (COLUMNS(*)))
"""

UNMAPPED_CODES = f"""
WITH lines AS (
    SELECT 'pub' AS code_kind, {lower_key("pub")} AS code, {money("revenue")} AS amount, export_date
    FROM job_feed
    UNION ALL
    SELECT 'section', {text_key("section_name")}, {money("net")}, export_date FROM order_feed),
mapped AS (
    SELECT 'pub' AS code_kind, {lower_key("pub")} AS code FROM pub_markets
    UNION ALL
    SELECT 'section', {text_key("class_code")} FROM class_categories
    GROUP BY 2 HAVING first(ad_category ORDER BY seq) IS NOT NULL)
SELECT code_kind, code, count(*) AS line_count, {total("amount")} AS revenue,
       min(export_date) AS first_export, max(export_date) AS last_export
FROM lines ANTI JOIN mapped USING (code_kind, code) GROUP BY code_kind, code
"""

CROSS_MARKET_LIST_HITS = f"""
SELECT list_name, job_number_plus, entries, count(*) AS job_count,
       count(DISTINCT {id_key("child_acct_no")}) AS account_count,
       {total("sum_of_revenue")} AS revenue
FROM (
    SELECT list_name, {text_key("order_number")} AS job_number_plus, count(*) AS entries
    FROM order_lists
    WHERE list_name = 'job_agents'
       OR list_name IN ('strategic', 'welcome_back') AND {matches_publisher("company", _ALDER)}
    GROUP BY 1, 2)
JOIN ({REVENUE_BY_MARKET_JOB}) USING (job_number_plus)
GROUP BY list_name, job_number_plus, entries HAVING job_count > 1
"""

UNMATCHED_LIST_ENTRIES = f"""
WITH billed AS (
    SELECT DISTINCT publisher, {text_key("id")} AS exact, {order_key("id")} AS loose
    FROM (SELECT 'Alder' AS publisher, CAST({whole("job_number")} AS VARCHAR) AS id FROM job_feed
          UNION SELECT 'Birch', CAST(order_no AS VARCHAR) FROM order_feed
          UNION SELECT 'Cedar', order_urn FROM line_feed)
    WHERE NOT {blank("id")}),
entries AS (
    SELECT seq, publisher, list_name, order_number, {text_key("order_number")} AS exact,
           {order_key("order_number")} AS loose
    FROM order_lists JOIN (
        VALUES ('Alder', 'strategic'), ('Birch', 'strategic'), ('Cedar', 'strategic'),
               ('Alder', 'welcome_back'), ('Birch', 'welcome_back')
    ) AS users(publisher, list_name) USING (list_name)
    WHERE {matches_publisher("company", "publisher")})
SELECT seq, publisher, list_name, order_number,
       CASE WHEN exact IS NULL THEN 'blank'
            WHEN EXISTS (FROM billed b WHERE b.publisher = e.publisher AND b.loose = e.loose)
                THEN 'format'
            ELSE 'not_billed' END AS reason
FROM entries e ANTI JOIN billed USING (publisher, exact)
"""
