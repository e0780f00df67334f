"""DuckDB queries that reproduce the incremental jobs' results with a full recompute."""

from billfold.functions.sql import first_non_null_values, text_key, total, whole
from billfold.plans.reports.sql import LINE_STRATEGIC_OWNERS, MARKET_LINES
from billfold.sources.sql import TYPED_INVOICE_FEED

UPSERT_JOB_REVENUE = f"""
SELECT job_number, {total("revenue")} AS sum_of_revenue, count(*) AS count_of_matches,
       {first_non_null_values("job_number_plus", "child_acct_no", "first_issue_date", "full_name_lf")},
       max(export_date) AS last_export
FROM ({MARKET_LINES}) GROUP BY job_number HAVING sum_of_revenue <> 0
"""

JOB_REVENUE_RESTATEMENTS = f"""
WITH lines AS ({MARKET_LINES}),
earlier AS (
    SELECT job_number, {total("revenue")} AS old_revenue, count(*) AS old_count FROM lines
    WHERE export_date < (SELECT max(export_date) FROM job_feed)
    GROUP BY job_number HAVING old_revenue <> 0),
later AS (
    SELECT job_number, {total("revenue")} AS new_revenue, count(*) AS new_count FROM lines
    GROUP BY job_number HAVING new_revenue <> 0)
SELECT job_number,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_revenue, new_revenue, old_count, new_count,
       CAST(coalesce(new_revenue, 0) - coalesce(old_revenue, 0) AS DECIMAL(28, 4)) AS difference
FROM earlier FULL JOIN later USING (job_number)
WHERE old_revenue IS DISTINCT FROM new_revenue OR old_count IS DISTINCT FROM new_count
"""

APPLY_LISTED_ORDERS = f"""
SELECT seq, order_urn, f.operator_name AS old_owner, o.operator_name AS new_owner
FROM line_feed f JOIN ({LINE_STRATEGIC_OWNERS}) o USING (seq) WHERE flag_source = 'order'
"""

REPLACE_REPORT_SLICE = f"""
SELECT seq, export_date, order_no, issue_date, revenue FROM ({TYPED_INVOICE_FEED})
WHERE export_date > (SELECT min(export_date) FROM invoice_feed)
  AND (export_date < (SELECT max(export_date) FROM invoice_feed)
       OR seq IN (SELECT first_seq FROM (
           SELECT * EXCLUDE (seq), min(seq) AS first_seq FROM invoice_feed GROUP BY ALL)))
"""

ACCOUNT_REP_HISTORY = f"""
WITH exports AS (
    SELECT {whole("child_acct_no")} AS account_no, export_date,
           last({text_key("sales_rep")} ORDER BY seq) AS rep
    FROM invoice_feed WHERE account_no IS NOT NULL AND {text_key("sales_rep")} IS NOT NULL
    GROUP BY 1, 2),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_no ORDER BY export_date)
            - row_number() OVER (PARTITION BY account_no, rep ORDER BY export_date) AS run
    FROM exports)
SELECT account_no, min(export_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY account_no ORDER BY valid_from) AS valid_to,
       rep, count(*) AS export_count
FROM runs GROUP BY account_no, rep, run
"""
