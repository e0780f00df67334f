"""Brute-force DuckDB SQL queries for the entity resolution jobs."""

from billfold.functions.sql import id_key, money, text_key, total, whole

ADVERTISER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE namings AS (
    SELECT DISTINCT publisher, account, publisher || ':' || account AS node,
           {text_key("spelling")} AS name
    FROM (
        SELECT 'Alder', {id_key("child_acct_no")}, child_acct_name FROM job_feed
        UNION SELECT 'Cedar', {id_key("customer_urn")}, customer_name FROM line_feed
        UNION SELECT 'Dogwood', CAST({whole("child_acct_no")} AS VARCHAR), child_acct
              FROM invoice_feed
    ) AS lines(publisher, account, spelling)
    WHERE account IS NOT NULL),
links AS (SELECT DISTINCT a.node, b.node AS other FROM namings a JOIN namings b USING (name)),
reach(node, other) AS (
    SELECT node, node FROM namings
    UNION
    SELECT r.node, l.other FROM reach r JOIN links l ON l.node = r.other),
clusters AS (SELECT node, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1)
SELECT publisher, account, cluster_id, cluster_size, count(name) AS name_count
FROM namings JOIN clusters USING (node) GROUP BY ALL
"""

ULTIMATE_PARENT_REVENUE = f"""
WITH RECURSIVE lines AS (
    SELECT seq, {whole("child_acct_no")} AS child, {whole("parent_acct_no")} AS parent,
           {money("revenue")} AS amount
    FROM invoice_feed),
accounts AS (
    SELECT account_no, coalesce(arg_max(parent, seq), account_no) AS parent,
           {total("amount")} AS own_revenue
    FROM (SELECT child AS account_no FROM lines UNION SELECT parent FROM lines)
    LEFT JOIN lines ON child = account_no
    WHERE account_no IS NOT NULL GROUP BY account_no),
walks(account_no, path, ahead) AS (
    SELECT account_no, [account_no], parent FROM accounts
    UNION ALL
    SELECT w.account_no, list_append(w.path, w.ahead), a.parent
    FROM walks w JOIN accounts a ON a.account_no = w.ahead
    WHERE NOT list_contains(w.path, w.ahead)),
tops AS (
    SELECT account_no, list_min(path[list_position(path, ahead):]) AS top_account_no,
           CAST(list_position(path, ahead) - 1 AS INT) AS depth
    FROM walks WHERE list_contains(path, ahead))
SELECT account_no, top_account_no, depth, own_revenue, count(*) OVER kin AS family_size,
       CAST(sum(own_revenue) OVER kin AS DECIMAL(28, 4)) AS family_revenue
FROM tops JOIN accounts USING (account_no) WINDOW kin AS (PARTITION BY top_account_no)
"""
