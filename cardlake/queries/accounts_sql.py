"""DuckDB reference queries for ``cardlake.queries.accounts``."""

from cardlake.queries.loads_sql import NEXT_ID

_SIGNUPS = """
screened AS (
    SELECT DISTINCT *, CASE WHEN coalesce(length(username), 0) < 6 THEN 'short_username'
                            WHEN coalesce(password_length, 0) < 6 OR password_hash IS NULL THEN 'short_password'
                       END AS fault
    FROM account_requests
),
signups AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN username IN (SELECT username FROM db_accounts)
                        OR request_id > min(request_id) OVER (PARTITION BY username, fault) THEN 'taken'
                   ELSE 'accepted' END AS status
    FROM screened
)"""

SIGNUP_STATUSES = f"WITH {_SIGNUPS} SELECT request_id, username, status FROM signups"

NEW_ACCOUNTS = f"""
WITH {_SIGNUPS}
SELECT *, upper(md5(id || ':' || username)::UUID::VARCHAR) AS uid FROM (
    SELECT username, request_id, password_hash,
           {NEXT_ID.format("db_accounts UNION SELECT user_id FROM db_holdings", "request_id")}
    FROM signups WHERE status = 'accepted')"""

ACCOUNT_LOOKUPS = """
SELECT username, CASE count(id) WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       count(id) AS n_matches, CASE WHEN count(id) = 1 THEN min(id) END AS id,
       CASE WHEN count(id) = 1 THEN min(uid) END AS uid
FROM (SELECT DISTINCT username FROM account_requests WHERE username IS NOT NULL)
LEFT JOIN db_accounts USING (username) GROUP BY username"""
