"""DuckDB SQL stating what the request jobs return, used to check them."""

from shelfrank.jobs.preparation_sql import FEATURE_CTES

REQUEST_CTES = FEATURE_CTES + """,
checked AS (
  SELECT request_id, received_at, user_ref,
         CAST(coalesce(num_candidates, 200) AS INTEGER) AS num_candidates,
         CAST(coalesce(num_results, 10) AS INTEGER) AS num_results,
         CASE WHEN user_ref IS NULL THEN 'user_missing'
              WHEN NOT coalesce(num_candidates, 200) BETWEEN 10 AND 1000 THEN 'num_candidates_out_of_range'
              WHEN NOT coalesce(num_results, 10) BETWEEN 1 AND 100 THEN 'num_results_out_of_range' END AS reason
  FROM (SELECT * FROM rec_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)),
resolved AS (
  SELECT c.request_id, c.user_ref, coalesce(d.user_id, r.user_id) AS user_id
  FROM checked c
  LEFT JOIN (SELECT CAST(user_id AS VARCHAR) AS alias, user_id FROM user_features) d ON d.alias = c.user_ref
  LEFT JOIN (SELECT m.reviewer_id AS alias, m.user_id FROM user_map m JOIN user_features f ON f.user_id = m.user_id) r
    ON r.alias = c.user_ref
  WHERE c.reason IS NULL)
"""

VALIDATE_REQUESTS_SQL = ("WITH " + REQUEST_CTES + " SELECT request_id, received_at, user_ref, num_candidates, "
                         "num_results, reason IS NULL AS valid, reason FROM checked")
RESOLVE_REQUEST_USERS_SQL = ("WITH " + REQUEST_CTES +
                             " SELECT request_id, user_ref, user_id, user_id IS NULL AS cold FROM resolved")
