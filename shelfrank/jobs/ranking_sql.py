"""DuckDB SQL stating what the ranking-feature and baseline jobs return, used to check them."""

from shelfrank.jobs.preparation_sql import FEATURE_CTES

_USER = ["user_avg_rating", "user_review_count", "user_avg_price", "user_positive_ratio",
         "user_top_category", "user_top_brand", "user_price_std", "user_activity_span"]
_ITEM = ["item_avg_rating", "item_review_count", "item_price", "item_price_tier",
         "item_brand_encoded", "item_category_encoded", "item_positive_ratio"]

_FILLED_USER = ", ".join(f"coalesce(CAST(u.{c} AS DOUBLE), 0.0) AS {c}" for c in _USER)
_FILLED_ITEM = ", ".join(f"coalesce(CAST(i.{c} AS DOUBLE), 0.0) AS {c}" for c in _ITEM)

RANKING_CTES = FEATURE_CTES + f""",
cands AS (SELECT user_id, item_id, 1.0 AS retrieval_score, label FROM split WHERE split = 'test'),
filled AS (
  SELECT c.user_id, c.item_id, c.retrieval_score, c.label, {_FILLED_USER}, {_FILLED_ITEM}
  FROM cands c LEFT JOIN user_features u ON u.user_id = c.user_id LEFT JOIN item_features i ON i.item_id = c.item_id),
crossed AS (
  SELECT *,
    least(greatest(1.0 - abs(user_avg_price - item_price) / (greatest(user_avg_price, item_price) + 1e-8), 0.0), 1.0)
      AS price_match,
    CASE WHEN round_even(user_avg_price, 0) = item_price_tier THEN 1.0 ELSE 0.0 END AS price_tier_match,
    CASE WHEN user_top_brand = item_brand_encoded THEN 1.0 ELSE 0.0 END AS brand_match,
    CASE WHEN user_top_category = item_category_encoded THEN 1.0 ELSE 0.0 END AS category_match,
    item_avg_rating - user_avg_rating AS rating_gap,
    ln(1.0 + item_review_count) AS popularity_score,
    item_price / (user_avg_price + 1e-8) AS user_item_price_ratio
  FROM filled),
prior AS (
  SELECT coalesce(i.item_positive_ratio, 0.0) AS score, s.label
  FROM split s LEFT JOIN item_features i ON i.item_id = s.item_id WHERE s.split = 'test')
"""

CROSS_PRICE_FEATURES_SQL = ("WITH " + RANKING_CTES +
                            " SELECT user_id, item_id, price_match, price_tier_match, user_item_price_ratio FROM crossed")
CROSS_AFFINITY_FEATURES_SQL = ("WITH " + RANKING_CTES +
                               " SELECT user_id, item_id, brand_match, category_match FROM crossed")
CROSS_QUALITY_FEATURES_SQL = ("WITH " + RANKING_CTES +
                              " SELECT user_id, item_id, rating_gap, popularity_score, retrieval_score FROM crossed")
RANKING_FEATURE_MATRIX_SQL = "WITH " + RANKING_CTES + " SELECT user_id, item_id, " + ", ".join(_USER + _ITEM) + """,
  price_match, price_tier_match, brand_match, category_match, rating_gap, popularity_score, user_item_price_ratio,
  retrieval_score, label FROM crossed"""
ROC_AUC_ITEM_PRIOR_SQL = "WITH " + RANKING_CTES + """
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg
FROM (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
            FROM prior GROUP BY score))"""
LOG_LOSS_ITEM_PRIOR_SQL = "WITH " + RANKING_CTES + """
SELECT avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss, count(*) AS n_rows
FROM (SELECT label, least(greatest(score, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS p FROM prior)"""
