"""DuckDB SQL stating what the two-tower input jobs return, used to check them."""

from shelfrank.jobs.preparation_sql import FEATURE_CTES

_USER = ["user_avg_rating", "user_review_count", "user_avg_price", "user_positive_ratio",
         "user_top_category", "user_top_brand", "user_price_std", "user_activity_span"]
_ITEM = ["item_avg_rating", "item_review_count", "item_positive_ratio", "item_price", "item_price_tier",
         "item_brand_encoded", "item_category_encoded"]


def _array(alias: str, cols: list[str]) -> str:
    return "[" + ", ".join(f"CAST(coalesce(CAST({alias}.{c} AS DOUBLE), 0.0) AS FLOAT)" for c in cols) + "]"


TOWER_TRAINING_EXAMPLES_SQL = "WITH " + FEATURE_CTES + f"""
SELECT s.split, s.user_id, s.item_id, {_array('u', _USER)} AS user_features, {_array('i', _ITEM)} AS item_features,
       CAST(s.label AS FLOAT) AS label
FROM split s LEFT JOIN user_features u ON u.user_id = s.user_id LEFT JOIN item_features i ON i.item_id = s.item_id"""
DENSE_ITEM_CATALOGUE_SQL = "WITH " + FEATURE_CTES + f"""
SELECT r.range AS item_id, {_array('i', _ITEM)} AS item_features, i.item_id IS NOT NULL AS featured
FROM range(0, (SELECT max(item_id) + 1 FROM item_features)) r LEFT JOIN item_features i ON i.item_id = r.range"""
