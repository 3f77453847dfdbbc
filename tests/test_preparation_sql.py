"""Preparation and feature jobs against their SQL statements at scale 0.01."""

import pytest

from shelfrank.jobs import preparation as jobs
from shelfrank.jobs import preparation_sql as sql
from tests.compare import assert_same

CASES = [
    ("clean_reviews", sql.CLEAN_REVIEWS_SQL),
    ("clean_catalogue", sql.CLEAN_CATALOGUE_SQL),
    ("parse_prices", sql.PARSE_PRICES_SQL),
    ("leaf_categories", sql.LEAF_CATEGORIES_SQL),
    ("label_reviews", sql.LABEL_REVIEWS_SQL),
    ("dense_id_maps", sql.DENSE_ID_MAPS_SQL),
    ("enrich_with_catalogue", sql.ENRICH_WITH_CATALOGUE_SQL),
    ("time_split", sql.TIME_SPLIT_SQL),
    ("dataset_profile", sql.DATASET_PROFILE_SQL),
    ("first_catalogue_row_per_asin", sql.FIRST_CATALOGUE_ROW_PER_ASIN_SQL),
    ("canonical_item_attributes", sql.CANONICAL_ITEM_ATTRIBUTES_SQL),
    ("user_rating_stats", sql.USER_RATING_STATS_SQL),
    ("first_seen_codes", sql.FIRST_SEEN_CODES_SQL),
    ("user_top_attributes", sql.USER_TOP_ATTRIBUTES_SQL),
    ("impute_user_price", sql.IMPUTE_USER_PRICE_SQL),
    ("build_user_features", sql.BUILD_USER_FEATURES_SQL),
    ("item_rating_stats", sql.ITEM_RATING_STATS_SQL),
    ("cap_rare_values", sql.CAP_RARE_VALUES_SQL),
    ("item_price_minmax", sql.ITEM_PRICE_MINMAX_SQL),
    ("item_price_tiers", sql.ITEM_PRICE_TIERS_SQL),
    ("build_item_features", sql.BUILD_ITEM_FEATURES_SQL),
    ("popular_items", sql.POPULAR_ITEMS_SQL),
    ("user_seen_items", sql.USER_SEEN_ITEMS_SQL),
    ("prepare_interactions", sql.PREPARE_INTERACTIONS_SQL),
    ("export_feature_store", sql.EXPORT_FEATURE_STORE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, name, query):
    assert_same(getattr(jobs, name)(spark, sf001), query, sf001)
