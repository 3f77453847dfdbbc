"""DuckDB SQL stating what the preparation and feature jobs return, used to check them.

Each constant is a single SELECT over the delivered tables registered as views
under their names (``review_log``, ``product_catalogue``). They state what the
Spark jobs return and serve as independent checks of them.
"""

# Number token and range pattern of raw price strings.
_TOKEN = r"[0-9,]+(?:\.[0-9]+)?"
_RANGE = r"\$?(" + _TOKEN + r")\s*[-\x{2013}]\s*\$?(" + _TOKEN + r")"


def _tok(x: str) -> str:
    return f"(CASE WHEN replace({x}, ',', '') = '' THEN NULL ELSE TRY_CAST(replace({x}, ',', '') AS DOUBLE) END)"


_TXT = "trim(price_raw->>'$')"
PRICE_EXPR = f"""(CASE
  WHEN price_raw IS NULL OR NOT json_valid(price_raw) THEN NULL
  WHEN json_type(price_raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN CASE WHEN CAST(price_raw AS DOUBLE) > 0 THEN CAST(price_raw AS DOUBLE) END
  WHEN json_type(price_raw) = 'VARCHAR' THEN (CASE
    WHEN {_TXT} = '' THEN NULL
    WHEN regexp_extract({_TXT}, '{_RANGE}', 0) <> ''
      THEN ({_tok(f"regexp_extract({_TXT}, '{_RANGE}', 1)")} + {_tok(f"regexp_extract({_TXT}, '{_RANGE}', 2)")}) / 2.0
    WHEN regexp_extract({_TXT}, '{_TOKEN}', 0) = '' THEN NULL
    ELSE {_tok(f"regexp_extract({_TXT}, '{_TOKEN}', 0)")} END)
  ELSE NULL END)"""

LEAF_EXPR = """(CASE
  WHEN category_raw IS NULL OR NOT json_valid(category_raw) OR json_type(category_raw) <> 'ARRAY' THEN 'Unknown'
  ELSE coalesce(json_extract_string(flatten(list_transform(json_extract(category_raw, '$[*]'),
         lambda e: CASE WHEN json_type(e) = 'ARRAY' THEN json_extract(e, '$[*]') ELSE [e] END))[-1], '$'), 'Unknown')
  END)"""

PREPARED_CTES = f"""
reviews AS (
  SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin,
         CASE WHEN overall IS NULL OR isnan(overall) THEN 0.0 ELSE overall END AS rating,
         coalesce(unix_review_time, 0) AS timestamp, coalesce(review_text, '') AS review_text,
         src_file, line_no
  FROM review_log),
labelled AS (SELECT *, CASE WHEN rating >= 4.0 THEN 1 ELSE 0 END AS label FROM reviews),
prices AS (SELECT price_raw, {PRICE_EXPR} AS price FROM (SELECT DISTINCT price_raw FROM product_catalogue)),
leaves AS (SELECT category_raw, {LEAF_EXPR} AS category FROM (SELECT DISTINCT category_raw FROM product_catalogue)),
catalogue AS (
  SELECT c.asin, coalesce(c.title, '') AS title, p.price,
         CASE WHEN c.brand IS NULL OR c.brand = '' THEN 'Unknown' ELSE c.brand END AS brand,
         l.category, c.src_file, c.line_no
  FROM product_catalogue c
  LEFT JOIN prices p ON p.price_raw IS NOT DISTINCT FROM c.price_raw
  LEFT JOIN leaves l ON l.category_raw IS NOT DISTINCT FROM c.category_raw),
user_map AS (SELECT reviewer_id, row_number() OVER (ORDER BY reviewer_id) - 1 AS user_id
             FROM (SELECT DISTINCT reviewer_id FROM reviews)),
item_map AS (SELECT asin, row_number() OVER (ORDER BY asin) - 1 AS item_id
             FROM (SELECT DISTINCT asin FROM reviews)),
enriched AS (
  SELECT r.src_file, r.line_no, r.reviewer_id, r.asin, r.rating, r.timestamp, r.label,
         u.user_id, i.item_id, c.title, c.price, c.brand, c.category,
         c.src_file AS cat_src_file, c.line_no AS cat_line_no
  FROM labelled r
  LEFT JOIN catalogue c ON c.asin = r.asin
  JOIN user_map u ON u.reviewer_id = r.reviewer_id
  JOIN item_map i ON i.asin = r.asin),
cut AS (SELECT quantile_cont(CAST(timestamp AS DOUBLE), 0.8) AS cutoff FROM enriched),
split AS (
  SELECT e.*, CASE WHEN e.timestamp <= cut.cutoff THEN 'train' ELSE 'test' END AS split, cut.cutoff
  FROM enriched e, cut),
first_rows AS (
  SELECT asin, title, price, brand, category FROM (
    SELECT asin, title, price, brand, category,
           row_number() OVER (PARTITION BY asin ORDER BY src_file, line_no, cat_src_file NULLS FIRST,
                                                cat_line_no NULLS FIRST) AS rn
    FROM enriched) WHERE rn = 1),
display AS (
  SELECT i.item_id, i.asin, f.title, f.price, f.brand, f.category
  FROM item_map i LEFT JOIN first_rows f ON f.asin = i.asin)
"""

FEATURE_CTES = PREPARED_CTES + """,
canonical AS (
  SELECT s.src_file, s.line_no, s.cat_src_file, s.cat_line_no, s.user_id, s.item_id,
         coalesce(d.price, s.price) AS price, coalesce(d.brand, s.brand) AS brand,
         coalesce(d.category, s.category) AS category, s.rating, s.timestamp
  FROM split s LEFT JOIN display d ON d.item_id = s.item_id
  WHERE s.split = 'train'),
ustats AS (
  SELECT user_id, avg(rating) AS avg_rating, count(*) AS review_count, avg(price) AS avg_price,
         stddev_samp(price) AS price_std,
         avg(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS positive_ratio,
         (max(timestamp) - min(timestamp)) / 86400.0 AS activity_span
  FROM canonical GROUP BY user_id),
ucat AS (
  SELECT value, row_number() OVER (ORDER BY src_file, line_no, cat_src_file NULLS FIRST, cat_line_no NULLS FIRST) - 1 AS code
  FROM (SELECT category AS value, src_file, line_no, cat_src_file, cat_line_no,
               row_number() OVER (PARTITION BY category ORDER BY src_file, line_no, cat_src_file NULLS FIRST, cat_line_no NULLS FIRST) AS rn
        FROM canonical WHERE category IS NOT NULL) WHERE rn = 1),
ubrand AS (
  SELECT value, row_number() OVER (ORDER BY src_file, line_no, cat_src_file NULLS FIRST, cat_line_no NULLS FIRST) - 1 AS code
  FROM (SELECT brand AS value, src_file, line_no, cat_src_file, cat_line_no,
               row_number() OVER (PARTITION BY brand ORDER BY src_file, line_no, cat_src_file NULLS FIRST, cat_line_no NULLS FIRST) AS rn
        FROM canonical WHERE brand IS NOT NULL) WHERE rn = 1),
coded AS (
  SELECT c.user_id, coalesce(uc.code, -1) AS cat_code, coalesce(ub.code, -1) AS brand_code
  FROM canonical c LEFT JOIN ucat uc ON uc.value = c.category LEFT JOIN ubrand ub ON ub.value = c.brand),
utop AS (
  SELECT tc.user_id, tc.top_category, tb.top_brand FROM
    (SELECT user_id, cat_code AS top_category FROM (
       SELECT user_id, cat_code, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, cat_code) AS rn
       FROM coded GROUP BY user_id, cat_code) WHERE rn = 1) tc
  JOIN
    (SELECT user_id, brand_code AS top_brand FROM (
       SELECT user_id, brand_code, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, brand_code) AS rn
       FROM coded GROUP BY user_id, brand_code) WHERE rn = 1) tb
  ON tc.user_id = tb.user_id),
umedian AS (SELECT coalesce(quantile_cont(avg_price, 0.5), 0.0) AS m FROM ustats),
uimputed AS (
  SELECT user_id, coalesce(avg_price, (SELECT m FROM umedian)) AS user_avg_price, avg_price IS NULL AS imputed
  FROM ustats),
user_features AS (
  SELECT s.user_id, s.avg_rating AS user_avg_rating, s.review_count AS user_review_count,
         i.user_avg_price, s.positive_ratio AS user_positive_ratio,
         t.top_category AS user_top_category, t.top_brand AS user_top_brand,
         coalesce(s.price_std, 0.0) AS user_price_std, s.activity_span AS user_activity_span
  FROM ustats s JOIN uimputed i USING (user_id) JOIN utop t USING (user_id)),
istats AS (
  SELECT item_id, avg(rating) AS avg_rating, count(*) AS review_count,
         avg(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS positive_ratio,
         quantile_cont(price, 0.5) AS median_price
  FROM canonical GROUP BY item_id),
imodes AS (
  SELECT i.item_id,
         coalesce((SELECT brand FROM canonical c WHERE c.item_id = i.item_id AND brand IS NOT NULL
                   GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1), 'Unknown') AS modal_brand,
         coalesce((SELECT category FROM canonical c WHERE c.item_id = i.item_id AND category IS NOT NULL
                   GROUP BY category ORDER BY count(*) DESC, category LIMIT 1), 'Unknown') AS modal_category
  FROM istats i),
item_stats AS (SELECT s.*, m.modal_brand, m.modal_category FROM istats s JOIN imodes m USING (item_id)),
kept_brands AS (SELECT modal_brand FROM item_stats GROUP BY modal_brand ORDER BY count(*) DESC, modal_brand LIMIT 500),
kept_cats AS (SELECT modal_category FROM item_stats GROUP BY modal_category ORDER BY count(*) DESC, modal_category LIMIT 200),
capped AS (
  SELECT s.item_id,
         CASE WHEN s.modal_brand IN (SELECT modal_brand FROM kept_brands) THEN s.modal_brand ELSE 'Other' END AS brand_capped,
         CASE WHEN s.modal_category IN (SELECT modal_category FROM kept_cats) THEN s.modal_category ELSE 'Other' END AS category_capped
  FROM item_stats s),
ibrand AS (SELECT value, row_number() OVER (ORDER BY first_item) - 1 AS code
           FROM (SELECT brand_capped AS value, min(item_id) AS first_item FROM capped GROUP BY brand_capped)),
icat AS (SELECT value, row_number() OVER (ORDER BY first_item) - 1 AS code
         FROM (SELECT category_capped AS value, min(item_id) AS first_item FROM capped GROUP BY category_capped)),
prange AS (SELECT min(median_price) AS lo, max(median_price) AS hi,
                  quantile_cont(median_price, 0.25) AS e1, quantile_cont(median_price, 0.5) AS e2,
                  quantile_cont(median_price, 0.75) AS e3 FROM item_stats),
item_scaled AS (
  SELECT s.item_id,
         CASE WHEN s.median_price IS NULL OR r.hi = r.lo THEN 0.0
              ELSE (s.median_price - r.lo) / (r.hi - r.lo) END AS item_price,
         CASE WHEN s.median_price IS NULL THEN 0
              ELSE (CASE WHEN s.median_price > r.e1 THEN 1 ELSE 0 END) + (CASE WHEN s.median_price > r.e2 THEN 1 ELSE 0 END)
                   + (CASE WHEN s.median_price > r.e3 THEN 1 ELSE 0 END) END AS item_price_tier
  FROM item_stats s, prange r),
item_features AS (
  SELECT s.item_id, s.avg_rating AS item_avg_rating, s.review_count AS item_review_count,
         s.positive_ratio AS item_positive_ratio, p.item_price, p.item_price_tier,
         b.code AS item_brand_encoded, c.code AS item_category_encoded
  FROM item_stats s JOIN item_scaled p USING (item_id) JOIN capped k USING (item_id)
  JOIN ibrand b ON b.value = k.brand_capped JOIN icat c ON c.value = k.category_capped)
"""

CLEAN_REVIEWS_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM reviews"
CLEAN_CATALOGUE_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM catalogue"
PARSE_PRICES_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM prices"
LEAF_CATEGORIES_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM leaves"
LABEL_REVIEWS_SQL = ("WITH " + PREPARED_CTES +
                     " SELECT src_file, line_no, reviewer_id, asin, rating, label FROM labelled")
DENSE_ID_MAPS_SQL = ("WITH " + PREPARED_CTES +
                     " SELECT 'user' AS kind, reviewer_id AS ext_id, user_id AS dense_id FROM user_map"
                     " UNION ALL SELECT 'item', asin, item_id FROM item_map")
ENRICH_WITH_CATALOGUE_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM enriched"
TIME_SPLIT_SQL = ("WITH " + PREPARED_CTES + " SELECT src_file, line_no, cat_src_file, cat_line_no, user_id, "
                  "item_id, timestamp, split, cutoff FROM split")
DATASET_PROFILE_SQL = "WITH " + PREPARED_CTES + """
SELECT (SELECT count(*) FROM labelled) AS n_reviews,
       (SELECT count(*) FROM labelled WHERE label = 1) AS n_positive,
       (SELECT count(*) FROM labelled WHERE label = 0) AS n_negative,
       (SELECT count(DISTINCT reviewer_id) FROM labelled) AS n_users,
       (SELECT count(DISTINCT asin) FROM labelled) AS n_items,
       (SELECT count(*) FROM split) AS n_interactions,
       (SELECT count(*) FROM split WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM split WHERE split = 'test') AS n_test,
       (SELECT count(DISTINCT user_id) FROM split WHERE split = 'train') AS n_train_users,
       (SELECT count(*) FROM split WHERE cat_src_file IS NULL) AS n_unmatched,
       (SELECT cutoff FROM cut) AS cutoff"""
PREPARE_INTERACTIONS_SQL = "WITH " + PREPARED_CTES + " SELECT * EXCLUDE (cutoff) FROM split"
FIRST_CATALOGUE_ROW_PER_ASIN_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM display"
CANONICAL_ITEM_ATTRIBUTES_SQL = ("WITH " + FEATURE_CTES +
                                 " SELECT * EXCLUDE (rating, timestamp) FROM canonical")
USER_RATING_STATS_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM ustats"
FIRST_SEEN_CODES_SQL = "WITH " + FEATURE_CTES + """
SELECT 'user' AS side, 'category' AS attribute, value, code FROM ucat
UNION ALL SELECT 'user', 'brand', value, code FROM ubrand
UNION ALL SELECT 'item', 'category', value, code FROM icat
UNION ALL SELECT 'item', 'brand', value, code FROM ibrand"""
USER_TOP_ATTRIBUTES_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM utop"
IMPUTE_USER_PRICE_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM uimputed"
BUILD_USER_FEATURES_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM user_features"
ITEM_RATING_STATS_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM item_stats"
CAP_RARE_VALUES_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM capped"
ITEM_PRICE_MINMAX_SQL = "WITH " + FEATURE_CTES + " SELECT item_id, item_price FROM item_scaled"
ITEM_PRICE_TIERS_SQL = "WITH " + FEATURE_CTES + " SELECT item_id, item_price_tier FROM item_scaled"
BUILD_ITEM_FEATURES_SQL = "WITH " + FEATURE_CTES + " SELECT * FROM item_features"
POPULAR_ITEMS_SQL = "WITH " + FEATURE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY item_review_count DESC, item_id) AS INTEGER) AS rank, item_id, item_review_count
FROM item_features ORDER BY item_review_count DESC, item_id LIMIT 100"""
USER_SEEN_ITEMS_SQL = "WITH " + PREPARED_CTES + """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS n_items,
       count(*) AS n_rows
FROM split WHERE split = 'train' GROUP BY user_id"""
EXPORT_FEATURE_STORE_SQL = "WITH " + FEATURE_CTES + """
SELECT 'user:' || CAST(user_id AS VARCHAR) AS entity_key, field, value, CAST(NULL AS TIMESTAMP) AS expires_at
FROM (UNPIVOT (SELECT user_id, CAST(user_avg_rating AS DOUBLE) AS user_avg_rating,
                      CAST(user_review_count AS DOUBLE) AS user_review_count, CAST(user_avg_price AS DOUBLE) AS user_avg_price,
                      CAST(user_positive_ratio AS DOUBLE) AS user_positive_ratio,
                      CAST(user_top_category AS DOUBLE) AS user_top_category, CAST(user_top_brand AS DOUBLE) AS user_top_brand,
                      CAST(user_price_std AS DOUBLE) AS user_price_std, CAST(user_activity_span AS DOUBLE) AS user_activity_span
               FROM user_features)
      ON COLUMNS(* EXCLUDE (user_id)) INTO NAME field VALUE value)
UNION ALL
SELECT 'item:' || CAST(item_id AS VARCHAR), field, value, CAST(NULL AS TIMESTAMP)
FROM (UNPIVOT (SELECT item_id, CAST(item_avg_rating AS DOUBLE) AS item_avg_rating,
                      CAST(item_review_count AS DOUBLE) AS item_review_count,
                      CAST(item_positive_ratio AS DOUBLE) AS item_positive_ratio, CAST(item_price AS DOUBLE) AS item_price,
                      CAST(item_price_tier AS DOUBLE) AS item_price_tier,
                      CAST(item_brand_encoded AS DOUBLE) AS item_brand_encoded,
                      CAST(item_category_encoded AS DOUBLE) AS item_category_encoded
               FROM item_features)
      ON COLUMNS(* EXCLUDE (item_id)) INTO NAME field VALUE value)"""
