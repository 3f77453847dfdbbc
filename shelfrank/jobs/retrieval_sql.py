"""DuckDB SQL stating what the retrieval jobs return, used to check them."""

from shelfrank.jobs.preparation_sql import PREPARED_CTES

VECTOR_CTES = """
latest AS (
  SELECT side, ref, arg_max(model_tag, exported_at) AS model_tag, max(exported_at) AS exported_at,
         arg_max(vector, exported_at) AS vector
  FROM embedding_snapshot GROUP BY side, ref),
checked AS (
  SELECT *, CASE
      WHEN vector IS NULL THEN 'null'
      WHEN len(vector) <> 64 THEN 'length'
      WHEN NOT list_bool_and(list_transform(vector, lambda x: isfinite(x))) THEN 'non_finite'
      WHEN sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) <= 0 THEN 'zero'
    END AS reason
  FROM latest),
vectors AS (
  SELECT side, ref, model_tag, exported_at, reason IS NULL AS valid, reason,
         CASE WHEN reason IS NULL OR reason = 'zero'
              THEN sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) END AS norm,
         vector
  FROM checked),
unit AS (
  SELECT side, ref, list_transform(vector, lambda x: CAST(x AS DOUBLE) / greatest(norm, 1e-12)) AS vector
  FROM vectors WHERE valid),
uvec AS (SELECT ref, vector FROM unit WHERE side = 'user'),
ivec AS (SELECT ref, vector FROM unit WHERE side = 'item'),
scores AS (
  SELECT u.ref AS user_ref, i.ref AS asin, list_inner_product(u.vector, i.vector) AS score
  FROM uvec u CROSS JOIN ivec i),
ranked AS (
  SELECT user_ref, CAST(row_number() OVER (PARTITION BY user_ref ORDER BY score DESC, asin) AS INTEGER) AS rank,
         asin, score
  FROM scores)
"""

LATEST_VALID_VECTORS_SQL = ("WITH " + VECTOR_CTES +
                            " SELECT side, ref, model_tag, exported_at, valid, reason, norm FROM vectors")
NORMALIZE_VECTORS_SQL = "WITH " + VECTOR_CTES + " SELECT side, ref, vector FROM unit"
EXACT_TOPK_ITEMS_SQL = "WITH " + VECTOR_CTES + " SELECT * FROM ranked WHERE rank <= 200"
HYDRATE_TOPK_SQL = "WITH " + PREPARED_CTES + ", " + VECTOR_CTES + """
SELECT r.user_ref, r.rank, m.item_id, r.asin, coalesce(d.title, '') AS title, round_even(r.score, 6) AS score,
       CASE WHEN d.title IS NOT NULL THEN d.price END AS price,
       CASE WHEN d.title IS NOT NULL THEN d.category END AS category
FROM ranked r LEFT JOIN item_map m ON m.asin = r.asin LEFT JOIN display d ON d.asin = r.asin
WHERE r.rank <= 10"""
EVALUATE_RETRIEVAL_SQL = "WITH " + PREPARED_CTES + ", " + VECTOR_CTES + """,
rows AS (SELECT s.reviewer_id AS user_ref, s.asin FROM split s
         WHERE s.split = 'test' AND s.label = 1 AND s.reviewer_id IN (SELECT ref FROM uvec)),
hits AS (SELECT r.user_ref, r.asin, k.rank FROM rows r
         LEFT JOIN (SELECT * FROM ranked WHERE rank <= 100) k ON k.user_ref = r.user_ref AND k.asin = r.asin)
SELECT count(*) AS n_rows,
       CASE WHEN count(*) > 0 THEN count(rank) / count(*) ELSE 0.0 END AS hit_rate,
       CASE WHEN count(*) > 0 THEN coalesce(sum(1.0 / log2(rank + 1.0)), 0.0) / count(*) ELSE 0.0 END AS ndcg
FROM hits"""
BATCH_INFONCE_LOSS_SQL = "WITH " + PREPARED_CTES + ", " + VECTOR_CTES + """,
kept AS (
  SELECT row_number() OVER (ORDER BY s.src_file, s.line_no, s.cat_src_file NULLS FIRST, s.cat_line_no NULLS FIRST) - 1 AS pos,
         u.vector AS u, i.vector AS v
  FROM split s JOIN uvec u ON u.ref = s.reviewer_id JOIN ivec i ON i.ref = s.asin
  WHERE s.split = 'test'),
b AS (SELECT pos // 1024 AS batch, pos, u, v FROM kept),
pairs AS (SELECT a.batch, a.pos, list_inner_product(a.u, c.v) / 0.07 AS s, a.pos = c.pos AS diag
          FROM b a JOIN b c ON a.batch = c.batch),
per_row AS (SELECT batch, pos, ln(sum(exp(s))) - max(CASE WHEN diag THEN s END) AS l FROM pairs GROUP BY batch, pos)
SELECT CAST(batch AS BIGINT) AS batch, CAST(count(*) AS INTEGER) AS n_rows, avg(l) AS loss
FROM per_row GROUP BY batch"""
