"""DuckDB equivalents of the queries in `recommender`."""

from cotaste.queries.common_sql import (
    CELLS_CTE,
    RATINGS_BASE_CTE,
    COMPUTED_MATRIX_CTE,
    SCORE_LINES_CTE,
    SCORED_RATINGS_CTE,
    SCORES_CTE,
    EXTERNAL_MATRIX_CTE,
    build_query,
)

_BRAND_RATINGS_CTE = """
counted AS (
  SELECT o_custkey AS user_id, substr(p_brand, 7)::BIGINT AS item_id, ceil(max(l_quantity) / 5) / 2 AS rating
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
  WHERE o_custkey IS NOT NULL AND isfinite(l_quantity) AND regexp_full_match(p_brand, 'Brand#[0-9]{1,18}')
  GROUP BY ALL)"""

RECOMMEND = build_query(SCORED_RATINGS_CTE, "FROM recommendations")
RECOMMEND_WITHIN_ID_BOUNDS = build_query(
    SCORED_RATINGS_CTE,
    """SELECT user_id, item_id, score, recommended FROM judged
       WHERE user_id BETWEEN 0 AND 999 AND item_id BETWEEN 0 AND 19999""",
)
RECOMMEND_BRANDS_FROM_ORDERS = build_query(
    _BRAND_RATINGS_CTE,
    CELLS_CTE,
    COMPUTED_MATRIX_CTE,
    SCORES_CTE,
    "FROM recommendations",
)

INTERACTIONS = build_query(RATINGS_BASE_CTE, "SELECT user_id, item_id FROM counted")
UNIQUE_CELLS = build_query(
    RATINGS_BASE_CTE, "SELECT user_id, item_id, rating, copies FROM cells"
)
USER_HISTORIES = build_query(
    RATINGS_BASE_CTE,
    """SELECT user_id, count(*) AS history_length, string_agg(item_id::VARCHAR, ',' ORDER BY item_id) AS items
       FROM counted GROUP BY ALL""",
)
USER_MEANS = build_query(
    RATINGS_BASE_CTE, "SELECT user_id, rating_rows, item_count, mean_rating FROM means"
)

ITEM_PAIRS = build_query(
    RATINGS_BASE_CTE,
    """SELECT user_id, a.item_id, b.item_id AS other_item_id, count(*) AS pairs
       FROM counted a JOIN counted b USING (user_id) GROUP BY ALL""",
)
ITEM_COOCCURRENCE = build_query(
    RATINGS_BASE_CTE, "SELECT item_id, other_item_id, cooc FROM counts"
)
ROW_TOTALS = build_query(
    SCORED_RATINGS_CTE, "SELECT DISTINCT item_id, row_total FROM matrix"
)
NORMALIZED_COOCCURRENCE = build_query(
    SCORED_RATINGS_CTE,
    "SELECT item_id, other_item_id, cooc / row_total AS weight FROM matrix",
)

SCORE_TERMS = build_query(
    SCORED_RATINGS_CTE,
    "SELECT user_id, item_id, other_item_id, cooc, rating FROM terms",
)
DOT_PRODUCTS = build_query(
    SCORED_RATINGS_CTE, "SELECT user_id, item_id, dot / 1000 AS dot FROM dots"
)
POSITIVE_SCORES = build_query(
    SCORED_RATINGS_CTE, "SELECT user_id, item_id, raw_score FROM scores"
)
ROUNDED_SCORES = build_query(
    SCORED_RATINGS_CTE, "SELECT user_id, item_id, raw_score, score FROM scores"
)
SCORE_ITEMS = build_query(
    SCORED_RATINGS_CTE, "SELECT user_id, item_id, score FROM scores"
)
SCORES_BY_USER = build_query(
    RATINGS_BASE_CTE,
    EXTERNAL_MATRIX_CTE,
    SCORES_CTE,
    "SELECT user_id, item_id, score FROM scores",
)
USER_ID_BOUND = f"{SCORE_ITEMS} WHERE user_id BETWEEN 0 AND 999"
ITEM_ID_BOUND = f"{SCORE_ITEMS} WHERE item_id BETWEEN 0 AND 19999"

SCORES_WITH_USER_MEAN = build_query(
    SCORED_RATINGS_CTE, "SELECT user_id, item_id, score, mean_rating FROM judged"
)
AT_LEAST_USER_MEAN = f"{SCORES_WITH_USER_MEAN} WHERE recommended"
SELECT_RECOMMENDATIONS = build_query(
    RATINGS_BASE_CTE,
    SCORE_LINES_CTE,
    "SELECT user_id, item_id, score FROM stored_scores JOIN means USING (user_id) WHERE score >= mean_rating",
)
