"""DuckDB statements that compute the final output tables of the queries in `streams`."""

from cotaste.queries.common_sql import (
    CHANGED_RATINGS_CTE,
    RATING_LINES_BASE_CTE,
    RATINGS_BASE_CTE,
    SCORED_RATINGS_CTE,
    SCORES_CTE,
    EXTERNAL_MATRIX_CTE,
    VALID_RATINGS_CTE,
    build_query,
)

STREAM_RATING_INGEST = build_query(
    RATING_LINES_BASE_CTE,
    "SELECT line_id, file_name, user_id, item_id, rating FROM counted",
)
STREAM_DROP_REDELIVERIES = build_query(
    VALID_RATINGS_CTE, "SELECT DISTINCT user_id, item_id, rating, rated_at FROM valid"
)
STREAM_USER_PROFILES = build_query(
    RATINGS_BASE_CTE,
    """SELECT user_id, rating_rows, string_agg(item_id::VARCHAR, ',' ORDER BY item_id) AS items, mean_rating
       FROM means JOIN cells USING (user_id) GROUP BY ALL""",
)
STREAM_COOCCURRENCE = build_query(
    RATINGS_BASE_CTE, "SELECT item_id, other_item_id, cooc FROM counts"
)
STREAM_RECOMMENDATIONS = build_query(SCORED_RATINGS_CTE, "FROM recommendations")
STREAM_STORED_MATRIX_RECOMMENDATIONS = build_query(
    RATING_LINES_BASE_CTE, EXTERNAL_MATRIX_CTE, SCORES_CTE, "FROM recommendations"
)
STREAM_RATING_CHANGES = build_query(
    CHANGED_RATINGS_CTE, "SELECT user_id, item_id, rating FROM cells"
)
STREAM_TRENDING_ITEMS = build_query(
    VALID_RATINGS_CTE,
    """in_time AS (
         SELECT user_id, item_id, utc::DATE - unnest(range(7))::INT AS window_start
         FROM dated WHERE epoch_us(received_at) - epoch_us(rated_at) <= 168 * 3600e6),
       tallies AS (SELECT window_start, item_id, count(DISTINCT user_id) AS raters FROM in_time GROUP BY ALL)""",
    """SELECT window_start,
              (row_number() OVER (PARTITION BY window_start ORDER BY raters DESC, item_id))::INT AS rank,
              item_id, raters
       FROM tallies QUALIFY rank <= 10""",
)
