"""DuckDB reference SQL for the queries in `files`."""

from cotaste.queries.common_sql import (
    COOCCURRENCE_LINES_CTE,
    RATING_LINES_BASE_CTE,
    RATINGS_BASE_CTE,
    HISTORY_LINES_CTE,
    RATING_LINES_CTE,
    SCORE_LINES_CTE,
    SCORED_RATING_LINES_CTE,
    SCORED_RATINGS_CTE,
    SCORES_CTE,
    EXTERNAL_MATRIX_CTE,
    build_query,
)

_HISTORY_LINE_EXPR = "concat(user_id, chr(9), string_agg(item_id::VARCHAR, ',' ORDER BY item_id)) AS line"
_COOCCURRENCE_LINE_EXPR = "concat(item_id, ':', other_item_id, chr(9), cooc) AS line"
_SCORE_LINE_EXPR = (
    "concat(user_id, ':', item_id, chr(9), ltrim(printf('%.2f', score), '0')) AS line"
)
_RECOMMENDATION_LINE_EXPR = "concat(user_id, chr(9), item_id, ':', score) AS line"

RECOMMEND_FROM_FILES = build_query(
    SCORED_RATING_LINES_CTE,
    f"SELECT *, {_RECOMMENDATION_LINE_EXPR} FROM recommendations",
)
STAGED_RUN = build_query(
    SCORED_RATING_LINES_CTE,
    """SELECT stage, line_count, coalesce(total, 0)::BIGINT AS total FROM (
         SELECT 'histories' AS stage, count(*) AS line_count, sum(rating_rows) AS total FROM means
         UNION ALL SELECT 'cooccurrence', count(*), sum(cooc) FROM counts
         UNION ALL SELECT 'scores', count(*), sum(hundredths) FROM scores
         UNION ALL SELECT 'recommendations', count(*), sum(hundredths) FROM judged WHERE recommended)""",
)

HISTORIES_JOB = build_query(
    RATING_LINES_BASE_CTE,
    f"SELECT user_id, {_HISTORY_LINE_EXPR} FROM counted GROUP BY user_id",
)
COOCCURRENCE_JOB = build_query(
    HISTORY_LINES_CTE, f"SELECT *, {_COOCCURRENCE_LINE_EXPR} FROM history_counts"
)
SCORING_JOB = build_query(
    RATING_LINES_BASE_CTE,
    EXTERNAL_MATRIX_CTE,
    SCORES_CTE,
    f"SELECT user_id, item_id, score, {_SCORE_LINE_EXPR} FROM scores",
)
SELECTION_JOB = build_query(
    RATING_LINES_BASE_CTE,
    SCORE_LINES_CTE,
    f"""SELECT user_id, item_id, score, {_RECOMMENDATION_LINE_EXPR}
        FROM stored_scores JOIN means USING (user_id) WHERE score >= mean_rating""",
)

LOAD_RATING_FILES = build_query(
    RATING_LINES_BASE_CTE, "SELECT file_name, user_id, item_id, rating FROM counted"
)
LOAD_HISTORY_FILES = build_query(
    HISTORY_LINES_CTE,
    "SELECT user_id, item_id, count(*) AS entries FROM history_entries GROUP BY ALL",
)
LOAD_COOCCURRENCE_FILES = build_query(
    COOCCURRENCE_LINES_CTE,
    "SELECT item_id, other_item_id, cooc, row_total, cooc / nullif(row_total, 0) AS weight FROM supplied",
)
LOAD_SCORE_FILES = build_query(SCORE_LINES_CTE, "FROM stored_scores")

KEY_ORDERED_EXPORT = build_query(
    RATINGS_BASE_CTE,
    f"""SELECT row_number() OVER (ORDER BY concat(item_id, ':', other_item_id)) AS position, {_COOCCURRENCE_LINE_EXPR}
        FROM counts""",
)
KEY_ORDERED_OUTPUT = build_query(
    RATINGS_BASE_CTE,
    f"SELECT row_number() OVER (ORDER BY user_id) AS position, {_HISTORY_LINE_EXPR} FROM counted GROUP BY user_id",
)

RATINGS_TEXT_SCAN = build_query(
    RATING_LINES_BASE_CTE, "SELECT user_id, item_id, rating FROM counted"
)
HISTORIES_TEXT_SCAN = build_query(
    HISTORY_LINES_CTE, "SELECT user_id, items FROM parsed_histories WHERE well_formed"
)
COOCCURRENCE_TEXT_SCAN = build_query(
    COOCCURRENCE_LINES_CTE,
    "SELECT item_id, other_item_id, cooc FROM parsed_matrix WHERE well_formed",
)
SCORES_TEXT_SCAN = build_query(
    SCORE_LINES_CTE,
    "SELECT user_id, item_id, score FROM parsed_scores WHERE well_formed",
)

HISTORIES_TEXT_SINK = build_query(
    RATINGS_BASE_CTE, f"SELECT {_HISTORY_LINE_EXPR} FROM counted GROUP BY user_id"
)
COOCCURRENCE_TEXT_SINK = build_query(
    RATINGS_BASE_CTE, f"SELECT {_COOCCURRENCE_LINE_EXPR} FROM counts"
)
SCORES_TEXT_SINK = build_query(
    SCORED_RATINGS_CTE, f"SELECT {_SCORE_LINE_EXPR} FROM scores"
)
RECOMMENDATIONS_TEXT_SINK = build_query(
    SCORED_RATINGS_CTE, f"SELECT {_RECOMMENDATION_LINE_EXPR} FROM recommendations"
)

MALFORMED_LINES_WITHOUT_REASON = build_query(
    RATING_LINES_CTE,
    HISTORY_LINES_CTE,
    COOCCURRENCE_LINES_CTE,
    SCORE_LINES_CTE,
    """SELECT dataset, line_id, file_name, line FROM (
         SELECT 'rating_lines' AS dataset, * FROM parsed_ratings
         UNION ALL BY NAME SELECT 'history_lines' AS dataset, * FROM parsed_histories
         UNION ALL BY NAME SELECT 'cooccurrence_lines' AS dataset, * FROM parsed_matrix
         UNION ALL BY NAME SELECT 'score_lines' AS dataset, * FROM parsed_scores)
       WHERE NOT well_formed""",
)
