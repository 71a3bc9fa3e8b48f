"""DuckDB equivalents of the queries in `maintenance`, using full recomputation instead of incremental updates."""

from cotaste.queries.common_sql import (
    CHANGED_RATINGS_CTE,
    COOCCURRENCE_LINES_CTE,
    RATINGS_BASE_CTE,
    HISTORY_LINES_CTE,
    COMPUTED_MATRIX_CTE,
    SCORED_RATINGS_CTE,
    SCORES_CTE,
    VALID_RATINGS_CTE,
    build_query,
)

APPLY_RATING_CHANGES = build_query(CHANGED_RATINGS_CTE, "FROM counted")
UPDATE_MATRIX_AFTER_CHANGES = f"""
SELECT item_id, other_item_id, coalesce(earlier.cooc, 0) AS old_cooc, coalesce(later.cooc, 0) AS new_cooc
FROM ({build_query(RATINGS_BASE_CTE, "FROM counts")}) earlier
FULL JOIN ({build_query(CHANGED_RATINGS_CTE, "FROM counts")}) later USING (item_id, other_item_id)
WHERE old_cooc <> new_cooc"""
REFRESH_RECOMMENDATIONS = f"""
SELECT user_id, item_id, earlier.score AS old_score, later.score AS new_score
FROM ({build_query(SCORED_RATINGS_CTE, "FROM recommendations")}) earlier
FULL JOIN ({build_query(CHANGED_RATINGS_CTE, COMPUTED_MATRIX_CTE, SCORES_CTE, "FROM recommendations")}) later USING (user_id, item_id)
WHERE old_score IS DISTINCT FROM new_score"""
MERGE_HISTORIES_INTO_MATRIX = build_query(
    COOCCURRENCE_LINES_CTE,
    HISTORY_LINES_CTE,
    """SELECT item_id, other_item_id, coalesce(s.cooc, 0) + coalesce(h.cooc, 0) AS cooc,
              CASE WHEN h.cooc IS NULL THEN 'kept' WHEN s.cooc IS NULL THEN 'inserted' ELSE 'updated' END AS status
       FROM supplied s FULL JOIN history_counts h USING (item_id, other_item_id)""",
)
MONTHLY_MATRIX_BACKFILL = build_query(
    VALID_RATINGS_CTE,
    """growth AS (
         SELECT date_trunc('month', greatest(a.utc, b.utc))::DATE AS month_start,
                a.item_id, b.item_id AS other_item_id, count(*) AS added
         FROM dated a JOIN dated b USING (user_id) GROUP BY ALL)""",
    """SELECT *, (sum(added) OVER (PARTITION BY item_id, other_item_id ORDER BY month_start))::BIGINT AS cooc
       FROM growth""",
)
