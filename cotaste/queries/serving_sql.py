"""DuckDB equivalents of the queries in `serving`."""

from cotaste.queries.common_sql import (
    CELLS_CTE,
    COOCCURRENCE_LINES_CTE,
    RATINGS_BASE_CTE,
    HISTORY_LINES_CTE,
    COMPUTED_MATRIX_CTE,
    SCORE_LINES_CTE,
    SCORED_RATING_LINES_CTE,
    SCORED_RATINGS_CTE,
    SCORES_CTE,
    VALID_RATINGS_CTE,
    build_pruned_matrix_cte,
    build_query,
)

TOP_UNSEEN_ITEMS = build_query(
    SCORED_RATINGS_CTE,
    "SELECT user_id, rank, item_id, score FROM unseen WHERE rank <= 10",
)
UNSEEN_RECOMMENDATIONS = build_query(
    SCORED_RATINGS_CTE, "FROM recommendations ANTI JOIN cells USING (user_id, item_id)"
)
RECOMMENDATION_REASONS = build_query(
    SCORED_RATINGS_CTE,
    """SELECT user_id, item_id,
              (row_number() OVER (PARTITION BY user_id, item_id ORDER BY term DESC, other_item_id))::INT AS rank,
              other_item_id AS reason_item_id, cooc * rating / row_total AS contribution
       FROM terms SEMI JOIN recommendations USING (user_id, item_id) QUALIFY rank <= 3""",
)
RECOMMENDATION_LISTS = build_query(
    SCORED_RATINGS_CTE,
    """SELECT user_id, count(*) AS item_count,
              string_agg(item_id::VARCHAR, ',' ORDER BY score DESC, item_id) AS items,
              first(title ORDER BY score DESC, item_id) AS top_title
       FROM recommendations JOIN movies USING (item_id) WHERE available GROUP BY user_id""",
)
POPULAR_FALLBACK_LISTS = build_query(
    SCORED_RATINGS_CTE,
    """taken AS (SELECT user_id, item_id FROM cells UNION SELECT user_id, item_id FROM recommendations),
       chart AS (SELECT *, row_number() OVER (ORDER BY raters DESC, item_id) AS place FROM raters),
       looks AS (
         SELECT user_id, unnest(generate_series(1, 10 + count(item_id))) AS place
         FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL) LEFT JOIN taken USING (user_id)
         GROUP BY user_id),
       offers AS (
         SELECT user_id, item_id, 'personal' AS origin, score AS merit FROM recommendations
         UNION ALL
         SELECT user_id, item_id, 'popular', raters
         FROM looks JOIN chart USING (place) ANTI JOIN taken USING (user_id, item_id))""",
    """SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY origin, merit DESC, item_id))::INT AS rank,
              item_id, origin
       FROM offers QUALIFY rank <= 10""",
)
ITEM_AUDIENCES = build_query(
    SCORED_RATINGS_CTE,
    """SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id))::INT AS rank,
              user_id, score
       FROM scores ANTI JOIN cells USING (user_id, item_id) QUALIFY rank <= 20""",
)
ALSO_RATED_ITEMS = build_query(
    SCORED_RATINGS_CTE,
    """SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY cooc DESC, other_item_id))::INT AS rank,
              other_item_id, cooc, cooc / row_total AS weight
       FROM matrix WHERE item_id <> other_item_id QUALIFY rank <= 10""",
)
HISTORY_SUGGESTIONS = build_query(
    HISTORY_LINES_CTE,
    COOCCURRENCE_LINES_CTE,
    """watched AS (SELECT DISTINCT user_id, item_id FROM history_entries),
       dots AS (
         SELECT user_id, m.item_id, row_total, sum(cooc) AS dot
         FROM supplied m JOIN watched w ON w.item_id = m.other_item_id GROUP BY ALL)""",
    """SELECT user_id,
              (row_number() OVER (PARTITION BY user_id
                                  ORDER BY dot * (1::HUGEINT << 80) // row_total DESC, item_id))::INT AS rank,
              item_id, dot / row_total AS affinity
       FROM dots ANTI JOIN watched USING (user_id, item_id)
       WHERE sign(dot) * sign(row_total) > 0 QUALIFY rank <= 10""",
)
TOP_GENRES = build_query(
    VALID_RATINGS_CTE,
    """counted AS (
         SELECT user_id, genre AS item_id, max(rating) AS rating
         FROM valid JOIN (SELECT item_id, unnest(genres) AS genre FROM movies) USING (item_id)
         WHERE genre IS NOT NULL GROUP BY user_id, genre)""",
    CELLS_CTE,
    COMPUTED_MATRIX_CTE,
    SCORES_CTE,
    """SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank,
              item_id AS genre, score
       FROM scores QUALIFY rank <= 3""",
)
RESCORE_STORED_CANDIDATES = build_query(
    SCORED_RATING_LINES_CTE,
    SCORE_LINES_CTE,
    """SELECT user_id, item_id, stored_scores.score AS stored_score, scores.score
       FROM stored_scores LEFT JOIN scores USING (user_id, item_id)""",
)
PRUNED_MATRIX_SCORES = build_query(
    RATINGS_BASE_CTE,
    build_pruned_matrix_cte(20),
    SCORES_CTE,
    "SELECT user_id, item_id, score FROM scores",
)
WEIGHTED_AVERAGE_PREDICTIONS = build_query(
    SCORED_RATINGS_CTE,
    """SELECT user_id, item_id, count(*) AS support, sum(term) / (1000 * sum(cooc)) AS prediction
       FROM terms ANTI JOIN cells USING (user_id, item_id) GROUP BY ALL""",
)
