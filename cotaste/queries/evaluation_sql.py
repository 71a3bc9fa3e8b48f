"""DuckDB reference SQL for the queries in `evaluation` that have exact results."""

from cotaste.queries.common_sql import (
    COOCCURRENCE_LINES_CTE,
    RATINGS_BASE_CTE,
    TRAINING_BASE_CTE,
    SCORED_RATINGS_CTE,
    SCORED_TRAINING_CTE,
    SCORES_CTE,
    VALID_RATINGS_CTE,
    build_pruned_matrix_cte,
    build_query,
)


def _build_hits_query(cell_limit: int) -> str:
    return build_query(
        TRAINING_BASE_CTE,
        build_pruned_matrix_cte(cell_limit),
        SCORES_CTE,
        f"""SELECT {cell_limit} AS cell_limit, count(*) AS listed, count(rating) AS hits
            FROM unseen LEFT JOIN test USING (user_id, item_id) WHERE rank <= 10""",
    )


HOLDOUT_RATING_ERROR = build_query(
    SCORED_TRAINING_CTE,
    """errors AS (
         SELECT unnest(['score', 'user_mean']) AS method, unnest([score, mean_rating]) - rating AS miss
         FROM test JOIN judged USING (user_id, item_id)
         UNION ALL SELECT unnest(['score', 'user_mean']), NULL)""",
    """SELECT method, count(miss) AS pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
       FROM errors GROUP BY ALL""",
)
HOLDOUT_RANKING_QUALITY = build_query(
    SCORED_TRAINING_CTE,
    """found AS (
         SELECT user_id, count(*) AS relevant, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
         FROM test LEFT JOIN (FROM unseen WHERE rank <= 10) USING (user_id, item_id) GROUP BY ALL)""",
    """SELECT user_id, relevant, hits,
              gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, relevant))]) AS ndcg
       FROM found""",
)
NEIGHBOUR_LIMIT_TUNING = " UNION ALL ".join(
    f"({_build_hits_query(limit)})" for limit in (5, 10, 20, 50)
)
SCORE_CALIBRATION = build_query(
    SCORED_TRAINING_CTE,
    """points AS (SELECT score AS x, mean_rating AS z, rating AS y FROM test JOIN judged USING (user_id, item_id)),
       residuals AS (
         SELECT *, x - z * regr_slope(x, z) OVER () AS x_alone, z - x * regr_slope(z, x) OVER () AS z_alone
         FROM points),
       fit AS (
         SELECT count(*) AS pairs, regr_slope(y, x_alone) AS a, regr_slope(y, z_alone) AS b,
                avg(y) - a * avg(x) - b * avg(z) AS c, abs(corr(x, z)) < 1 - 1e-12 AS is_unique
         FROM residuals)""",
    """SELECT pairs, if(is_unique, c, NULL) AS intercept, if(is_unique, a, NULL) AS score_weight,
              if(is_unique, b, NULL) AS mean_weight
       FROM fit""",
)
THRESHOLD_SWEEP = build_query(
    SCORED_RATINGS_CTE,
    "marked AS (SELECT judged.*, copies IS NULL AS is_new FROM judged LEFT JOIN cells USING (user_id, item_id))",
    """SELECT threshold_pct, count(score) AS recommendations, count(*) FILTER (is_new) AS unseen,
              count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count
       FROM (SELECT unnest([25, 50, 75, 100]) AS threshold_pct)
       LEFT JOIN marked ON hundredths * 1000 * item_count >= threshold_pct * total GROUP BY ALL""",
)
CATALOGUE_EXPOSURE = build_query(
    SCORED_RATINGS_CTE,
    """SELECT item_id, coalesce(max(raters.raters), 0) AS raters, count(score) AS scored_users,
              count(*) FILTER (recommended) AS recommended_users
       FROM movies LEFT JOIN raters USING (item_id) LEFT JOIN judged USING (item_id) GROUP BY item_id""",
)
HISTORY_LENGTH_PROFILE = build_query(
    RATINGS_BASE_CTE,
    """classes AS (
         SELECT pow(2, floor(log2(rating_rows)))::BIGINT AS min_length, count(*) AS user_count,
                sum(means.rating_rows)::BIGINT AS rating_rows,
                sum(means.rating_rows * means.rating_rows)::BIGINT AS pairs
         FROM means GROUP BY 1)""",
    "SELECT *, pairs / sum(pairs) OVER () AS pair_share FROM classes",
)
DOMINANT_RATERS = build_query(
    RATINGS_BASE_CTE,
    """SELECT item_id, user_id, copies * rating_rows AS contribution,
              contribution / sum(contribution) OVER (PARTITION BY item_id) AS share
       FROM cells JOIN means USING (user_id)
       QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY contribution DESC, user_id) = 1""",
)
NEIGHBOUR_DRIFT = build_query(
    VALID_RATINGS_CTE,
    """closest AS (
         SELECT a.item_id, year(a.utc)::INT AS rated_year, b.item_id AS neighbour
         FROM dated a JOIN dated b
           ON a.user_id = b.user_id AND year(a.utc) = year(b.utc) AND a.item_id <> b.item_id
         GROUP BY 1, 2, 3
         QUALIFY row_number() OVER (PARTITION BY a.item_id, rated_year ORDER BY count(*) DESC, neighbour) <= 10),
       lists AS (SELECT item_id, rated_year, list(neighbour) AS members FROM closest GROUP BY ALL)""",
    """SELECT a.item_id, a.rated_year, len(list_intersect(a.members, b.members)) AS kept,
              kept / (len(a.members) + len(b.members) - kept) AS overlap
       FROM lists a JOIN lists b ON a.item_id = b.item_id AND a.rated_year = b.rated_year + 1""",
)
STORED_MATRIX_AUDIT = build_query(
    COOCCURRENCE_LINES_CTE,
    """compared AS (
         SELECT a.*, b.cooc AS mirror
         FROM supplied a LEFT JOIN supplied b ON a.item_id = b.other_item_id AND a.other_item_id = b.item_id)""",
    """SELECT item_id, other_item_id, 'repeated' AS problem FROM compared WHERE copies > 1
       UNION ALL SELECT item_id, other_item_id, 'not_positive' FROM compared WHERE cooc <= 0
       UNION ALL SELECT item_id, other_item_id, 'no_mirror' FROM compared WHERE mirror IS NULL
       UNION ALL SELECT item_id, other_item_id, 'unequal_mirror' FROM compared WHERE mirror <> cooc
       UNION ALL SELECT item_id, item_id, 'no_diagonal' FROM compared
                 GROUP BY item_id HAVING NOT bool_or(item_id = other_item_id)""",
)

POINT_IN_TIME_REPLAY = build_query(
    VALID_RATINGS_CTE,
    """
arrived AS (SELECT user_id, item_id, rating, make_timestamp(epoch_us(received_at))::DATE AS day FROM valid),
daily AS (SELECT user_id, item_id, day, max(rating) AS rating, count(*) AS copies FROM arrived GROUP BY ALL),
firsts AS (SELECT user_id, item_id, min(day) AS first_day, arg_min(rating, day) AS rating FROM daily GROUP BY ALL),
growth AS (
  SELECT a.item_id, b.item_id AS other_item_id, greatest(a.day, b.day) AS day, sum(a.copies * b.copies) AS added
  FROM daily a JOIN daily b USING (user_id) GROUP BY ALL),
known AS (
  SELECT f.user_id, f.item_id, f.first_day, d.item_id AS other_item_id,
         round(max(d.rating) * 1000)::HUGEINT AS thousandths
  FROM firsts f JOIN daily d ON d.user_id = f.user_id AND d.day < f.first_day GROUP BY ALL),
dots AS (
  SELECT user_id, item_id, sum(added * thousandths) AS dot
  FROM known JOIN growth USING (item_id, other_item_id) WHERE day < first_day GROUP BY ALL HAVING dot > 0),
totals AS (
  SELECT item_id, first_day, sum(added) * 10 AS unit
  FROM (SELECT DISTINCT item_id, first_day FROM firsts)
  JOIN (SELECT item_id, day, sum(added) AS added FROM growth GROUP BY ALL) USING (item_id)
  WHERE day < first_day GROUP BY ALL)""",
    """SELECT user_id, item_id, first_day, rating,
              (dot // unit + (2 * (dot % unit) + (dot // unit) % 2 > unit)::INT) / 100 AS score
       FROM firsts LEFT JOIN dots USING (user_id, item_id) LEFT JOIN totals USING (item_id, first_day)""",
)
