"""DuckDB equivalents of the exact queries in `similarity`."""

from cotaste.queries.common_sql import RATINGS_BASE_CTE, VALID_RATINGS_CTE, build_query

_OVERLAPS_CTE = f"""{RATINGS_BASE_CTE},
pair_counts AS (
  SELECT c.item_id, other_item_id, shared, own.raters AS a, other.raters AS b, (SELECT count(*) FROM means) AS n
  FROM counts c JOIN raters own ON own.item_id = c.item_id JOIN raters other ON other.item_id = other_item_id
  WHERE c.item_id < other_item_id)"""

ITEM_SIMILARITY_MEASURES = build_query(
    _OVERLAPS_CTE,
    """SELECT item_id, other_item_id, shared, shared / sqrt(a * b) AS cosine,
              shared / (a + b - shared) AS jaccard, shared * n / (a * b) AS lift
       FROM pair_counts""",
)
SIGNIFICANT_ITEM_PAIRS = build_query(
    _OVERLAPS_CTE,
    """quadrants AS (
         SELECT *, unnest([shared, a - shared, b - shared, n - a - b + shared]) AS size,
                unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
         FROM pair_counts WHERE shared * n > a * b)""",
    """SELECT item_id, other_item_id, shared, 2 * sum(size * ln(size / expected)) AS llr
       FROM quadrants WHERE size > 0 GROUP BY ALL HAVING llr >= 10.83""",
)
ADJUSTED_COSINE_PAIRS = build_query(
    RATINGS_BASE_CTE,
    "deviations AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cells)",
    """SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared,
              sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0) AS similarity
       FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING count(*) >= 3""",
)
TIME_DECAYED_COOCCURRENCE = build_query(
    VALID_RATINGS_CTE,
    """aged AS (SELECT *, (max(epoch_us(utc)) OVER () - epoch_us(utc)) / 86400e6 AS age FROM dated),
       faded AS (SELECT user_id, item_id, sum(pow(0.5, age / 180)) AS w FROM aged GROUP BY ALL),
       strengths AS (
         SELECT a.item_id, b.item_id AS other_item_id, sum(a.w * b.w) AS strength
         FROM faded a JOIN faded b USING (user_id) GROUP BY ALL)""",
    "SELECT *, strength / sum(strength) OVER (PARTITION BY item_id) AS weight FROM strengths",
)
SESSION_COOCCURRENCE = build_query(
    VALID_RATINGS_CTE,
    """pauses AS (
         SELECT *, utc - lag(utc, 1, utc) OVER (PARTITION BY user_id ORDER BY utc) > INTERVAL 30 MINUTE AS opens
         FROM dated),
       entries AS (
         SELECT DISTINCT user_id, item_id, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY utc) AS sitting
         FROM pauses)""",
    """SELECT a.item_id, b.item_id AS other_item_id, count(*) AS sessions
       FROM entries a JOIN entries b USING (user_id, sitting) GROUP BY ALL""",
)
NEXT_ITEM_TRANSITIONS = build_query(
    VALID_RATINGS_CTE,
    """steps AS (
         SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY min(utc), item_id) AS next_item_id
         FROM dated GROUP BY user_id, item_id),
       tallies AS (SELECT *, count(*) AS transitions FROM steps WHERE next_item_id IS NOT NULL GROUP BY ALL)""",
    "SELECT *, transitions / sum(transitions) OVER (PARTITION BY item_id) AS probability FROM tallies",
)
ASSOCIATION_RULES = build_query(
    RATINGS_BASE_CTE,
    """triples AS (
         SELECT a.item_id AS first_item_id, b.item_id AS second_item_id, c.item_id AS then_item_id,
                count(*) AS support
         FROM cells a JOIN cells b USING (user_id) JOIN cells c USING (user_id)
         WHERE a.item_id < b.item_id AND c.item_id NOT IN (a.item_id, b.item_id) GROUP BY ALL)""",
    """SELECT triples.*, support / shared AS confidence
       FROM triples JOIN counts ON item_id = first_item_id AND other_item_id = second_item_id
       WHERE support >= 20 AND 2 * support >= shared""",
)
APPROX_HEAVY_PAIRS = build_query(
    _OVERLAPS_CTE,
    "SELECT item_id, other_item_id, shared FROM pair_counts QUALIFY shared * 5000 >= sum(shared) OVER ()",
)
