"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These are brute-force implementations using integer arithmetic, which is exact for ratings with up to three
decimal places. CTEs that take input read it from `counted` (user_id, item_id, rating).
"""


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_bigint_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({_trim_sql(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _parse_double_sql(expr: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"try_cast(regexp_extract({_trim_sql(expr)}, '{pattern}') AS DOUBLE)"


def _split_tab_fields_sql(table: str) -> str:
    return f"(SELECT *, split({_trim_sql('line')}, chr(9)) AS f, split(f[1], ':') AS k FROM {table})"


RATING_LINES_CTE = f"""
parsed_ratings AS (
  SELECT *, {_parse_bigint_sql("f[1]")} AS user_id, {_parse_bigint_sql("f[2]")} AS item_id, {_parse_double_sql("f[3]")} AS rating,
         coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating), false) AS well_formed
  FROM (SELECT *, split(line, ',') AS f FROM rating_lines))"""

HISTORY_LINES_CTE = rf"""
parsed_histories AS (
  SELECT *, {_parse_bigint_sql("f[1]")} AS user_id,
         [{_parse_bigint_sql("entry")} FOR entry IN split(regexp_replace(f[2], '[,\x00-\x20]+$', ''), ',')] AS items,
         coalesce(user_id IS NOT NULL AND list_count(items) = len(items), false) AS well_formed
  FROM {_split_tab_fields_sql("history_lines")}),
history_entries AS (SELECT line_id, user_id, unnest(items) AS item_id FROM parsed_histories WHERE well_formed),
history_counts AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cooc
  FROM history_entries a JOIN history_entries b USING (line_id) GROUP BY ALL)"""

COOCCURRENCE_LINES_CTE = f"""
parsed_matrix AS (
  SELECT *, {_parse_bigint_sql("k[1]")} AS item_id, {_parse_bigint_sql("k[2]")} AS other_item_id, {_parse_bigint_sql("f[2]")} AS cooc,
         item_id IS NOT NULL AND other_item_id IS NOT NULL AND cooc IS NOT NULL AS well_formed
  FROM {_split_tab_fields_sql("cooccurrence_lines")}),
supplied AS (
  SELECT item_id, other_item_id, max(cooc) AS cooc, count(*) AS copies,
         (sum(sum(cooc)) OVER (PARTITION BY item_id))::BIGINT AS row_total
  FROM parsed_matrix WHERE well_formed GROUP BY item_id, other_item_id)"""

SCORE_LINES_CTE = f"""
parsed_scores AS (
  SELECT *, {_parse_bigint_sql("k[1]")} AS user_id, {_parse_bigint_sql("k[2]")} AS item_id, {_parse_double_sql("f[2]")} AS score,
         coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score), false) AS well_formed
  FROM {_split_tab_fields_sql("score_lines")}),
stored_scores AS (
  SELECT user_id, item_id, max(score) AS score, count(*) AS copies
  FROM parsed_scores WHERE well_formed GROUP BY ALL)"""

VALID_RATINGS_CTE = """
valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)),
dated AS (SELECT *, make_timestamp(epoch_us(rated_at)) AS utc FROM valid WHERE rated_at IS NOT NULL)"""

CELLS_CTE = """
cells AS (
  SELECT user_id, item_id, max(rating) AS rating, count(*) AS copies,
         round(max(rating) * 1000)::HUGEINT AS thousandths
  FROM counted GROUP BY ALL),
means AS (
  SELECT user_id, count(*) AS rating_rows, count(DISTINCT item_id) AS item_count,
         sum(round(rating * 1000)::HUGEINT) AS total, total / (item_count * 1000) AS mean_rating
  FROM counted GROUP BY user_id),
raters AS (SELECT item_id, count(*) AS raters FROM cells GROUP BY ALL),
counts AS (
  SELECT a.item_id, b.item_id AS other_item_id, sum(a.copies * b.copies)::BIGINT AS cooc, count(*) AS shared
  FROM cells a JOIN cells b USING (user_id) GROUP BY ALL)"""

RATINGS_BASE_CTE = f"{VALID_RATINGS_CTE}, counted AS (SELECT * FROM valid), {CELLS_CTE}"
RATING_LINES_BASE_CTE = f"{RATING_LINES_CTE}, counted AS (SELECT * FROM parsed_ratings WHERE well_formed), {CELLS_CTE}"
TRAINING_BASE_CTE = f"""{VALID_RATINGS_CTE},
counted AS (SELECT * FROM dated WHERE utc < TIMESTAMP '2024-10-01'),
test AS (
  SELECT user_id, item_id, max(rating) AS rating FROM dated
  GROUP BY ALL HAVING min(utc) >= TIMESTAMP '2024-10-01'), {CELLS_CTE}"""

COMPUTED_MATRIX_CTE = """
matrix AS (SELECT *, (sum(cooc) OVER (PARTITION BY item_id))::BIGINT AS row_total FROM counts)"""
EXTERNAL_MATRIX_CTE = f"{COOCCURRENCE_LINES_CTE}, matrix AS (SELECT * FROM supplied)"


def build_pruned_matrix_cte(cell_limit: int) -> str:
    """Build a `matrix` CTE that keeps the top `cell_limit` cells of each row by co-occurrence count."""
    return f"""
matrix AS (
  SELECT *, (sum(cooc) OVER (PARTITION BY item_id))::BIGINT AS row_total
  FROM (FROM counts QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY cooc DESC, other_item_id)
                            <= {cell_limit}))"""


SCORES_CTE = """
terms AS (
  SELECT c.user_id, m.item_id, m.other_item_id, m.cooc, m.row_total, c.rating, m.cooc * c.thousandths AS term
  FROM matrix m JOIN cells c ON c.item_id = m.other_item_id),
dots AS (SELECT user_id, item_id, row_total, sum(term) AS dot FROM terms GROUP BY ALL),
scores AS (
  SELECT user_id, item_id, dot / (row_total * 1000::HUGEINT) AS raw_score,
         abs(row_total) * 10::HUGEINT AS unit, abs(dot) // unit AS below,
         below + (2 * (abs(dot) % unit) + below % 2 > unit)::INT AS hundredths, hundredths / 100 AS score
  FROM dots WHERE sign(dot) * sign(row_total) > 0),
unseen AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank
  FROM scores ANTI JOIN cells USING (user_id, item_id)),
judged AS (SELECT *, hundredths * 10 * item_count >= total AS recommended FROM scores JOIN means USING (user_id)),
recommendations AS (SELECT user_id, item_id, score FROM judged WHERE recommended)"""

SCORED_RATINGS_CTE = f"{RATINGS_BASE_CTE}, {COMPUTED_MATRIX_CTE}, {SCORES_CTE}"
SCORED_RATING_LINES_CTE = (
    f"{RATING_LINES_BASE_CTE}, {COMPUTED_MATRIX_CTE}, {SCORES_CTE}"
)
SCORED_TRAINING_CTE = f"{TRAINING_BASE_CTE}, {COMPUTED_MATRIX_CTE}, {SCORES_CTE}"

CHANGED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
winners AS (
  FROM rating_changes
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (kind = 'delete' OR kind = 'set' AND isfinite(rating))
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1),
counted AS (
  SELECT user_id, item_id, rating FROM valid ANTI JOIN winners USING (user_id, item_id)
  UNION ALL SELECT user_id, item_id, rating FROM winners WHERE kind = 'set'), {CELLS_CTE}"""
