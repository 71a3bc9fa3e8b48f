"""Credential detection and redaction: a broad regex finds candidates and a random forest filters false positives.

A *finding* is (path, before, candidate, after): a potential secret, its surrounding text and its source path.
The model is trained on findings labelled with a `secret` column. The scan uses only DataFrame functions and runs
in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once, let
from cotaste.llm.forest import RandomForest
from cotaste.llm.rows import wrap_input_row, unwrap_input_row
from cotaste.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[SECRET]"
_CONTEXT_CHARS = 40

# Candidates are values of at least eight characters assigned with `=` or `:`, up to whitespace or the closing quote,
# and long runs of key characters that contain a digit or start with a provider prefix.
_PROVIDER_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|eyJ)"
)
_KEY_TOKEN_PATTERN = rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?=[A-Za-z_+/-]*+\d|{_PROVIDER_PREFIX_PATTERN})[\w+/-]++={{0,2}}+(?![\w+/-])"
# A value must not consume a URL, provider key or named credential, because those are scored separately.
_CREDENTIAL_NAME_PATTERN = r"""[\w-]{0,40}?(?i:pass|pwd|secret|token|key|auth|bearer|credential)[\w-]{0,20}+["']?[=:](?!=)"""
_NESTED_CANDIDATE_PATTERN = (
    rf"://|[^\w+/-](?:{_PROVIDER_PREFIX_PATTERN}|{_CREDENTIAL_NAME_PATTERN})"
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:(?!{_NESTED_CANDIDATE_PATTERN})(?:\\\S|[^\s{quote}])){{8,}}+(?={quote})"
    for quote in "\"'"
)
# The password in `user:password@host` ends before the host.
_URL_PASSWORD_PATTERN = (
    r"""(?<=:)[^\s"':]{8,}(?=@[\w-]++[.:/]\w)|(?<=://[^\s/:]{0,64}:)[^\s"'/]{8,}(?=@)"""
)
# An unquoted value also ends at closing punctuation, a tag or the next field in a list.
_VALUE_END_PATTERN = r"""[.,;:)\]}>`]{1,8}+(?![^\s"'<])|\B["']|["']\B|</|<\w{1,8}/?>|[&;,][\w.-]{1,40}+="""
_UNQUOTED_VALUE_PATTERN = (
    rf"(?:(?!{_NESTED_CANDIDATE_PATTERN}|{_VALUE_END_PATTERN})\S){{8,}}+"
)
_ASSIGNED_VALUE_PATTERN = rf"""(?<=[=:]|[=:][ "']|[=:] ["'])(?![\s=:]|//|{_CREDENTIAL_NAME_PATTERN})(?:{_QUOTED_VALUE_PATTERN}|{_URL_PASSWORD_PATTERN}|{_UNQUOTED_VALUE_PATTERN})"""
_CANDIDATE_PATTERN = rf"(?:{_ASSIGNED_VALUE_PATTERN}|{_KEY_TOKEN_PATTERN})"

# Keywords that indicate a credential, a non-secret opaque value or a placeholder.
_SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
)
_IDENTIFIER_WORDS = (
    "sha",
    "md5",
    "hash",
    "checksum",
    "digest",
    "commit",
    "revision",
    "id",
    "etag",
    "version",
    "base64",
)
_PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "placeholder",
    "changeme",
    "your",
    "xxxx",
    "todo",
)
# Path substrings that suggest dummy or real credentials, respectively.
_NON_PRODUCTION_PATH_WORDS = (
    "test",
    "fixture",
    "mock",
    "example",
    "sample",
    "doc",
    "readme",
    "lock",
)
_PRODUCTION_PATH_WORDS = (
    "conf",
    "env",
    "settings",
    "secret",
    "credential",
    "deploy",
    "prod",
)
# Common words in identifiers and placeholders, used for the dictionary coverage feature.
_DICTIONARY = """
    access account admin api app application base buffer build cache change class client code config connection
    content context create data database default describe development document element error event example factory
    field file format function get group handler header here http image index input insert item key line list local
    manager message method model module name network node number object output page parse password path please
    production project property replace request resource response result sample secret server service session set
    source state storage stream string system table test text this time token type update user util value version
    view window with your
""".split()


def features(finding: Column) -> Column:
    """Build the integer feature vector for a (path, before, candidate, after) struct, treating nulls as empty."""
    path, before, candidate, after = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("path", "before", "candidate", "after")
    )
    length = F.greatest(F.length(candidate), F.lit(1))

    def scale_by_length(char_count: Column) -> Column:
        return char_count * 20 / length

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern))

    def is_preceded_by(words: Sequence[str]) -> Column:
        return before.rlike(rf"{_build_alternation(words)}[\d\W_]*\z")

    feature_columns = [
        F.least(length, F.lit(100)),
        # Character features: transitions between lowercase, uppercase and digits, and character composition.
        scale_by_length(count_matches(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)")),
        scale_by_length(count_matches(r"(.)(?=\1)")),
        scale_by_length(count_matches(r"\d")),
        scale_by_length(count_matches(r"[A-Z]")),
        scale_by_length(count_matches(r"[-_./]")),
        candidate.rlike(f"^{_PROVIDER_PREFIX_PATTERN}"),
        # Dictionary coverage.
        scale_by_length(
            length
            - F.length(F.regexp_replace(candidate, _build_alternation(_DICTIONARY), ""))
        ),
        # Path features.
        path.rlike(_build_alternation(_NON_PRODUCTION_PATH_WORDS)),
        path.rlike(_build_alternation(_PRODUCTION_PATH_WORDS)),
        # Context features.
        is_preceded_by(_SECRET_WORDS),
        is_preceded_by(_IDENTIFIER_WORDS),
        F.concat_ws(" ", before, candidate, after).rlike(
            _build_alternation(_PLACEHOLDER_WORDS) + r"(?!\.[a-z])"
        ),
        before.rlike(r"""[=:] ?["']?\z"""),
        after.startswith("@"),
    ]
    return F.array(*[column.cast("int") for column in feature_columns])


def train(findings_df: DataFrame) -> RandomForest:
    """Train a random forest on all (path, before, candidate, after, secret boolean) rows, ignoring null labels."""
    finding = F.struct("path", "before", "candidate", "after")
    return RandomForest.fit(
        findings_df.select(
            features(finding).alias("features"), F.col("secret").alias("label")
        )
    )


def redact_secrets(
    docs_df: DataFrame,
    forest: RandomForest,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each secret in `text` with `REDACTION_PLACEHOLDER`. `path_column` holds the document's source path.

    Adds or overwrites `n_candidates` and `n_secrets` and preserves other columns. Rows are scanned independently,
    so IDs may be null or duplicated. Null text stays null and has no candidates, a null path is treated as empty,
    and empty input returns no rows.
    """

    def redact_segment(segment: Column) -> Column:
        return F.concat_ws(
            "",
            segment.gap,
            F.when(segment.score >= min_score, REDACTION_PLACEHOLDER).otherwise(
                segment.finding.candidate
            ),
        )

    scanned_df = wrap_input_row(
        docs_df,
        evaluate_once(
            _split_and_score(F.col("text"), F.col(path_column), forest)
        ).alias("parts"),
    )
    return unwrap_input_row(
        scanned_df,
        text=F.coalesce(
            F.array_join(F.transform("parts", redact_segment), ""), "row.text"
        ),
        n_candidates=F.zeroifnull(F.array_size("parts") - 1).cast("bigint"),
        n_secrets=F.zeroifnull(
            F.array_size(F.filter("parts", lambda segment: segment.score >= min_score))
        ).cast("bigint"),
    )


def list_findings(
    docs_df: DataFrame, forest: RandomForest, path_column: str = "source"
) -> DataFrame:
    """Return (doc_id, path, before, candidate, after, score, start) per candidate, for review and labelling.

    `start` is a zero-based code point offset. The output contains unredacted secrets, so protect it like the input.
    """
    indexed_df = docs_df.select(
        "doc_id",
        "text",
        F.col(path_column).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    segments = F.posexplode(
        _split_and_score(F.col("text"), F.col("path"), forest)
    ).alias("place", "part")
    scanned_df = indexed_df.select("doc_id", "row", segments).filter(
        "part.finding.candidate IS NOT NULL"
    )
    with_lengths_df = scanned_df.withColumn(
        "advance", F.length("part.gap") + F.length("part.finding.candidate")
    )
    findings_df = materialize(
        with_lengths_df.select(
            "doc_id", "row", "place", "advance", "part.finding.*", "part.score"
        )
    )
    end_offset = F.sum("advance").over(Window.partitionBy("row").orderBy("place"))
    return findings_df.withColumn("start", end_offset - F.length("candidate")).drop(
        "row", "place", "advance"
    )


def _split_and_score(text: Column, path: Column, forest: RandomForest) -> Column:
    """Split text into ordered (gap, finding, score) segments, where `gap` is the text preceding the candidate.

    The last segment holds only the trailing text. Returns null if there are no candidates.
    """

    def build_segments(candidates: Column, gaps: Column) -> Column:
        def build_segment(gap: Column, index: Column) -> Column:
            candidate = F.get(candidates, index)
            finding = F.struct(
                path.cast("string").alias("path"),
                F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
                candidate.alias("candidate"),
                F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            )
            score = F.when(
                candidate.isNotNull(),
                let(
                    finding,
                    lambda bound_finding: forest.probability(features(bound_finding)),
                ),
            )
            return F.struct(
                gap.alias("gap"), finding.alias("finding"), score.alias("score")
            )

        return F.transform(gaps, build_segment)

    def split_on_candidates(candidates: Column) -> Column:
        return F.when(
            F.size(candidates) > 0,
            let(F.split(text, _CANDIDATE_PATTERN), partial(build_segments, candidates)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), split_on_candidates
    )


def _build_alternation(words: Sequence[str]) -> str:
    return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"
