"""The five text formats, each with column expressions that parse and serialize its lines.

    ratings           user,item,rating          1,10001,5.0
    histories         user<TAB>item,item,...    1<TAB>10001,10002
    cooccurrence      item:other<TAB>count      10001:10002<TAB>3
    scores            user:item<TAB>score       1:10001<TAB>2.10  or  1:10007<TAB>.50
    recommendations   user<TAB>item:score       3<TAB>10007:3.88  or  3<TAB>10001:4.0

Lines and fields may be padded with U+0000 to U+0020, and extra fields are ignored. There is no quoting and
no header. Lines are validated by regex before casting, since a cast alone would accept `NaN`, `4d` or `0x1p2`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once

# Adjacent subpatterns never match the same character, which keeps matching linear. Repeated groups are possessive
# to avoid a stack overflow on long lists.
_PADDING_PATTERN = r"[\x00-\x20]*"
_NON_TAB_PADDING_PATTERN = r"[\x00-\x08\x0a-\x20]*"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INTEGER_LIST_PATTERN = rf"{_INTEGER_PATTERN}(?:{_NON_TAB_PADDING_PATTERN},{_NON_TAB_PADDING_PATTERN}{_INTEGER_PATTERN})*+"


def _build_field_pattern(
    value_pattern: str, padding: str = _NON_TAB_PADDING_PATTERN
) -> str:
    return f"{padding}({value_pattern}){padding}"


_FIRST_ID_PATTERN = (
    rf"^{_PADDING_PATTERN}({_INTEGER_PATTERN}){_NON_TAB_PADDING_PATTERN}"
)
_PAIR_KEY_PATTERN = (
    rf"{_FIRST_ID_PATTERN}:{_build_field_pattern(_INTEGER_PATTERN)}(?::[^\t]*)?\t"
)
_USER_KEY_PATTERN = rf"{_FIRST_ID_PATTERN}\t"

# Format rounded scores from their integer hundredths, since `format_number` costs about as much as scoring itself.
_HUNDREDTHS_EXPR = "bigint(rint(score * 100))"
_SCORE_TEXT_EXPR = (
    "if(score > 0 AND score < 1e9 AND rint(score * 100) / 100 = score, "
    f"concat(if(score < 1, '', string(bigint(score))), '.', substring(string({_HUNDREDTHS_EXPR} % 100 + 100), 2)), "
    "format_number(score, '#.00'))"
)


def _parse_bigint(text: Column) -> Column:
    return text.try_cast("bigint")


def _parse_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _parse_bigint_array(text: Column) -> Column:
    numbers = F.split(text, ",").try_cast("array<bigint>")
    return F.when(F.forall(numbers, F.isnotnull), numbers)


@dataclass(frozen=True, eq=False)
class LineFormat:
    """A line-based text format.

    pattern: regex matching a well-formed line, with one capture group per field.
    fields: parsers that convert each capture group to a typed column, or null if it is out of range.
    line_sql: SQL expression that builds a line from the typed columns.
    order_sql: sort expressions for the line order that consumers of sorted files expect.
    """

    name: str
    pattern: str
    fields: Mapping[str, Callable[[Column], Column]]
    line_sql: str
    order_sql: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """Names of the typed columns."""
        return list(self.fields)

    def with_values(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns parsed from each `line`. At least one of them is null for a malformed line.

        Regex matching dominates the cost, so a single match extracts all fields (an empty string if it fails).
        """
        replacement = "|".join(f"${group}" for group, _ in enumerate(self.fields, 1))
        extracted_fields = F.regexp_replace(
            "line", f"(?s){self.pattern}.*|^.*", replacement
        )
        typed_columns = {
            name: parser(
                F.expr(
                    f"substring_index(substring_index(bare_fields, '|', {group}), '|', -1)"
                )
            )
            for group, (name, parser) in enumerate(self.fields.items(), 1)
        }
        return (
            lines.withColumn("bare_fields", evaluate_once(extracted_fields))
            .withColumns(typed_columns)
            .drop("bare_fields")
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns parsed from each `line`, and a `reason` that is null unless the line is malformed."""
        first_null_field = F.coalesce(
            *[F.when(F.isnull(name), name) for name in self.fields]
        )
        reason = (
            F.when(F.isnull(first_null_field), None)
            .when(
                F.rlike("line", F.lit(self.pattern)),
                F.format_string("%s is out of range", first_null_field),
            )
            .when(F.rlike("line", F.lit(rf"^{_PADDING_PATTERN}\z")), "blank line")
            .otherwise(
                f"a field is missing or not a number: expected {', '.join(self.fields)}"
            )
        )
        return self.with_values(lines).withColumn("reason", reason)


RATING_LINES = LineFormat(
    "ratings",
    pattern=rf"^{_build_field_pattern(_INTEGER_PATTERN, _PADDING_PATTERN)},{_build_field_pattern(_INTEGER_PATTERN, _PADDING_PATTERN)},{_build_field_pattern(_DECIMAL_PATTERN, _PADDING_PATTERN)}(?:,|\z)",
    fields={
        "user_id": _parse_bigint,
        "item_id": _parse_bigint,
        "rating": _parse_finite_double,
    },
    line_sql="concat(user_id, ',', item_id, ',', rating)",
    order_sql=("user_id", "item_id"),
)
HISTORY_LINES = LineFormat(
    "histories",
    pattern=rf"{_USER_KEY_PATTERN}{_build_field_pattern(_INTEGER_LIST_PATTERN)}(?:,{_NON_TAB_PADDING_PATTERN})*+(?:\t|\z)",
    fields={"user_id": _parse_bigint, "items": _parse_bigint_array},
    line_sql=r"concat(user_id, '\t', concat_ws(',', items))",
    order_sql=("user_id",),
)
COOCCURRENCE_LINES = LineFormat(
    "cooccurrence",
    pattern=rf"{_PAIR_KEY_PATTERN}{_build_field_pattern(_INTEGER_PATTERN)}(?:\t|\z)",
    fields={
        "item_id": _parse_bigint,
        "other_item_id": _parse_bigint,
        "cooc": _parse_bigint,
    },
    line_sql=r"concat(item_id, ':', other_item_id, '\t', cooc)",
    order_sql=("concat(item_id, ':', other_item_id)",),
)
SCORE_LINES = LineFormat(
    "scores",
    pattern=rf"{_PAIR_KEY_PATTERN}{_build_field_pattern(_DECIMAL_PATTERN)}(?:\t|\z)",
    fields={
        "user_id": _parse_bigint,
        "item_id": _parse_bigint,
        "score": _parse_finite_double,
    },
    line_sql=rf"concat(user_id, ':', item_id, '\t', {_SCORE_TEXT_EXPR})",
    order_sql=("concat(item_id, ':', user_id)",),
)
RECOMMENDATION_LINES = LineFormat(
    "recommendations",
    pattern=rf"{_USER_KEY_PATTERN}{_build_field_pattern(_INTEGER_PATTERN)}:{_build_field_pattern(_DECIMAL_PATTERN)}(?:[:\t]|\z)",
    fields={
        "user_id": _parse_bigint,
        "item_id": _parse_bigint,
        "score": _parse_finite_double,
    },
    line_sql=r"concat(user_id, '\t', item_id, ':', score)",
    order_sql=("user_id", "item_id"),
)
