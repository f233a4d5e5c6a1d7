"""Parse and validate the JSON bodies of scoring requests."""

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from paywarden.functions import numbers
from paywarden.functions.features import is_eligible
from paywarden.operators.columns import with_pushdown_barrier
from paywarden.schema import COLD_START_DEFAULTS, MONEY_COLUMNS

MONEY_LIMIT = 1e16
MAX_MONEY = Decimal("9999999999999999.99")
COUNT_FIELDS = ("account_tx_count", "account_cashout_count")
REQUEST_FIELDS = ("type", *MONEY_COLUMNS, *COUNT_FIELDS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Raise the parser's default limits so an oversized field that is ignored anyway does not invalidate the body.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)


def parse_requests(requests: DataFrame, with_money: bool = False) -> DataFrame:
    """Replace each request's ``body`` with its typed fields and a ``reject_reason``, if any.

    A body is ``invalid`` unless it is a single JSON object with a string type, five monetary amounts and
    two optional integer counts. Numeric strings are accepted as numbers. All parsed fields are null for
    invalid requests, but are retained for requests with an ``unsupported_type``.

    Amounts are unrounded doubles, as the models expect. Doubles can lose cent precision, so ``with_money``
    adds a ``money`` struct with the amounts rounded to cents directly from their raw text.
    """
    sentinel = xxhash64("body").cast("string")
    parsed_df = with_pushdown_barrier(
        requests, "parsed", _parse_with_sentinel(col("body"), sentinel)
    )
    payload = get("parsed", 0)
    text_df = parsed_df.withColumns(
        {name: payload[name].try_cast("string") for name in REQUEST_FIELDS}
    )
    typed_df = text_df.withColumns(
        {name: numbers.to_double(col(name)) for name in MONEY_COLUMNS}
        | {f"{name}_text": col(name) for name in MONEY_COLUMNS}
        | {
            name: when(payload[name].isNull(), COLD_START_DEFAULTS[name]).otherwise(
                numbers.to_whole_number(col(name))
            )
            for name in COUNT_FIELDS
        }
    )
    rules = [
        get("parsed", 1)["seal"] == sentinel,
        is_eligible() | (schema_of_variant(payload["type"]) == "STRING"),
        *map(_is_below_limit, MONEY_COLUMNS),
        *(col(name).isNotNull() for name in COUNT_FIELDS),
    ]
    is_valid = col("valid")
    money = when(
        is_valid,
        struct(*(_to_clamped_money(name).alias(name) for name in MONEY_COLUMNS)),
    ).alias("money")
    return with_pushdown_barrier(
        typed_df, "valid", coalesce(reduce(and_, rules), lit(False))
    ).select(
        *(name for name in requests.columns if name != "body"),
        when(~is_valid, "invalid")
        .when(~is_eligible(), "unsupported_type")
        .alias("reject_reason"),
        *(when(is_valid, col(name)).alias(name) for name in REQUEST_FIELDS),
        *([money] if with_money else []),
    )


def _is_below_limit(name: str) -> Column:
    """Check that an amount's absolute value is below ``MONEY_LIMIT``.

    A value just below the limit rounds up to it as a double, so check its text for a leading 9 in that case.
    """
    return (F.abs(name) < MONEY_LIMIT) | (
        (F.abs(name) == MONEY_LIMIT) & col(f"{name}_text").rlike(r"\A[^1-9]*+9")
    )


def _to_clamped_money(name: str) -> Column:
    """Cast an amount to the money type, clamping its magnitude to ``MAX_MONEY`` if rounding would overflow."""
    clamped = when(col(name) < 0, -MAX_MONEY).otherwise(MAX_MONEY)
    return coalesce(numbers.to_money(col(f"{name}_text")), clamped)


def _parse_with_sentinel(body: Column, sentinel: Column) -> Column:
    """Parse a JSON array of the body followed by an object containing ``sentinel``.

    The parser ignores text after the first value and returns partial results on error. The sentinel is parsed
    as the second element only if the body is exactly one complete value. Variants distinguish strings from numbers
    and null from missing fields, and preserve a number exactly unless it has an exponent or more than 38 digits.
    """
    fields = ", ".join(f"{name}: variant" for name in REQUEST_FIELDS)
    wrapped = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    return from_json(
        wrapped,
        f"array<struct<{fields}, seal: string>>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )
