"""Row-level feature definitions shared by training, batch scoring and request scoring."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, raise_error, when

from paywarden.schema import CLASSES, ELIGIBLE_TYPES, FRAUD, LEGITIMATE

HIGH_AMOUNT_FACTOR = 3


def is_eligible() -> Column:
    """Return whether the models support the row's transaction type."""
    return col("type").isin(*ELIGIBLE_TYPES)


def is_labelled() -> Column:
    """Return whether the row is labelled as either fraud or legitimate."""
    return col("is_fraud").isin(*CLASSES)


def is_fraud() -> Column:
    return col("is_fraud") == FRAUD


def is_legitimate() -> Column:
    return col("is_fraud") == LEGITIMATE


def is_account_drained() -> Column:
    """Return whether the origin account's balance is zero after the payment."""
    return col("new_balance_orig") == 0


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def balance_features() -> dict[str, Column]:
    """Return the balance differences and zero-balance flags. Both differences are positive for a normal payment."""
    return {
        "balance_diff_orig": col("old_balance_orig") - col("new_balance_orig"),
        "balance_diff_dest": col("new_balance_dest") - col("old_balance_dest"),
        "orig_zero_start": flag(col("old_balance_orig") == 0),
        "orig_zero_end": flag(is_account_drained()),
    }


def high_amount_flag(total: Column, count: Column) -> Column:
    """Return 1 if the amount exceeds three times the mean ``total / count``. Cross-multiplies to avoid division."""
    return flag(col("amount") * count > total * HIGH_AMOUNT_FACTOR)


def type_code(type_classes: Sequence[str] = ELIGIBLE_TYPES) -> Column:
    """Encode the transaction type as its index in ``type_classes``. Nulls are kept; an unseen type fails the job."""
    type_col = col("type")
    code = when(type_col.isNull(), lit(None).cast("int"))
    for index, type_name in enumerate(type_classes):
        code = code.when(type_col == type_name, index)
    return code.otherwise(
        raise_error(concat(lit("No code was fitted for transaction type "), type_col))
    )


def model_inputs(
    features: Sequence[str], type_classes: Sequence[str] = ELIGIBLE_TYPES
) -> list[Column]:
    """Return the feature columns as doubles, in order, with ``type`` label-encoded."""
    return [
        (type_code(type_classes) if name == "type" else col(name)).cast("double")
        for name in features
    ]
