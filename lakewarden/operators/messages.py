"""Validate raw order messages against the declared order schema."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    udf,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from lakewarden.functions import strict_json, unlimited_json
from lakewarden.schemas import (
    ORDER,
    ORDER_MESSAGES,
    TEXT,
    TableSpec,
    optional,
    required,
)
from lakewarden.session import materialize, ship_library

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING = "missing"
MISTYPED = "mistyped"

QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    (*ORDER_MESSAGES.fields, required("outcome", TEXT)),
    key=("message_id",),
)


def validate_messages(messages: DataFrame, spec: TableSpec = ORDER) -> DataFrame:
    """Return each distinct message with its ``outcome`` and the decoded columns of ``spec``.

    The outcome is the first that applies: ``malformed`` (the JSON ``payload`` is not exactly one
    object, or has a duplicate top-level key), ``missing`` (a field is absent or null), ``mistyped``
    or ``accepted``. Extra fields may have any content and size. Accepted messages have a null
    payload; all other messages have null decoded columns. The result is materialized.
    """
    retained_payload = when(~col("outcome").eqNullSafe(ACCEPTED), col("payload"))
    validated_df = materialize(
        _validate_with_builtins(messages, spec)
        .withColumn("payload", retained_payload)
        .distinct()
    )
    unresolved_df = validated_df.filter(isnull("outcome")).select(*messages.columns)
    if unresolved_df.isEmpty():
        return validated_df
    revalidated_df = materialize(
        _validate_with_udf(unresolved_df, spec).withColumn("payload", retained_payload)
    )
    return validated_df.filter(isnotnull("outcome")).unionByName(revalidated_df)


def split_messages(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into accepted orders and messages to quarantine.

    Orders use their message ID as ``seq``, so the lowest ID marks an order's first occurrence.
    """
    is_accepted = col("outcome") == ACCEPTED
    orders = validated_df.filter(is_accepted).select(
        col("message_id").alias("seq"), *ORDER.columns
    )
    return orders, validated_df.filter(~is_accepted).select(
        *QUARANTINED_MESSAGES.columns
    )


def _validate_with_builtins(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate with built-in functions, leaving the outcome null where they may be unreliable."""
    payload = col("payload")
    parsed = col("_parsed")
    raw_fields = {f"_{name}": strict_json.member(parsed, name) for name in spec.columns}
    decoded_fields = {
        f.name: strict_json.decode(col(f"_{f.name}"), f.dataType) for f in spec.fields
    }
    integer_fields = [
        col(f"_{f.name}") for f in spec.fields if isinstance(f.dataType, IntegralType)
    ]
    outcome = (
        when(strict_json.may_be_false_rejection(payload, parsed), lit(None))
        .when(~strict_json.is_single_json_object(payload, parsed), MALFORMED)
        .when(
            reduce(or_, (strict_json.is_missing(col(name)) for name in raw_fields)),
            MISSING,
        )
        .when(
            reduce(or_, map(strict_json.may_be_rounded, integer_fields), lit(False)),
            lit(None),
        )
        .when(reduce(or_, map(isnull, decoded_fields)), MISTYPED)
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    return (
        messages.withColumn("_parsed", strict_json.parse_wrapped_json(payload))
        .withColumns(raw_fields)
        .withColumns(decoded_fields)
        .withColumn("outcome", outcome)
        .select(
            *messages.columns,
            "outcome",
            *(when(is_accepted, col(name)).alias(name) for name in spec.columns),
        )
    )


def _validate_with_udf(messages: DataFrame, spec: TableSpec) -> DataFrame:
    fields = [
        optional("outcome", TEXT),
        *(optional(f.name, f.dataType) for f in spec.fields),
    ]
    null_values = (None,) * len(spec.fields)

    @udf(StructType(fields), useArrow=True)
    def validate_payload(payload: str) -> tuple:
        raw_fields = unlimited_json.parse_top_level_members(payload)
        if raw_fields is None:
            return MALFORMED, *null_values
        if any(raw_fields.get(name, "null") == "null" for name in spec.columns):
            return MISSING, *null_values
        values = [
            unlimited_json.decode(raw_fields[f.name], f.dataType) for f in spec.fields
        ]
        return (MISTYPED, *null_values) if None in values else (ACCEPTED, *values)

    ship_library(messages.sparkSession)
    result = validate_payload(make_valid_utf8("payload"))
    return messages.withColumn("_verdict", result).select(
        *messages.columns, "_verdict.*"
    )
