"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = _schema(
    id_user=LongType(),
    timestamp_reg=TimestampType(),
    email=StringType(),
    gender=StringType(),
    reg_country=StringType(),
    traffic_type=StringType(),
    is_fraud=IntegerType(),
    split=StringType(),
)

ATTEMPTS = _schema(
    tx_id=LongType(),
    id_user=LongType(),
    timestamp_tr=TimestampType(),
    amount=DoubleType(),
    status=StringType(),
    transaction_type=StringType(),
    error_group=StringType(),
    currency=StringType(),
    card_brand=StringType(),
    card_type=StringType(),
    card_country=StringType(),
    card_holder=StringType(),
    card_mask_hash=StringType(),
    payment_country=StringType(),
)

_ARRIVAL = _schema(
    arrival_id=LongType(), delivery_no=IntegerType(), arrived_at=TimestampType()
)
ATTEMPT_FEED = StructType([*_ARRIVAL, *ATTEMPTS])

RISK_SCORES = _schema(
    id_user=LongType(),
    p1=DoubleType(),
    p2=DoubleType(),
    p3=DoubleType(),
    p_old=DoubleType(),
)

LINES = _schema(line_id=LongType(), file_name=StringType(), line=StringType())

TABLES = {
    "users": USERS,
    "attempts": ATTEMPTS,
    "attempt_feed": ATTEMPT_FEED,
    "risk_scores": RISK_SCORES,
    "user_lines": LINES,
    "attempt_lines": LINES,
}
