"""The canonical transaction schema, defined once for batch, training and stream."""

from pyspark.sql import types as T

TX_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

TX_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.LongType()),
        T.StructField("tx_fraud", T.LongType()),
        T.StructField("tx_fraud_scenario", T.LongType()),
    ]
)

# Columns that parse as whole numbers, by position in a raw line.
TX_INTEGER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "terminal_id",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

# The four model features, in the order the classifier expects them.
MODEL_FEATURES = ["terminal_id", "hour_tx_datetime", "tx_amount", "percent_fraud_on_terminal"]

SECONDS_PER_DAY = 86400

# Hourly demand per station with the deployed model's forecast, as it is exported.
DEMAND_SCHEMA = (
    "station_id bigint, dteday date, hr int, season int, yr int, mnth int, holiday int, weekday int, workingday int,"
    " weathersit int, temp double, atemp double, hum double, windspeed double, casual bigint, registered bigint,"
    " cnt bigint, forecast_cnt double"
)
