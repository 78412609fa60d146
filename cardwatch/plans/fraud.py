"""Jobs over the transaction table: cleaning views, terminal risk, balancing and scoring.

Each job takes a session and the folder that holds the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numeric import fixed_margin, sigmoid
from cardwatch.ml.features import fit_minmax_features
from cardwatch.operators import compromise, evaluation, sampling, spending, terminals, transactions
from cardwatch.schemas import TX_COLUMNS
from cardwatch.sources.tables import read_table


def card_tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_tx")


def base_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.base_transactions(card_tx(spark, base_dir))


def scored_fixed(base: DataFrame) -> DataFrame:
    """Base rows scored by the fixed logistic formula with terminal rates over the same rows (0 without fraud)."""
    profile = terminals.terminal_fraud_profile(base).select("terminal_id", "percent_fraud_on_terminal")
    enriched = terminals.enrich_terminal_risk(base, profile, fill_percent=0.0)
    margin = fixed_margin(
        F.col("tx_amount"), F.col("percent_fraud_on_terminal").cast("double"), F.hour("tx_datetime").cast("double")
    )
    return enriched.withColumn("margin", margin).withColumns(
        {
            "probability": sigmoid(F.col("margin")),
            "prediction": F.when(sigmoid(F.col("margin")) > 0.5, 1).otherwise(0),
        }
    )


def top_risky_terminals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 terminals with the highest fraud percentage: the headline risk report."""
    profile = terminals.terminal_fraud_profile(base_rows(spark, base_dir))
    return terminals.top_risky_terminals(profile, 20)


def terminal_fraud_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return terminals.terminal_fraud_profile(base_rows(spark, base_dir)).select(*terminals.PROFILE_COLUMNS)


def terminal_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily terminal profiles over the 30 days before, to score with rates known at transaction time."""
    return terminals.terminal_profile_history(base_rows(spark, base_dir))


def with_known_rates(base: DataFrame) -> DataFrame:
    """Add ``known_percent``: the terminal's fraud percentage over the 30 days before the row's day (0 if there is none).

    It has exactly two decimals, in double precision.
    """
    history = terminals.terminal_profile_history(base).select(
        "terminal_id", "day", F.round(F.col("percent_fraud_on_terminal").cast("double"), 2).alias("known_percent")
    )
    joined = base.withColumn("day", F.to_date("tx_datetime")).join(history, ["terminal_id", "day"], "left").drop("day")
    return joined.withColumn("known_percent", F.coalesce("known_percent", F.lit(0.0)))


def choose_decision_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision threshold with the best F1 that declines at most 5% of legitimate payments.

    Payments are scored by the fixed formula with the terminal rates known on
    their day, so the choice does not profit from later labels.
    """
    rows = with_known_rates(base_rows(spark, base_dir)).where(F.col("tx_fraud").isin(0, 1))
    margin = fixed_margin(F.col("tx_amount"), F.col("known_percent"), F.hour("tx_datetime").cast("double"))
    scored = rows.select("tx_fraud", F.round(sigmoid(margin), 6).alias("score"))
    return evaluation.choose_threshold(scored, "score")


def customer_spending_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how much each payment's customer paid in the day, week and 30 days before."""
    base = base_rows(spark, base_dir).select("transaction_id", "customer_id", "tx_datetime", "tx_amount")
    found = spending.trailing_means(base, "customer_id", "tx_datetime", "tx_amount")
    return found.drop("customer_id", "tx_datetime", "tx_amount")


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.drop_incomplete(card_tx(spark, base_dir))


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.dedupe_transactions(card_tx(spark, base_dir))


def filter_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.filter_valid(card_tx(spark, base_dir))


def repair_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.repair_transactions(card_tx(spark, base_dir)).select(*TX_COLUMNS)


def enrich_terminal_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    base = base_rows(spark, base_dir)
    enriched = terminals.enrich_terminal_risk(base, terminals.terminal_fraud_profile(base))
    return enriched.select(
        "transaction_id",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
        "cnt_transactions_on_terminal_id",
        "cnt_fraud_transactions_on_terminal_id",
        "percent_fraud_on_terminal",
    )


def training_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.training_view(base_rows(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.class_balance(base_rows(spark, base_dir))


def oversample_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    out = sampling.oversample_minority(base_rows(spark, base_dir))
    return out.select("transaction_id", F.col("copy_no").cast("int"), "terminal_id", "tx_amount", "tx_fraud")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.train_test_split(base_rows(spark, base_dir)).select("transaction_id", "part")


def bootstrap_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.bootstrap_sample(base_rows(spark, base_dir))


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four model features scaled to [0, 1] over all base rows (a constant feature gives 0.5)."""
    base = base_rows(spark, base_dir)
    profile = terminals.terminal_fraud_profile(base).select("terminal_id", "percent_fraud_on_terminal")
    enriched = transactions.with_hour(terminals.enrich_terminal_risk(base, profile, fill_percent=0.0))
    scaled = fit_minmax_features(enriched).transform(enriched)
    from pyspark.ml.functions import vector_to_array

    return scaled.select("transaction_id", vector_to_array("scaled_features").alias("features"))


def score_fixed_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_fixed(base_rows(spark, base_dir)).select(
        "transaction_id", "margin", "probability", F.col("prediction").cast("int")
    )


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of the amount alone as a fraud score: the floor any model must beat."""
    return evaluation.roc_auc(base_rows(spark, base_dir), "tx_amount", "tx_fraud")


def confusion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.confusion_metrics(scored_fixed(base_rows(spark, base_dir)), "prediction", "tx_fraud")


def bootstrap_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.bootstrap_auc(scored_fixed(base_rows(spark, base_dir)), "probability", "tx_fraud")


def daily_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.daily_fraud_rate(base_rows(spark, base_dir))


def leakage_free_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split first, then learn terminal rates and the balancing factor on the training part only."""
    base = sampling.train_test_split(base_rows(spark, base_dir)).where(F.col("tx_fraud").isin(0, 1))
    train = base.where(F.col("part") == "train")
    profile = terminals.terminal_fraud_profile(train).select("terminal_id", "percent_fraud_on_terminal")
    enriched = transactions.with_hour(terminals.enrich_terminal_risk(base, profile, fill_percent=0.0))
    factor = sampling.class_balance(train).select("factor").scalar()
    copies = F.when((F.col("part") == "train") & (F.col("tx_fraud") == 1), factor).otherwise(F.lit(1))
    out = enriched.withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return out.select(
        "transaction_id",
        "part",
        F.col("copy_no").cast("int"),
        "terminal_id",
        F.col("hour_tx_datetime").cast("int"),
        "tx_amount",
        "percent_fraud_on_terminal",
        "tx_fraud",
    )


def trace_compromise_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terminals whose customers are defrauded elsewhere within 30 days more often than usual."""
    return compromise.compromise_points(base_rows(spark, base_dir))


# --- DuckDB statements of the same results --------------------------------

# Complete rows, earliest copy per id (then the other columns in schema order),
# positive amount and customer.
BASE_ROWS_SQL = """
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime, customer_id, terminal_id,
           tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario) AS rn
    FROM card_tx
    WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
      AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
      AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
      AND NOT isnan(tx_amount)
  ) WHERE rn = 1 AND tx_amount > 0 AND customer_id > 0
)"""

PROFILE_SQL = """
profile AS (
  SELECT terminal_id, count(*) AS cnt_transactions_on_terminal_id,
         nullif(count(*) FILTER (WHERE tx_fraud = 1), 0) AS cnt_fraud_transactions_on_terminal_id,
         CAST(((20000 * nullif(count(*) FILTER (WHERE tx_fraud = 1), 0) + count(*)) // (2 * count(*))) / 100.0
              AS FLOAT) AS percent_fraud_on_terminal
  FROM base GROUP BY terminal_id
)"""

TERMINAL_FRAUD_PROFILE_SQL = f"WITH {BASE_ROWS_SQL}, {PROFILE_SQL} SELECT * FROM profile"

TOP_RISKY_TERMINALS_SQL = f"""WITH {BASE_ROWS_SQL}, {PROFILE_SQL}
SELECT CAST(row_number() OVER (ORDER BY percent_fraud_on_terminal DESC NULLS LAST,
            cnt_fraud_transactions_on_terminal_id DESC NULLS LAST, terminal_id) AS INTEGER) AS rank, *
FROM profile
ORDER BY rank LIMIT 20"""

DROP_INCOMPLETE_SQL = """SELECT * FROM card_tx
WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
  AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
  AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
  AND NOT isnan(tx_amount)"""

DEDUPE_TRANSACTIONS_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime, tx_time_seconds, customer_id,
         terminal_id, tx_amount, tx_time_days, tx_fraud, tx_fraud_scenario) AS rn
  FROM ({DROP_INCOMPLETE_SQL})
) WHERE rn = 1"""

FILTER_VALID_SQL = "SELECT * FROM card_tx WHERE tx_amount > 0 AND NOT isnan(tx_amount) AND customer_id > 0"

REPAIR_TRANSACTIONS_SQL = """SELECT transaction_id, tx_datetime,
  CASE WHEN customer_id = -9223372036854775808 THEN NULL WHEN customer_id < 0 THEN -customer_id
       ELSE customer_id END AS customer_id,
  terminal_id, tx_amount, tx_time_seconds,
  CASE WHEN tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL
        AND tx_time_days <> CAST(floor(tx_time_seconds / 86400) AS BIGINT)
       THEN CAST(floor(tx_time_seconds / 86400) AS BIGINT) ELSE tx_time_days END AS tx_time_days,
  tx_fraud, tx_fraud_scenario
FROM card_tx"""

ENRICH_TERMINAL_RISK_SQL = f"""WITH {BASE_ROWS_SQL}, {PROFILE_SQL}
SELECT b.transaction_id, b.tx_datetime, b.customer_id, b.terminal_id, b.tx_amount, b.tx_fraud,
       p.cnt_transactions_on_terminal_id, p.cnt_fraud_transactions_on_terminal_id, p.percent_fraud_on_terminal
FROM base b LEFT JOIN profile p USING (terminal_id)"""

TRAINING_VIEW_SQL = f"""WITH {BASE_ROWS_SQL}
SELECT transaction_id, strftime(tx_datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS tx_datetime_text,
       CAST(hour(tx_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour_tx_datetime, customer_id,
       TRY_CAST(terminal_id AS INTEGER) AS terminal_id, CAST(tx_amount AS FLOAT) AS tx_amount,
       TRY_CAST(tx_fraud AS INTEGER) AS tx_fraud
FROM base"""

CLASS_BALANCE_SQL = f"""WITH {BASE_ROWS_SQL}
SELECT n_legit, n_fraud,
       CAST(CASE WHEN n_fraud = 0 THEN 1 ELSE greatest(1, n_legit // n_fraud) END AS BIGINT) AS factor
FROM (SELECT count(*) FILTER (WHERE tx_fraud = 0) AS n_legit, count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud
      FROM base)"""

OVERSAMPLE_FRAUD_SQL = f"""WITH {BASE_ROWS_SQL},
bal AS (SELECT CASE WHEN n_fraud = 0 THEN 1 ELSE greatest(1, n_legit // n_fraud) END AS factor
        FROM (SELECT count(*) FILTER (WHERE tx_fraud = 0) AS n_legit,
                     count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud FROM base))
SELECT transaction_id, CAST(c.copy_no AS INTEGER) AS copy_no, terminal_id, tx_amount, tx_fraud
FROM base, bal, LATERAL (SELECT unnest(range(1, CASE WHEN tx_fraud = 1 THEN bal.factor ELSE 1 END + 1)) AS copy_no) c
WHERE tx_fraud IN (0, 1)"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {BASE_ROWS_SQL}
SELECT transaction_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0
            < 0.8 THEN 'train' ELSE 'test' END AS part
FROM base"""

SCORE_FIXED_COEFFICIENTS_SQL = f"""WITH {BASE_ROWS_SQL}, {PROFILE_SQL},
m AS (
  SELECT b.transaction_id,
    -5 + 0.015 * b.tx_amount + 0.1 * CAST(coalesce(p.percent_fraud_on_terminal, 0) AS DOUBLE)
       + 0.01 * hour(b.tx_datetime AT TIME ZONE 'UTC') AS margin
  FROM base b LEFT JOIN profile p USING (terminal_id)
)
SELECT transaction_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CAST(CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM m"""

ROC_AUC_SQL = f"""WITH {BASE_ROWS_SQL},
s AS (SELECT tx_amount AS score, count(*) FILTER (WHERE tx_fraud = 1) AS p,
             count(*) FILTER (WHERE tx_fraud = 0) AS n
      FROM base WHERE tx_fraud IN (0, 1) GROUP BY tx_amount),
c AS (SELECT *, sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM s)
SELECT CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c"""

CONFUSION_METRICS_SQL = f"""WITH s AS ({SCORE_FIXED_COEFFICIENTS_SQL}),
{BASE_ROWS_SQL},
j AS (SELECT s.prediction, b.tx_fraud FROM s JOIN base b USING (transaction_id) WHERE b.tx_fraud IN (0, 1)),
k AS (SELECT count(*) FILTER (WHERE prediction = 1 AND tx_fraud = 1) AS tp,
             count(*) FILTER (WHERE prediction = 0 AND tx_fraud = 0) AS tn,
             count(*) FILTER (WHERE prediction = 1 AND tx_fraud = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND tx_fraud = 1) AS fn FROM j)
SELECT tp, tn, fp, fn,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp > 0 THEN 2.0 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS false_positive_rate
FROM k"""

DAILY_FRAUD_RATE_SQL = f"""WITH {BASE_ROWS_SQL}
SELECT CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE tx_fraud = 1) / count(*) AS fraud_share,
       count(*) FILTER (WHERE tx_fraud_scenario = 1) AS scenario_1,
       count(*) FILTER (WHERE tx_fraud_scenario = 2) AS scenario_2,
       count(*) FILTER (WHERE tx_fraud_scenario = 3) AS scenario_3
FROM base GROUP BY 1"""

LEAKAGE_FREE_TRAINING_SET_SQL = f"""WITH {BASE_ROWS_SQL},
sp AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                          / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS part
       FROM base WHERE tx_fraud IN (0, 1)),
tp AS (SELECT terminal_id,
         CAST(((20000 * count(*) FILTER (WHERE tx_fraud = 1) + count(*)) // (2 * count(*))) / 100.0 AS FLOAT) AS pct
       FROM sp WHERE part = 'train' GROUP BY terminal_id),
bal AS (SELECT CASE WHEN nf = 0 THEN 1 ELSE greatest(1, nl // nf) END AS factor
        FROM (SELECT count(*) FILTER (WHERE tx_fraud = 0) AS nl, count(*) FILTER (WHERE tx_fraud = 1) AS nf
              FROM sp WHERE part = 'train'))
SELECT sp.transaction_id, sp.part, CAST(c.copy_no AS INTEGER) AS copy_no, sp.terminal_id,
       CAST(hour(sp.tx_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour_tx_datetime, sp.tx_amount,
       CAST(coalesce(tp.pct, 0) AS FLOAT) AS percent_fraud_on_terminal, sp.tx_fraud
FROM sp LEFT JOIN tp USING (terminal_id), bal,
     LATERAL (SELECT unnest(range(1, CASE WHEN sp.part = 'train' AND sp.tx_fraud = 1 THEN bal.factor ELSE 1 END + 1))
              AS copy_no) c"""


CUSTOMER_SPENDING_FEATURES_SQL = f"""WITH {BASE_ROWS_SQL}
SELECT transaction_id, count(*) OVER d1 AS cnt_1d, avg(tx_amount) OVER d1 AS avg_1d,
       count(*) OVER d7 AS cnt_7d, avg(tx_amount) OVER d7 AS avg_7d,
       count(*) OVER d30 AS cnt_30d, avg(tx_amount) OVER d30 AS avg_30d
FROM base WINDOW
  d1 AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
  d7 AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
  d30 AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING)"""

KNOWN_RATES_SQL = """
days AS (SELECT *, CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day FROM base),
rated AS (
  SELECT d.transaction_id, any_value(d.day) AS day, count(e.terminal_id) AS n,
         count(*) FILTER (WHERE e.tx_fraud = 1) AS frauds
  FROM days d LEFT JOIN days e ON e.terminal_id = d.terminal_id AND e.day < d.day AND e.day >= d.day - 30
  GROUP BY d.transaction_id),
known AS (
  SELECT b.*, r.day, CASE WHEN frauds > 0 THEN ((20000 * frauds + n) // (2 * n)) / 100.0 ELSE 0 END AS known_percent
  FROM base b JOIN rated r USING (transaction_id) WHERE b.tx_fraud IN (0, 1))
"""

CHOOSE_DECISION_THRESHOLD_SQL = f"""WITH {BASE_ROWS_SQL}, {KNOWN_RATES_SQL},
scored AS (
  SELECT tx_fraud, round(1 / (1 + exp(-(-5 + 0.015 * tx_amount + 0.1 * known_percent
                                        + 0.01 * hour(tx_datetime AT TIME ZONE 'UTC')))), 6) AS threshold
  FROM known),
per AS (SELECT threshold, count(*) FILTER (WHERE tx_fraud = 1) AS p, count(*) FILTER (WHERE tx_fraud = 0) AS n
        FROM scored GROUP BY threshold),
c AS (SELECT threshold, CAST(sum(p) OVER up AS BIGINT) AS tp, CAST(sum(n) OVER up AS BIGINT) AS fp,
             CAST(sum(p) OVER () AS BIGINT) AS positive, CAST(sum(n) OVER () AS BIGINT) AS negative
      FROM per WINDOW up AS (ORDER BY threshold DESC))
SELECT threshold, tp, fp, positive - tp AS fn, negative - fp AS tn, tp / (tp + fp) AS precision, tp / positive AS recall,
       2 * tp / (2 * tp + fp + positive - tp) AS f1, fp / negative AS false_positive_rate
FROM c WHERE positive > 0 AND negative > 0 AND fp / negative <= 0.05
ORDER BY f1 DESC, threshold DESC LIMIT 1"""

TRACE_COMPROMISE_POINTS_SQL = f"""WITH {BASE_ROWS_SQL},
pairs AS (
  SELECT p.customer_id, p.terminal_id, max(CASE WHEN f.transaction_id IS NULL THEN 0 ELSE 1 END) AS victim
  FROM base p LEFT JOIN (SELECT * FROM base WHERE tx_fraud = 1) f
    ON f.customer_id = p.customer_id AND f.terminal_id <> p.terminal_id
   AND f.tx_datetime > p.tx_datetime AND f.tx_datetime <= p.tx_datetime + INTERVAL 720 HOUR
  WHERE p.tx_fraud = 0 GROUP BY p.customer_id, p.terminal_id
),
shares AS (SELECT customer_id, avg(victim) AS share FROM pairs GROUP BY customer_id)
SELECT terminal_id, count(*) AS customers, CAST(sum(victim) AS BIGINT) AS victims, sum(share) AS expected_victims
FROM pairs JOIN shares USING (customer_id) GROUP BY terminal_id"""
