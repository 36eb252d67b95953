"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a self-contained query over the raw tables registered as
views under their own names.  The tests run them with DuckDB and compare
the Spark results row for row; they document the semantics in a second,
independent form.  Shared pieces (the typed scan, de-duplication, the WoE
fit, kNN imputation) are common table expressions composed below.
"""

from __future__ import annotations

from mkopo.schema import FEATURE_COLUMNS, REQUEST_FIELDS, SERVED_CATEGORIES

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Typed scan: NaN amount -> null; ISO text -> UTC timestamp, else null.
SCAN_CTE = f"""
scan AS (
  SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
         CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         Value,
         CASE WHEN regexp_matches(TransactionStartTime, '{_ISO}')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(TransactionStartTime, '{_ZONE}')
                                                 THEN TransactionStartTime
                                                 ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ))
         END AS TransactionStartTime,
         PricingStrategy, FraudResult,
         TransactionStartTime AS raw_time
  FROM transactions
),
dedup AS (
  SELECT * FROM scan
  QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY TransactionId) = 1
)"""

_COLS16 = (
    "TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, "
    "ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, "
    "PricingStrategy, FraudResult"
)

_SNAP = "TIMESTAMP '2025-07-02 02:13:00'"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


CSV_SCAN_SQL = _with(SCAN_CTE) + f"SELECT {_COLS16} FROM scan"

DEDUPE_TRANSACTIONS_SQL = _with(SCAN_CTE) + f"SELECT {_COLS16} FROM dedup"

CSV_SINK_SQL = DEDUPE_TRANSACTIONS_SQL

VALIDATE_TRANSACTIONS_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, count(*) AS copies,
       list_sort(list_filter([
         CASE WHEN any_value(TransactionStartTime) IS NULL THEN 'bad_time' END,
         CASE WHEN any_value(Amount) IS NULL THEN 'missing_amount' END,
         CASE WHEN any_value(CustomerId) IS NULL THEN 'missing_customer' END], lambda x: x IS NOT NULL)) AS reasons,
       len(list_filter([
         CASE WHEN any_value(TransactionStartTime) IS NULL THEN 'bad_time' END,
         CASE WHEN any_value(Amount) IS NULL THEN 'missing_amount' END,
         CASE WHEN any_value(CustomerId) IS NULL THEN 'missing_customer' END], lambda x: x IS NOT NULL)) = 0 AS valid
FROM scan GROUP BY TransactionId"""

REQUIRE_COLUMNS_SQL = """
SELECT r.column_name AS "column",
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'transactions' AND c.column_name = r.column_name) AS present
FROM (VALUES ('TransactionStartTime'), ('CustomerId'), ('Amount')) r(column_name)"""

FEATURE_PROJECTION_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
       Amount, Value, PricingStrategy, FraudResult
FROM dedup"""

COMPLETE_CASES_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, Amount, FraudResult FROM dedup WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL"""

PARSE_TIMESTAMP_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, raw_time, TransactionStartTime AS ts FROM dedup"""

TEMPORAL_FEATURES_SQL = _with(SCAN_CTE) + """
SELECT TransactionId,
       CAST(hour(TransactionStartTime) AS INTEGER) AS trans_hour,
       CAST(day(TransactionStartTime) AS INTEGER) AS trans_day,
       CAST(month(TransactionStartTime) AS INTEGER) AS trans_month,
       CAST(year(TransactionStartTime) AS INTEGER) AS trans_year
FROM dedup"""

TIMEZONE_CONVERT_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, TransactionStartTime + INTERVAL 3 HOUR AS local_time FROM dedup"""

_DAYS = f"CAST(floor((epoch_us({_SNAP}) - epoch_us({{ts}})) / 86400000000.0) AS BIGINT)"

ELAPSED_DAYS_SQL = _with(SCAN_CTE) + f"""
SELECT TransactionId, {_DAYS.format(ts='TransactionStartTime')} AS days FROM dedup"""

AGGS_CTE = """
aggs AS (
  SELECT CustomerId,
         coalesce(sum(Amount), 0.0) AS total_amount,
         avg(Amount) AS avg_amount,
         count(Amount) AS trans_count,
         coalesce(stddev_samp(Amount), 0.0) AS amount_std,
         min(Amount) AS min_amount,
         max(Amount) AS max_amount
  FROM dedup WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)"""

CUSTOMER_AGGREGATES_SQL = _with(SCAN_CTE, AGGS_CTE) + "SELECT * FROM aggs"

STREAM_CUSTOMER_AGGREGATES_SQL = CUSTOMER_AGGREGATES_SQL

RFM_CTE = f"""
rfm AS (
  SELECT CustomerId,
         {_DAYS.format(ts='max(TransactionStartTime)')} AS Recency,
         count(TransactionId) AS Frequency,
         coalesce(sum(Amount), 0.0) AS Monetary
  FROM dedup WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)"""

RFM_SQL = _with(SCAN_CTE, RFM_CTE) + "SELECT * FROM rfm"

STREAM_RFM_SQL = RFM_SQL

ATTACH_CUSTOMER_AGGREGATES_SQL = _with(SCAN_CTE, AGGS_CTE) + """
SELECT d.TransactionId, d.CustomerId, a.total_amount, a.avg_amount, a.trans_count, a.amount_std,
       a.min_amount, a.max_amount
FROM dedup d LEFT JOIN aggs a ON d.CustomerId = a.CustomerId"""

LATEST_DATASET_SCAN_SQL = """
WITH f AS (
  SELECT path, modification_time,
         string_split(substr(regexp_replace(path, '^[a-zA-Z][a-zA-Z0-9+.-]*:', ''),
                             length('/srv/credit/data/processed/') + 1), '/') AS parts,
         substr(path, 1, length(path) - length(substr(regexp_replace(path, '^[a-zA-Z][a-zA-Z0-9+.-]*:', ''),
                             length('/srv/credit/data/processed/') + 1)) - 1) AS base
  FROM dataset_files
  WHERE starts_with(regexp_replace(path, '^[a-zA-Z][a-zA-Z0-9+.-]*:', ''), '/srv/credit/data/processed/')
),
visible AS (
  SELECT * FROM f
  WHERE len(list_filter(parts, lambda p: starts_with(p, '.') OR starts_with(p, '_'))) = 0
),
cand AS (
  SELECT base || '/' || parts[1] AS dataset_path, parts[1] AS name, max(modification_time) AS modification_time
  FROM visible
  WHERE (len(parts) = 1 AND ends_with(lower(parts[1]), '.csv')) OR len(parts) = 2
  GROUP BY ALL
  HAVING bool_or(len(parts) = 1) OR bool_or(len(parts) = 2 AND starts_with(parts[2], 'part-'))
)
SELECT dataset_path, modification_time FROM cand ORDER BY modification_time DESC, name DESC LIMIT 1"""

# ---------------------------------------------------------------- profiling

_NUMERIC = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (
        f"SELECT '{col}' AS \"column\", count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
        f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
        f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM scan"
    )


DESCRIBE_NUMERIC_SQL = _with(SCAN_CTE) + "\nUNION ALL\n".join(_describe(c) for c in _NUMERIC)

TABLE_OVERVIEW_SQL = """
SELECT t.position, t.column_name, t.data_type, (SELECT count(*) FROM transactions) AS rows
FROM (VALUES (1, 'TransactionId', 'string'), (2, 'BatchId', 'string'), (3, 'AccountId', 'string'),
             (4, 'SubscriptionId', 'string'), (5, 'CustomerId', 'string'), (6, 'CurrencyCode', 'string'),
             (7, 'CountryCode', 'int'), (8, 'ProviderId', 'string'), (9, 'ProductId', 'string'),
             (10, 'ProductCategory', 'string'), (11, 'ChannelId', 'string'), (12, 'Amount', 'double'),
             (13, 'Value', 'double'), (14, 'TransactionStartTime', 'timestamp'), (15, 'PricingStrategy', 'int'),
             (16, 'FraudResult', 'int')) t(position, column_name, data_type)"""

_LOGS_CTE = """
logs AS (
  SELECT 'Amount' AS "column", log10(Amount) AS x FROM scan WHERE Amount > 0
  UNION ALL
  SELECT 'Value', log10(Value) FROM scan WHERE Value > 0
),
bounds AS (SELECT "column", min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd FROM logs GROUP BY 1)"""

LOG_HISTOGRAM_SQL = _with(SCAN_CTE, _LOGS_CTE) + """
SELECT "column", bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper, count(*) AS count
FROM (
  SELECT l."column", b.lo, (b.hi - b.lo) / 100 AS w,
         CAST(CASE WHEN b.hi = b.lo THEN 1
                   ELSE least(100, floor((l.x - b.lo) / ((b.hi - b.lo) / 100)) + 1) END AS INTEGER) AS bin
  FROM logs l JOIN bounds b USING ("column")
) GROUP BY "column", bin, lo, w"""

KDE_CURVE_SQL = _with(SCAN_CTE, _LOGS_CTE) + """
, grid AS (
  SELECT "column", CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 199 AS gx, n, sd * pow(n, -0.2) AS h
  FROM bounds, range(200) r(p) WHERE n >= 2 AND sd * pow(n, -0.2) > 0
)
SELECT g."column", g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - l.x) / g.h) * ((g.gx - l.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN logs l USING ("column")
GROUP BY g."column", g.point, g.gx, g.n, g.h"""

_COUNT_COLS = ["ProductCategory", "ChannelId", "CurrencyCode", "CountryCode", "ProviderId", "PricingStrategy", "FraudResult"]

CATEGORY_COUNTS_SQL = _with(SCAN_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS count FROM scan "
    f"WHERE {c} IS NOT NULL GROUP BY 2"
    for c in _COUNT_COLS
)


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    val = "1.0" if a == b else f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))"
    return (
        f"SELECT '{a}' AS col_x, '{b}' AS col_y, CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 "
        f"THEN {val} END AS corr FROM scan WHERE {both}"
    )


CORRELATION_MATRIX_SQL = _with(SCAN_CTE) + "\nUNION ALL\n".join(
    _corr(a, b) for a in ("Amount", "Value") for b in ("Amount", "Value")
)

MISSING_PROFILE_SQL = _with(SCAN_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS missing, "
    f"100.0 * count_if({c} IS NULL) / count(*) AS missing_pct FROM scan"
    for c in _COLS16.split(", ")
)


def _box(col: str) -> str:
    return f"""
SELECT '{col}' AS "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT min({col}) FROM scan WHERE {col} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max({col}) FROM scan WHERE {col} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM scan WHERE {col} < q1 - 1.5 * (q3 - q1) OR {col} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM scan WHERE {col} IS NOT NULL)"""


BOXPLOT_OUTLIERS_SQL = _with(SCAN_CTE) + "\nUNION ALL\n".join(_box(c) for c in ("Amount", "Value"))

HOURLY_COUNTS_SQL = _with(SCAN_CTE) + """
SELECT CAST(hour(TransactionStartTime) AS INTEGER) AS hour, count(*) AS transactions
FROM scan WHERE TransactionStartTime IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_COUNTS_SQL = _with(SCAN_CTE) + """
SELECT date_trunc('hour', TransactionStartTime) AS window_start,
       date_trunc('hour', TransactionStartTime) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT TransactionId) AS transactions
FROM scan WHERE TransactionStartTime IS NOT NULL GROUP BY 1"""

# ---------------------------------------------------------------- ranks and WoE

_AMOUNT_ROWS_CTE = """
fitted AS (
  SELECT TransactionId, Amount,
         row_number() OVER (ORDER BY Amount, TransactionId) AS rank,
         count(*) OVER () AS n
  FROM dedup WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL
)"""

_BIN = "CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rank - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER)"

RANK_FIRST_SQL = _with(SCAN_CTE, _AMOUNT_ROWS_CTE) + "SELECT TransactionId, Amount, rank FROM fitted"

QUANTILE_BINS_SQL = _with(SCAN_CTE, _AMOUNT_ROWS_CTE) + f"SELECT TransactionId, Amount, rank, {_BIN} AS bin FROM fitted"


def _woe_ctes(features: list[str]) -> tuple[str, ...]:
    long = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, TransactionId, FraudResult FROM timed "
        f"WHERE {f} IS NOT NULL AND FraudResult IS NOT NULL"
        for f in features
    )
    timed = """
timed AS (
  SELECT *, CAST(hour(TransactionStartTime) AS INTEGER) AS trans_hour,
         CAST(day(TransactionStartTime) AS INTEGER) AS trans_day,
         CAST(month(TransactionStartTime) AS INTEGER) AS trans_month
  FROM dedup
)"""
    ranked = f"""
long_rows AS ({long}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value, TransactionId) AS rank,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long_rows
),
binned AS (SELECT *, {_BIN} AS bin FROM ranked),
per_bin AS (
  SELECT feature, bin, min(value) AS min_value, max(value) AS max_value, count(*) AS total_count,
         count_if(FraudResult = 1) AS bad_count, count_if(FraudResult = 0) AS good_count
  FROM binned GROUP BY feature, bin
),
totals AS (
  SELECT *, sum(bad_count) OVER (PARTITION BY feature) AS tb, sum(good_count) OVER (PARTITION BY feature) AS tg
  FROM per_bin
),
woe AS (
  SELECT feature, bin, min_value, max_value, total_count, bad_count, good_count,
         bad_count / tb AS bad_rate, good_count / tg AS good_rate,
         CASE WHEN bad_count > 0 AND good_count > 0 THEN ln((good_count / tg) / (bad_count / tb)) ELSE 0.0 END AS woe
  FROM totals WHERE tb > 0 AND tg > 0
),
woe_iv AS (SELECT *, (good_rate - bad_rate) * woe AS iv FROM woe)"""
    return timed, ranked


_WOE = _woe_ctes(["Amount", "trans_hour"])

WOE_TABLE_SQL = _with(SCAN_CTE, *_WOE) + """
SELECT feature, bin, min_value, max_value, total_count, bad_count, good_count, bad_rate, good_rate, woe, iv
FROM woe_iv"""

INFORMATION_VALUE_SQL = _with(SCAN_CTE, *_WOE) + """
SELECT f.feature, coalesce(sum(w.iv), 0.0) AS iv
FROM (VALUES ('Amount'), ('trans_hour')) f(feature) LEFT JOIN woe_iv w USING (feature)
GROUP BY f.feature"""

_CUTS = """
cuts AS (
  SELECT b.feature, b.bin, arg_max(b.value, (b.value, b.TransactionId)) AS upper_value,
         arg_max(b.TransactionId, (b.value, b.TransactionId)) AS upper_key
  FROM binned b WHERE b.feature IN (SELECT feature FROM woe_iv)
  GROUP BY b.feature, b.bin
),
cuts_next AS (
  SELECT *, lead(bin) OVER (PARTITION BY feature ORDER BY bin) AS next_bin FROM cuts
)"""

WOE_CUT_POINTS_SQL = _with(SCAN_CTE, *_WOE, _CUTS) + """
SELECT feature, bin, upper_value, upper_key FROM cuts_next WHERE next_bin IS NOT NULL"""

_ENCODE = """
row_bins AS (
  SELECT t.TransactionId, f.feature, CAST(CASE f.feature WHEN 'Amount' THEN t.Amount ELSE t.trans_hour END AS DOUBLE) AS value
  FROM timed t, (VALUES ('Amount'), ('trans_hour')) f(feature)
),
row_assigned AS (
  SELECT r.TransactionId, r.feature, r.value,
         coalesce((SELECT min(c.bin) FROM cuts_next c WHERE c.feature = r.feature
                     AND (r.value < c.upper_value OR (r.value = c.upper_value AND r.TransactionId <= c.upper_key))),
                  (SELECT max(w.bin) FROM woe_iv w WHERE w.feature = r.feature)) AS bin
  FROM row_bins r
),
encoded AS (
  SELECT a.TransactionId,
         max(CASE WHEN a.feature = 'Amount' THEN CASE WHEN a.value IS NULL THEN 0.0 ELSE coalesce(w.woe, 0.0) END END) AS Amount_woe,
         max(CASE WHEN a.feature = 'trans_hour' THEN CASE WHEN a.value IS NULL THEN 0.0 ELSE coalesce(w.woe, 0.0) END END) AS trans_hour_woe
  FROM row_assigned a LEFT JOIN woe_iv w ON w.feature = a.feature AND w.bin = a.bin
  GROUP BY a.TransactionId
)"""

WOE_ENCODE_SQL = _with(SCAN_CTE, *_WOE, _CUTS, _ENCODE) + "SELECT TransactionId, Amount_woe, trans_hour_woe FROM encoded"

_IV_FEATURES = ["Amount", "Value", "CountryCode", "PricingStrategy", "trans_hour", "trans_day", "trans_month"]

IV_FEATURE_RANKING_SQL = _with(SCAN_CTE, *_woe_ctes(_IV_FEATURES)) + """
SELECT feature, iv, CAST(row_number() OVER (ORDER BY round(iv, 12) DESC, feature) AS INTEGER) AS rank
FROM (
  SELECT f.feature, coalesce(sum(w.iv), 0.0) AS iv
  FROM (VALUES ('Amount'), ('Value'), ('CountryCode'), ('PricingStrategy'), ('trans_hour'), ('trans_day'), ('trans_month')) f(feature)
  LEFT JOIN woe_iv w USING (feature) GROUP BY f.feature
)"""

# ---------------------------------------------------------------- imputation and encoding


_NUM = ["Amount", "Value", "CountryCode", "PricingStrategy"]


def _case(col_var: str, prefix: str) -> str:
    return "CASE " + col_var + " " + " ".join(f"WHEN {i} THEN {prefix}{i}" for i in range(4)) + " END"


# Brute-force kNN over all donor rows: the definition the distributed search must match.
KNN_CTE = f"""
knn_base AS (
  SELECT TransactionId, {', '.join(f'CAST({c} AS DOUBLE) AS a{i}' for i, c in enumerate(_NUM))} FROM dedup
),
knn_q AS (SELECT * FROM knn_base WHERE a0 IS NULL OR a1 IS NULL OR a2 IS NULL OR a3 IS NULL),
knn_pairs AS (
  SELECT q.TransactionId AS qid, c.col, d.TransactionId AS did,
         {_case('c.col', 'd.a')} AS dv,
         {' + '.join(f'CASE WHEN q.a{i} IS NOT NULL AND d.a{i} IS NOT NULL THEN 1 ELSE 0 END' for i in range(4))} AS shared,
         {' + '.join(f'coalesce((q.a{i} - d.a{i}) * (q.a{i} - d.a{i}), 0.0)' for i in range(4))} AS d2
  FROM knn_q q CROSS JOIN (VALUES (0), (1), (2), (3)) c(col) JOIN knn_base d ON d.TransactionId <> q.TransactionId
  WHERE {_case('c.col', 'q.a')} IS NULL AND {_case('c.col', 'd.a')} IS NOT NULL
),
knn_top AS (
  SELECT qid, col, dv FROM (SELECT *, sqrt(4.0 / shared * d2) AS dist FROM knn_pairs WHERE shared > 0)
  QUALIFY row_number() OVER (PARTITION BY qid, col ORDER BY dist, did) <= 5
),
knn_fill AS (SELECT qid, col, avg(dv) AS fill FROM knn_top GROUP BY qid, col),
knn_means AS (SELECT avg(a0) AS m0, avg(a1) AS m1, avg(a2) AS m2, avg(a3) AS m3 FROM knn_base),
imputed AS (
  SELECT b.TransactionId,
         {', '.join(f'coalesce(b.a{i}, f{i}.fill, m.m{i}) AS {c}' for i, c in enumerate(_NUM))}
  FROM knn_base b CROSS JOIN knn_means m
  {' '.join(f'LEFT JOIN knn_fill f{i} ON f{i}.qid = b.TransactionId AND f{i}.col = {i}' for i in range(4))}
)"""

KNN_IMPUTE_SQL = _with(SCAN_CTE, KNN_CTE) + "SELECT TransactionId, Amount, Value, CountryCode, PricingStrategy FROM imputed"


def _scaled(col: str) -> str:
    return (
        f"CASE WHEN stddev_pop({col}) OVER () = 0 THEN 0.0 "
        f"ELSE ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () END AS {col}"
    )


SCALED_CTE = f"""
scaled AS (
  SELECT TransactionId, {', '.join(_scaled(c) for c in ('Value', 'CountryCode', 'PricingStrategy'))} FROM imputed
)"""

STANDARD_SCALE_SQL = _with(SCAN_CTE, KNN_CTE, SCALED_CTE) + "SELECT * FROM scaled"

_CATS = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId"]

CONSTANT_IMPUTE_SQL = _with(SCAN_CTE) + "SELECT TransactionId, " + ", ".join(
    f"coalesce({c}, 'missing') AS {c}" for c in _CATS
) + " FROM dedup"

ONE_HOT_SQL = _with(SCAN_CTE) + """
, vocab AS (""" + "\nUNION\n".join(
    f"SELECT '{c}' AS \"column\", {i} AS c_order, coalesce({c}, 'missing') AS value FROM dedup" for i, c in enumerate(_CATS)
) + """)
SELECT "column", value, "column" || '_' || value AS feature_name,
       CAST(row_number() OVER (ORDER BY c_order, value) AS INTEGER) AS position
FROM vocab"""

_INDICATORS = [
    f"CAST(CASE WHEN coalesce(d.{c}, 'missing') = '{v}' THEN 1 ELSE 0 END AS DOUBLE) AS \"{c}_{v}\""
    for c, values in SERVED_CATEGORIES.items()
    for v in values
]

PREPROCESS_SQL = _with(SCAN_CTE, KNN_CTE, SCALED_CTE) + f"""
SELECT d.TransactionId, s.Value, s.CountryCode, s.PricingStrategy, {', '.join(_INDICATORS)}
FROM dedup d JOIN scaled s USING (TransactionId)"""

_FEATURES_SELECT = ", ".join(f'f."{c}"' for c in FEATURE_COLUMNS)

FEATURES_CTE = f"""
features AS (
  SELECT d.TransactionId, d.CustomerId, d.FraudResult, s.Value, s.CountryCode, s.PricingStrategy,
         {', '.join(_INDICATORS)},
         t.trans_day, t.trans_month, CAST(year(d.TransactionStartTime) AS INTEGER) AS trans_year,
         a.total_amount, a.avg_amount, a.trans_count, a.amount_std, a.min_amount, a.max_amount,
         e.Amount_woe, e.trans_hour_woe
  FROM dedup d
  JOIN scaled s USING (TransactionId)
  JOIN timed t USING (TransactionId)
  JOIN encoded e USING (TransactionId)
  LEFT JOIN aggs a ON a.CustomerId = d.CustomerId
)"""

_FEATURE_CTES = (SCAN_CTE, KNN_CTE, SCALED_CTE, AGGS_CTE, *_WOE, _CUTS, _ENCODE, FEATURES_CTE)

ASSEMBLE_FEATURES_SQL = _with(*_FEATURE_CTES) + f"SELECT f.TransactionId, {_FEATURES_SELECT}, f.FraudResult FROM features f"

FRAUD_FEATURE_TABLE_SQL = ASSEMBLE_FEATURES_SQL

# ---------------------------------------------------------------- segments and the proxy label

ASSIGN_CTE = """
rstats AS (
  SELECT avg(Recency) AS mr, stddev_pop(Recency) AS sr, avg(Frequency) AS mf, stddev_pop(Frequency) AS sf,
         avg(Monetary) AS mm, stddev_pop(Monetary) AS sm
  FROM rfm WHERE Recency IS NOT NULL
),
rz AS (
  SELECT r.*, CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS zr,
         CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS zf,
         CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS zm
  FROM rfm r CROSS JOIN rstats WHERE Recency IS NOT NULL
),
assigned AS (
  SELECT CustomerId, Recency, Frequency, Monetary, CAST(cluster AS INTEGER) AS Cluster FROM (
    SELECT rz.*, c.cluster,
           (rz.zr - c.recency_z) * (rz.zr - c.recency_z) + (rz.zf - c.frequency_z) * (rz.zf - c.frequency_z)
           + (rz.zm - c.monetary_z) * (rz.zm - c.monetary_z) AS d
    FROM rz CROSS JOIN segment_centroids c
  ) QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY d, cluster) = 1
),
summary AS (
  SELECT Cluster, count(*) AS customers, CAST(avg(Recency) AS DOUBLE) AS mean_recency,
         CAST(avg(Frequency) AS DOUBLE) AS mean_frequency, CAST(avg(Monetary) AS DOUBLE) AS mean_monetary
  FROM assigned GROUP BY Cluster
),
risky AS (
  SELECT Cluster FROM (
    SELECT *, rank() OVER (ORDER BY mean_recency DESC) + rank() OVER (ORDER BY mean_frequency)
              + rank() OVER (ORDER BY mean_monetary) AS score
    FROM summary
  ) ORDER BY score, mean_recency DESC, Cluster LIMIT 1
),
labels AS (
  SELECT a.CustomerId, a.Cluster, CAST(CASE WHEN a.Cluster = (SELECT Cluster FROM risky) THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
  FROM assigned a
)"""

ASSIGN_RFM_SEGMENT_SQL = _with(SCAN_CTE, RFM_CTE, ASSIGN_CTE) + "SELECT * FROM assigned"

CLUSTER_SUMMARY_SQL = _with(SCAN_CTE, RFM_CTE, ASSIGN_CTE) + "SELECT * FROM summary"

HIGH_RISK_LABEL_SQL = _with(SCAN_CTE, RFM_CTE, ASSIGN_CTE) + "SELECT * FROM labels"

ATTACH_PROXY_LABEL_SQL = _with(SCAN_CTE, RFM_CTE, ASSIGN_CTE) + """
SELECT d.TransactionId, d.CustomerId, l.is_high_risk FROM dedup d LEFT JOIN labels l ON l.CustomerId = d.CustomerId"""

CUSTOMER_RISK_PROFILE_SQL = _with(SCAN_CTE, RFM_CTE, AGGS_CTE, ASSIGN_CTE) + """
SELECT r.CustomerId, r.Recency, r.Frequency, r.Monetary, a.total_amount, a.avg_amount, a.trans_count,
       a.amount_std, a.min_amount, a.max_amount, l.Cluster, l.is_high_risk
FROM rfm r JOIN aggs a USING (CustomerId) LEFT JOIN labels l USING (CustomerId)"""

PROXY_FEATURE_TABLE_SQL = _with(*_FEATURE_CTES, RFM_CTE, ASSIGN_CTE) + f"""
SELECT f.TransactionId, {_FEATURES_SELECT}, l.is_high_risk
FROM features f LEFT JOIN labels l ON l.CustomerId = f.CustomerId"""

BALANCED_CLASS_WEIGHTS_SQL = _with(*_FEATURE_CTES, RFM_CTE, ASSIGN_CTE) + """
, lab AS (SELECT l.is_high_risk FROM features f JOIN labels l ON l.CustomerId = f.CustomerId)
SELECT is_high_risk, count(*) AS rows,
       (SELECT count(*) FROM lab) / ((SELECT count(DISTINCT is_high_risk) FROM lab) * count(*)) AS weight
FROM lab GROUP BY is_high_risk"""


def _linear(values: str, fields: list[str], version: int = 1) -> str:
    """z = intercept + sum(weight * coalesce(value, 0)) in feature-name order."""
    def w(f: str) -> str:
        return (
            f"coalesce((SELECT any_value(weight) FROM model_weights WHERE model_version = {version} "
            f"AND feature = '{f}'), 0.0)"
        )

    terms = " + ".join(f"{w(f)} * coalesce({values}.\"{f}\", 0.0)" for f in sorted(fields))
    return f"({w('intercept')} + {terms})"


SCORE_FEATURE_TABLE_SQL = _with(*_FEATURE_CTES) + f"""
SELECT TransactionId, p AS risk_probability, CAST(CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS risk_class
FROM (SELECT f.TransactionId, 1.0 / (1.0 + exp(-{_linear('f', FEATURE_COLUMNS)})) AS p FROM features f)"""

# ---------------------------------------------------------------- metrics

_CONFUSION = """
conf AS (
  SELECT run_id,
         count_if(risk_probability > 0.5 AND is_high_risk = 1) AS tp,
         count_if(risk_probability > 0.5 AND is_high_risk <> 1) AS fp,
         count_if(risk_probability <= 0.5 AND is_high_risk = 1) AS fn,
         count_if(risk_probability <= 0.5 AND is_high_risk <> 1) AS tn
  FROM model_predictions WHERE risk_probability IS NOT NULL GROUP BY run_id
),
cm AS (
  SELECT run_id, tp, fp, fn, tn,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM conf
)"""

CLASSIFICATION_METRICS_SQL = _with(_CONFUSION) + "SELECT * FROM cm"

_AUC = """
per_score AS (
  SELECT run_id, risk_probability AS s, count_if(is_high_risk = 1) AS pos, count_if(is_high_risk <> 1) AS neg
  FROM model_predictions WHERE risk_probability IS NOT NULL GROUP BY run_id, risk_probability
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                      THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM below GROUP BY run_id
)"""

ROC_AUC_SQL = _with(_AUC) + "SELECT * FROM auc"

MODEL_LEADERBOARD_SQL = _with(_CONFUSION, _AUC) + """
, board AS (
  SELECT cm.run_id, r.model_family, cm.f1, auc.roc_auc,
         CASE r.model_family WHEN 'LogisticRegression' THEN 0 WHEN 'DecisionTree' THEN 1
                             WHEN 'RandomForest' THEN 2 ELSE 3 END AS fam
  FROM cm LEFT JOIN auc USING (run_id) LEFT JOIN tracking_runs r USING (run_id)
)
SELECT run_id, model_family, f1, roc_auc,
       (row_number() OVER (ORDER BY f1 DESC, fam, run_id) = 1 AND max(f1) OVER () > 0) AS champion
FROM board"""

RUN_LEADERBOARD_SQL = """
WITH fin AS (
  SELECT run_id, model_family, start_time,
         list_sort(list_transform(list_filter(metrics, lambda m: m.key = 'f1'),
                                  lambda m: {'step': m.step, 'value': m.value}), 'DESC')[1].value AS f1
  FROM tracking_runs WHERE status = 'FINISHED'
)
SELECT run_id, model_family, f1, CAST(rk AS INTEGER) AS rank, coalesce(rk = 1 AND f1 > 0, false) AS champion
FROM (SELECT *, row_number() OVER (ORDER BY f1 DESC NULLS LAST, start_time, run_id) AS rk FROM fin)"""

# ---------------------------------------------------------------- customer history

CUSTOMER_HISTORY_FEATURES_SQL = _with(SCAN_CTE) + """
SELECT TransactionId, CustomerId,
       CASE WHEN known THEN coalesce(sum(Amount) OVER past, 0) END AS total_amount,
       CASE WHEN known THEN avg(Amount) OVER past END AS avg_amount,
       CASE WHEN known THEN count(Amount) OVER past END AS trans_count,
       CASE WHEN known THEN coalesce(stddev_samp(Amount) OVER past, 0) END AS amount_std,
       CASE WHEN known THEN min(Amount) OVER past END AS min_amount,
       CASE WHEN known THEN max(Amount) OVER past END AS max_amount,
       CASE WHEN known THEN (epoch_us(TransactionStartTime) - max(epoch_us(TransactionStartTime)) OVER past) // 86400000000
       END AS days_since_last
FROM (SELECT *, CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL AS known FROM dedup)
WINDOW past AS (PARTITION BY CustomerId, known ORDER BY TransactionStartTime
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

# ---------------------------------------------------------------- scoring requests

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _field_bad(f: str) -> str:
    t = f"json_type(payload, '$.\"{f}\"')"
    v = f"json_extract_string(payload, '$.\"{f}\"')"
    return (
        f"NOT ({t} IS NULL OR {t} = 'NULL' OR {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"OR ({t} = 'VARCHAR' AND regexp_matches({v}, '{_NUMBER}')))"
    )


CONFORM_CTE = f"""
req AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
obj0 AS (SELECT request_id, received_at, payload AS raw_payload, coalesce(json_valid(payload), false) AS ok FROM req),
obj AS (
  SELECT request_id, received_at, CASE WHEN ok THEN raw_payload END AS payload,
         coalesce(json_type(CASE WHEN ok THEN raw_payload END) = 'OBJECT', false) AS is_obj
  FROM obj0
),
checked AS (
  SELECT request_id, received_at, payload,
         CASE WHEN NOT is_obj THEN 'invalid_json'
              {' '.join(f"WHEN {_field_bad(f)} THEN 'invalid_field:{f}'" for f in REQUEST_FIELDS)}
         END AS error
  FROM obj
),
conformed AS (
  SELECT request_id, received_at,
         {', '.join(f"CASE WHEN error IS NULL THEN coalesce(TRY_CAST(json_extract_string(payload, '$.\"{f}\"') AS DOUBLE), 0.0) END AS \"{f}\"" for f in REQUEST_FIELDS)},
         error
  FROM checked
)"""

CONFORM_FEATURES_SQL = _with(CONFORM_CTE) + "SELECT * FROM conformed"

BATCH_SCORE_SQL = _with(CONFORM_CTE) + f"""
SELECT request_id, received_at, CASE WHEN error IS NULL THEN p END AS risk_probability,
       CASE WHEN error IS NULL THEN CAST(CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) END AS risk_class, error
FROM (SELECT c.*, 1.0 / (1.0 + exp(-{_linear('c', REQUEST_FIELDS)})) AS p FROM conformed c)"""

STREAM_SCORE_SQL = BATCH_SCORE_SQL


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every job whose result SQL can state."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
