"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement reads the input tables as views named after them
(``book_train``, ``book_test``, ``trade_train``, ``targets``) and spells out
the rules directly: one window over each stock's whole series, plain joins and
aggregates, one global ranking. The tests run these statements in DuckDB and
compare them with the Spark jobs, which compute the same values with a layout
that scales (see ``tickvol.operators.book``).
"""

from __future__ import annotations


def _clean(table: str) -> str:
    """Snapshots with NaN prices as NULL and sizes widened to BIGINT."""
    return f"""b AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
         CASE WHEN isnan(bid_price1) THEN NULL ELSE bid_price1 END AS bid_price1,
         CASE WHEN isnan(ask_price1) THEN NULL ELSE ask_price1 END AS ask_price1,
         CASE WHEN isnan(bid_price2) THEN NULL ELSE bid_price2 END AS bid_price2,
         CASE WHEN isnan(ask_price2) THEN NULL ELSE ask_price2 END AS ask_price2,
         bid_size1, ask_size1, bid_size2, ask_size2
  FROM {table}),
w AS (
  SELECT *,
         CASE WHEN CAST(bid_size1 AS BIGINT) + ask_size1 <> 0
              THEN (bid_price1 * ask_size1 + ask_price1 * bid_size1) / (CAST(bid_size1 AS BIGINT) + ask_size1) END AS wap1,
         CASE WHEN CAST(bid_size2 AS BIGINT) + ask_size2 <> 0
              THEN (bid_price2 * ask_size2 + ask_price2 * bid_size2) / (CAST(bid_size2 AS BIGINT) + ask_size2) END AS wap2
  FROM b),
l AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END AS lw1, CASE WHEN wap2 > 0 THEN ln(wap2) END AS lw2
  FROM w)"""


def _returns(table: str, partition: str) -> str:
    return f"""{_clean(table)},
r AS (
  SELECT *,
         COALESCE(lw1 - LAG(lw1) OVER s, 0) AS log_return1,
         COALESCE(lw2 - LAG(lw2) OVER s, 0) AS log_return2
  FROM l WINDOW s AS (PARTITION BY {partition} ORDER BY time_id, seconds_in_bucket, seq))"""


def features_cte(table: str = "book_train", partition: str = "stock_id") -> str:
    return f"""{_returns(table, partition)},
f AS (
  SELECT time_id, stock_id,
         SQRT(SUM(log_return1 * log_return1)) AS vol, SQRT(SUM(log_return2 * log_return2)) AS vol2,
         CONCAT(CAST(stock_id AS VARCHAR), '-', CAST(time_id AS VARCHAR)) AS row_id
  FROM r GROUP BY stock_id, time_id)"""


_LABELS = """lab AS (
  SELECT stock_id, time_id, any_value(target) AS target
  FROM targets WHERE target IS NOT NULL AND NOT isnan(target) GROUP BY stock_id, time_id),
tc AS (SELECT stock_id, time_id, COUNT(*) AS n_trades FROM trade_train GROUP BY stock_id, time_id)"""

TRAINING_CTE = f"""{features_cte()},
{_LABELS},
tb AS (
  SELECT f.time_id, f.stock_id, f.vol, f.vol2, f.row_id, lab.target, tc.n_trades
  FROM f JOIN lab USING (stock_id, time_id) JOIN tc USING (stock_id, time_id)),
t AS (
  SELECT time_id, stock_id, vol, vol2, row_id, target, CAST(unnest(generate_series(1, n_trades)) AS INT) AS dup
  FROM tb)"""


def _unit(purpose: str, key: str, split: str | None = None) -> str:
    parts = ["'42'", f"'{purpose}'"] + ([f"CAST({split} AS VARCHAR)"] if split else []) + [
        f"CAST({c.strip()} AS VARCHAR)" for c in key.split(",")
    ]
    return f"(('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8))::BIGINT / 4294967296.0)"


def metric_sql(y: str = "target", p: str = "prediction") -> dict[str, str]:
    term = f"CASE WHEN {y} <> 0 THEN POW(({p} - {y}) / {y}, 2) END"
    ss_res = f"SUM(POW({y} - {p}, 2))"
    ss_tot = f"(VAR_POP({y}) * COUNT({y}))"
    return {
        "rows": "COUNT(*)",
        "mae": f"AVG(ABS({y} - {p}))",
        "mse": f"AVG(POW({y} - {p}, 2))",
        "r2": f"CASE WHEN {ss_tot} = 0 THEN CASE WHEN {ss_res} = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - {ss_res} / {ss_tot} END",
        "r2_epsilon": f"1 - {ss_res} / ({ss_tot} + 1e-7)",
        "rmspe": f"CASE WHEN COUNT(CASE WHEN {y} = 0 AND {p} <> 0 THEN 1 END) > 0 THEN 'inf'::DOUBLE ELSE SQRT(AVG({term})) END",
        "mape": f"100 * AVG(ABS({y} - {p}) / GREATEST(ABS({y}), 1e-7))",
    }


def _naive(metric: str) -> str:
    return f"""WITH {TRAINING_CTE}
SELECT stock_id, {metric_sql('target', 'vol')[metric]} AS {metric} FROM t GROUP BY stock_id"""


def _ols(rows: str, weight: str | None = None) -> str:
    """Closed-form two-feature least squares with intercept from (weighted) moments."""
    w = weight or "1.0"
    return f"""m AS (
  SELECT SUM({w}) AS sw, SUM({w} * vol) / SUM({w}) AS mv, SUM({w} * vol2) / SUM({w}) AS mv2,
         SUM({w} * target) / SUM({w}) AS my, COUNT(*) AS n
  FROM {rows}),
c AS (
  SELECT SUM({w} * (vol - mv) * (vol - mv)) AS a, SUM({w} * (vol - mv) * (vol2 - mv2)) AS b,
         SUM({w} * (vol2 - mv2) * (vol2 - mv2)) AS cc, SUM({w} * (vol - mv) * (target - my)) AS d,
         SUM({w} * (vol2 - mv2) * (target - my)) AS e, any_value(mv) AS mv, any_value(mv2) AS mv2,
         any_value(my) AS my, any_value(n) AS n
  FROM {rows}, m),
coef AS (
  SELECT (d * cc - b * e) / (a * cc - b * b) AS w_vol, (a * e - b * d) / (a * cc - b * b) AS w_vol2,
         my - (d * cc - b * e) / (a * cc - b * b) * mv - (a * e - b * d) / (a * cc - b * b) * mv2 AS intercept,
         n AS rows
  FROM c)"""


_TAIL = """ts AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY stock_id, time_id, dup) > FLOOR(0.7 * COUNT(*) OVER ()) AS is_validation
  FROM t)"""

_COMPLEMENT = """trn AS (SELECT * FROM ts WHERE NOT is_validation)"""

# Realized volatility per bucket, returns crossing bucket boundaries per stock.
BOOK_FEATURES_SQL = f"WITH {features_cte()} SELECT * FROM f"

# Realized volatility per bucket, returns starting afresh in every bucket.
BOOK_FEATURES_BUCKET_SCOPE_SQL = f"WITH {features_cte('book_train', 'stock_id, time_id')} SELECT * FROM f"

# Realized volatility of the test book, by the same rules.
TEST_FEATURES_SQL = f"WITH {features_cte('book_test')} SELECT * FROM f"

# The snapshot table as declared, NaN prices as NULL.
SCAN_BOOK_SQL = f"""WITH {_clean('book_train')}
SELECT stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1, bid_price2, ask_price2,
       bid_size1, ask_size1, bid_size2, ask_size2, seq FROM b"""

# The trade table as declared, NaN prices as NULL.
SCAN_TRADES_SQL = """SELECT stock_id, time_id, seconds_in_bucket,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size, order_count FROM trade_train"""

# Both levels' WAP per snapshot.
WAP_SQL = f"WITH {_clean('book_train')} SELECT stock_id, time_id, seconds_in_bucket, seq, wap1, wap2 FROM w"

# Per-snapshot log returns across bucket boundaries.
LOG_RETURN_SQL = f"""WITH {_returns('book_train', 'stock_id')}
SELECT stock_id, time_id, seconds_in_bucket, seq, log_return1, log_return2 FROM r"""

# Per-snapshot log returns within each bucket.
LOG_RETURN_BUCKET_SCOPE_SQL = f"""WITH {_returns('book_train', 'stock_id, time_id')}
SELECT stock_id, time_id, seconds_in_bucket, seq, log_return1, log_return2 FROM r"""

# Realized volatility from per-snapshot returns.
REALIZED_VOLATILITY_SQL = f"WITH {features_cte()} SELECT stock_id, time_id, vol, vol2 FROM f"

# Every snapshot with WAPs, returns and its bucket's volatilities.
ENRICH_BOOK_SQL = f"""WITH {features_cte()}
SELECT r.stock_id, r.time_id, seconds_in_bucket, seq, bid_price1, ask_price1, bid_price2, ask_price2,
       bid_size1, ask_size1, bid_size2, ask_size2, wap1, wap2, log_return1, log_return2, f.vol, f.vol2
FROM r JOIN f USING (stock_id, time_id)"""

# Every snapshot with its own bucket's volatilities.
ATTACH_VOLATILITY_SQL = f"""WITH {features_cte()}
SELECT r.stock_id, r.time_id, seconds_in_bucket, seq, f.vol, f.vol2 FROM r JOIN f USING (stock_id, time_id)"""

# Keys and volatilities of every enriched snapshot.
PROJECT_COLUMNS_SQL = f"""WITH {features_cte()}
SELECT r.time_id, r.stock_id, f.vol, f.vol2 FROM r JOIN f USING (stock_id, time_id)"""

# Every NULL or NaN in the snapshot table replaced by 0.
FILL_MISSING_SQL = """SELECT COALESCE(stock_id, 0) AS stock_id, COALESCE(time_id, 0) AS time_id,
       COALESCE(seconds_in_bucket, 0) AS seconds_in_bucket,
       CASE WHEN bid_price1 IS NULL OR isnan(bid_price1) THEN 0 ELSE bid_price1 END AS bid_price1,
       CASE WHEN ask_price1 IS NULL OR isnan(ask_price1) THEN 0 ELSE ask_price1 END AS ask_price1,
       CASE WHEN bid_price2 IS NULL OR isnan(bid_price2) THEN 0 ELSE bid_price2 END AS bid_price2,
       CASE WHEN ask_price2 IS NULL OR isnan(ask_price2) THEN 0 ELSE ask_price2 END AS ask_price2,
       COALESCE(bid_size1, 0) AS bid_size1, COALESCE(ask_size1, 0) AS ask_size1,
       COALESCE(bid_size2, 0) AS bid_size2, COALESCE(ask_size2, 0) AS ask_size2, COALESCE(seq, 0) AS seq
FROM book_train"""

# The text key of every bucket.
ROW_ID_SQL = f"WITH {features_cte()} SELECT stock_id, time_id, row_id FROM f"

# Mean of every snapshot column per bucket.
BUCKET_MEAN_SQL = f"""WITH {features_cte()}
SELECT r.stock_id, r.time_id, AVG(bid_price1) AS bid_price1, AVG(ask_price1) AS ask_price1,
       AVG(bid_price2) AS bid_price2, AVG(ask_price2) AS ask_price2,
       AVG(CAST(bid_size1 AS DOUBLE)) AS bid_size1, AVG(CAST(ask_size1 AS DOUBLE)) AS ask_size1,
       AVG(CAST(bid_size2 AS DOUBLE)) AS bid_size2, AVG(CAST(ask_size2 AS DOUBLE)) AS ask_size2,
       ANY_VALUE(f.vol) AS vol, ANY_VALUE(f.vol2) AS vol2
FROM r JOIN f USING (stock_id, time_id) GROUP BY r.stock_id, r.time_id"""

# Feature rows numbered by stock then bucket.
ORDER_FEATURES_SQL = f"""WITH {features_cte()}
SELECT ROW_NUMBER() OVER (ORDER BY stock_id, time_id) AS pos, time_id, stock_id, vol, vol2, row_id FROM f"""

def _validation(table: str) -> str:
    return f"""WITH {_clean(table)}
SELECT stock_id, COUNT(*) AS rows, COUNT(DISTINCT seq) AS snapshots, COUNT(*) - COUNT(DISTINCT seq) AS repeated,
       COUNT(CASE WHEN wap1 IS NULL OR wap1 <= 0 THEN 1 END) AS wap1_missing,
       COUNT(CASE WHEN wap2 IS NULL OR wap2 <= 0 THEN 1 END) AS wap2_missing
FROM w GROUP BY stock_id"""


# Per-stock feed quality of the training book.
BOOK_VALIDATION_SQL = _validation("book_train")

# Per-stock feed quality of the test book.
TEST_BOOK_VALIDATION_SQL = _validation("book_test")

# One row per labelled trade with its bucket's features.
TRAINING_TABLE_SQL = f"WITH {TRAINING_CTE} SELECT * FROM t"

# The stored features joined to labelled trades: the same rows.
JOIN_FEATURES_LABELS_SQL = TRAINING_TABLE_SQL

# One row per labelled bucket with trades.
TRAINING_TABLE_BUCKET_GRAIN_SQL = f"WITH {TRAINING_CTE} SELECT * FROM tb"

# Every trade of a labelled bucket with its label.
LABEL_TRADES_SQL = f"""WITH {_LABELS}
SELECT tr.stock_id, tr.time_id, tr.seconds_in_bucket, CASE WHEN isnan(tr.price) THEN NULL ELSE tr.price END AS price,
       tr.size, tr.order_count, lab.target
FROM trade_train tr JOIN lab USING (stock_id, time_id)"""

# Trades and volume per bucket.
BUCKET_TRADE_COUNTS_SQL = """SELECT stock_id, time_id, COUNT(*) AS n_trades, COALESCE(SUM(CAST(size AS BIGINT)), 0) AS volume
FROM trade_train GROUP BY stock_id, time_id"""

# Bucket coverage across snapshots, trades and labels.
LABEL_COVERAGE_SQL = """WITH bk AS (SELECT DISTINCT stock_id, time_id, TRUE AS in_book FROM book_train),
tk AS (SELECT DISTINCT stock_id, time_id, TRUE AS in_trades FROM trade_train),
lk AS (SELECT stock_id, time_id, COUNT(CASE WHEN NOT isnan(target) THEN target END) > 0 AS labelled
       FROM targets GROUP BY stock_id, time_id),
a AS (SELECT COALESCE(in_book, FALSE) AS b, COALESCE(in_trades, FALSE) AS t, COALESCE(labelled, FALSE) AS l,
             labelled = FALSE AS null_only
      FROM bk FULL JOIN tk USING (stock_id, time_id) FULL JOIN lk USING (stock_id, time_id))
SELECT COUNT(CASE WHEN b THEN 1 END) AS book_buckets, COUNT(CASE WHEN t THEN 1 END) AS trade_buckets,
       COUNT(CASE WHEN l THEN 1 END) AS label_buckets, COUNT(CASE WHEN b AND t AND l THEN 1 END) AS trained,
       COUNT(CASE WHEN b AND NOT l THEN 1 END) AS book_no_label, COUNT(CASE WHEN b AND NOT t THEN 1 END) AS book_no_trade,
       COUNT(CASE WHEN l AND NOT b THEN 1 END) AS label_no_book, COUNT(CASE WHEN t AND NOT b THEN 1 END) AS trade_no_book,
       COUNT(CASE WHEN null_only THEN 1 END) AS null_labels
FROM a"""

# Shuffled 70/30 holdout of the training rows.
HOLDOUT_SPLIT_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, time_id, dup, {_unit('holdout', 'stock_id, time_id, dup')} < 0.3 AS is_test FROM t"""

# Five independent shuffled 80/20 splits.
SHUFFLE_SPLIT_SQL = f"""WITH {TRAINING_CTE},
s AS (SELECT t.*, CAST(unnest(generate_series(0, 4)) AS INT) AS split_id FROM t)
SELECT stock_id, time_id, dup, split_id, {_unit('shuffle', 'stock_id, time_id, dup', 'split_id')} < 0.2 AS is_test FROM s"""

# Five shuffled disjoint folds.
KFOLD_SPLIT_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, time_id, dup, CAST(LEAST(FLOOR({_unit('kfold', 'stock_id, time_id, dup')} * 5), 4) AS INT) AS fold FROM t"""

# Roles of fold 0.
SELECT_FOLD_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, time_id, dup,
       CASE WHEN LEAST(FLOOR({_unit('kfold', 'stock_id, time_id, dup')} * 5), 4) = 0 THEN 'test' ELSE 'train' END AS role
FROM t"""

# Validation on the last 30% of rows by stock then bucket.
TAIL_SPLIT_SQL = f"WITH {TRAINING_CTE}, {_TAIL} SELECT stock_id, time_id, dup, is_validation FROM ts"

# Shuffled 70/30 holdout of labelled buckets.
BUCKET_HOLDOUT_SPLIT_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, time_id, {_unit('holdout', 'stock_id, time_id')} < 0.3 AS is_test FROM tb"""

# Feature list and label of every training row.
ASSEMBLE_FEATURES_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, time_id, dup, [vol, vol2] AS features, target AS label FROM t"""

# The naive forecast p = vol scored per stock.
RMSPE_SQL = _naive("rmspe")
MAE_SQL = _naive("mae")
MSE_SQL = _naive("mse")
R2_EPSILON_SQL = _naive("r2_epsilon")
MAPE_SQL = _naive("mape")

# The naive forecast scored by RMSPE per stock and overall.
NAIVE_VOL_BASELINE_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, {metric_sql('target', 'vol')['rows']} AS rows, {metric_sql('target', 'vol')['rmspe']} AS rmspe
FROM t GROUP BY ROLLUP (stock_id)"""

# Every metric of the naive forecast per stock and overall.
REGRESSION_REPORT_SQL = f"""WITH {TRAINING_CTE}
SELECT stock_id, {', '.join(f'{v} AS {k}' for k, v in metric_sql('target', 'vol').items())}
FROM t GROUP BY ROLLUP (stock_id)"""

# Least squares over all training rows.
LINEAR_FIT_SQL = f"WITH {TRAINING_CTE}, {_ols('t')} SELECT w_vol, w_vol2, intercept, rows FROM coef"

# Least squares at bucket grain weighted by trade counts.
WEIGHTED_LINEAR_FIT_SQL = f"WITH {TRAINING_CTE}, {_ols('tb', 'n_trades')} SELECT w_vol, w_vol2, intercept, rows FROM coef"

# Least-squares prediction of every training row.
PREDICT_SQL = f"""WITH {TRAINING_CTE}, {_ols('t')}
SELECT stock_id, time_id, dup, w_vol * vol + w_vol2 * vol2 + intercept AS prediction FROM t, coef"""

# Linear baseline fitted on the first 70% of rows, scored on both parts.
LINEAR_JOB_SQL = f"""WITH {TRAINING_CTE}, {_TAIL}, {_COMPLEMENT}, {_ols('trn')},
p AS (SELECT CASE WHEN is_validation THEN 'validation' ELSE 'train' END AS part, target,
             w_vol * vol + w_vol2 * vol2 + intercept AS prediction FROM ts, coef)
SELECT part, COUNT(*) AS rows, {metric_sql()['mae']} AS mae, {metric_sql()['mse']} AS mse,
       {metric_sql()['mape']} AS mape, {metric_sql()['r2_epsilon']} AS r2
FROM p GROUP BY part"""

# Test buckets scored with the linear baseline.
SCORE_BOOK_LINEAR_SQL = f"""WITH {TRAINING_CTE}, {_TAIL}, {_COMPLEMENT}, {_ols('trn')},
tf AS (SELECT * FROM ({TEST_FEATURES_SQL}))
SELECT tf.row_id, w_vol * tf.vol + w_vol2 * tf.vol2 + intercept AS target FROM tf, coef"""

# The linear baseline's test predictions before and after a save and load.
MODEL_ROUNDTRIP_SQL = f"""WITH {TRAINING_CTE}, {_TAIL}, {_COMPLEMENT}, {_ols('trn')},
tf AS (SELECT * FROM ({TEST_FEATURES_SQL}))
SELECT tf.row_id, w_vol * tf.vol + w_vol2 * tf.vol2 + intercept AS before,
       w_vol * tf.vol + w_vol2 * tf.vol2 + intercept AS after FROM tf, coef"""


_BOOK_COLUMNS = [
    ("stock_id", "int"), ("time_id", "int"), ("seconds_in_bucket", "int"),
    ("bid_price1", "double"), ("ask_price1", "double"), ("bid_price2", "double"), ("ask_price2", "double"),
    ("bid_size1", "int"), ("ask_size1", "int"), ("bid_size2", "int"), ("ask_size2", "int"), ("seq", "bigint"),
]
_TRADE_COLUMNS = [
    ("stock_id", "int"), ("time_id", "int"), ("seconds_in_bucket", "int"),
    ("price", "double"), ("size", "int"), ("order_count", "int"),
]


def _present_sql(c: str, kind: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if kind == "double" else c


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """One row per column: min, max, missing, infinite and fractional counts, integer typing."""
    parts = []
    for c, kind in columns:
        v = f"CAST({_present_sql(c, kind)} AS DOUBLE)"
        frac = f"COUNT(CASE WHEN {v} <> FLOOR({v}) OR ABS({v}) = 'inf'::DOUBLE THEN 1 END)" if kind == "double" else "0"
        parts.append(
            f"SELECT '{c}' AS \"column\", {'FALSE' if kind == 'double' else 'TRUE'} AS int_typed, MIN({v}) AS min, MAX({v}) AS max, "
            f"COUNT(*) - COUNT({v}) AS n_missing, COUNT(CASE WHEN ABS({v}) = 'inf'::DOUBLE THEN 1 END) AS n_infinite, "
            f"{frac} AS n_fractional FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _narrow_sql(table: str, columns: list[tuple[str, str]]) -> str:
    lo = "CASE WHEN n_missing > 0 THEN min - 1 ELSE min END"
    return f"""WITH p AS ({_profile_sql(table, columns)}),
q AS (SELECT *, int_typed OR n_fractional = 0 AS integral, {lo} AS lo FROM p)
SELECT "column", n_missing > 0 AS flagged, n_missing AS n_filled,
       CASE WHEN NOT integral THEN 'FLOAT'
            WHEN lo IS NULL OR (lo >= -128 AND max <= 127) THEN 'TINYINT'
            WHEN lo >= -32768 AND max <= 32767 THEN 'SMALLINT'
            WHEN lo >= -2147483648 AND max <= 2147483647 THEN 'INT'
            WHEN lo >= -9223372036854775808 AND max <= 9223372036854775807 THEN 'BIGINT'
            ELSE 'FLOAT' END AS spark_type
FROM q"""


# Min, max and missing or non-finite values of every snapshot column.
PROFILE_COLUMNS_SQL = f"""WITH p AS ({_profile_sql('book_train', _BOOK_COLUMNS)})
SELECT "column", min, max, n_missing, n_missing + n_infinite > 0 AS nonfinite FROM p"""

# Whole-number columns of the book and trade tables.
DETECT_INTEGRAL_SQL = f"""WITH p AS (
  SELECT 'book_train' AS "table", * FROM ({_profile_sql('book_train', _BOOK_COLUMNS)})
  UNION ALL SELECT 'trade_train', * FROM ({_profile_sql('trade_train', _TRADE_COLUMNS)}))
SELECT "table", "column", int_typed OR n_fractional = 0 AS integral FROM p"""

# Narrow types of the book and trade columns after the sentinel fill.
NARROW_TYPES_SQL = f"""SELECT 'book_train' AS "table", "column", spark_type, flagged FROM ({_narrow_sql('book_train', _BOOK_COLUMNS)})
UNION ALL SELECT 'trade_train', "column", spark_type, flagged FROM ({_narrow_sql('trade_train', _TRADE_COLUMNS)})"""

# The per-column compaction plan of the trade table.
COMPACT_TABLE_SQL = f"SELECT \"column\", spark_type, flagged, n_filled FROM ({_narrow_sql('trade_train', _TRADE_COLUMNS)})"

# The trade table with missing values replaced by the column minimum minus one.
SENTINEL_FILL_SQL = "WITH m AS (SELECT " + ", ".join(
    f"MIN({_present_sql(c, k)}) AS m_{c}" for c, k in _TRADE_COLUMNS
) + " FROM trade_train)\nSELECT " + ", ".join(
    f"CASE WHEN {_present_sql(c, k)} IS NULL THEN CAST(m_{c} - 1 AS {'DOUBLE' if k == 'double' else 'INTEGER'}) ELSE {c} END AS {c}"
    for c, k in _TRADE_COLUMNS
) + "\nFROM trade_train, m"

# Largest gap between the cumulative shares of training and test buckets, per stock and for all (NULL).
FEATURE_DRIFT_SQL = f"""WITH b AS (
  SELECT stock_id, vol, vol2, 1 AS tr, 0 AS te FROM ({BOOK_FEATURES_SQL})
  UNION ALL SELECT stock_id, vol, vol2, 0, 1 FROM ({TEST_FEATURES_SQL})),
g AS (SELECT * FROM b UNION ALL SELECT NULL, vol, vol2, tr, te FROM b),
c AS (SELECT stock_id, SUM(tr) OVER s AS n, SUM(te) OVER s AS m,
        SUM(tr) OVER v1 AS n1, SUM(te) OVER v1 AS m1, SUM(tr) OVER v2 AS n2, SUM(te) OVER v2 AS m2
      FROM g WINDOW s AS (PARTITION BY stock_id), v1 AS (PARTITION BY stock_id ORDER BY ROUND(vol, 12)),
        v2 AS (PARTITION BY stock_id ORDER BY ROUND(vol2, 12)))
SELECT stock_id, CAST(MAX(n) AS BIGINT) AS train_buckets, CAST(MAX(m) AS BIGINT) AS test_buckets,
       MAX(ABS(n1 / NULLIF(n, 0) - m1 / NULLIF(m, 0))) AS vol_shift,
       MAX(ABS(n2 / NULLIF(n, 0) - m2 / NULLIF(m, 0))) AS vol2_shift
FROM c GROUP BY stock_id"""
