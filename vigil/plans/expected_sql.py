"""What the folder jobs return, stated as plain SQL over the same tables.

Each constant is a standalone query (DuckDB dialect) over views named like
the tables (``order_fact``, ``shipment_fact``, ``metric_history``, ...).  The
tests run them next to the Spark jobs of :mod:`vigil.plans.folder_jobs` and
compare the rows.  They restate definitions the simple way (one
``GROUP BY`` per metric, correlated lookups, set operations), which is exactly
what the Spark jobs avoid doing at scale.
"""

from __future__ import annotations

# The days of the first quarter of 2024, as labels.
_Q1_DAYS = (
    "SELECT strftime(d, '%Y-%m-%d') AS data_date "
    "FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)"
)

# Order rows of the first quarter labelled with their day of creation.
_Q1_ORDERS = (
    "SELECT strftime(CAST(createdts AS DATE), '%Y-%m-%d') AS data_date, * FROM order_fact "
    "WHERE createdts >= TIMESTAMP '2024-01-01 00:00:00' AND createdts < TIMESTAMP '2024-04-01 00:00:00'"
)


def _metric_expr(name: str, col: str) -> tuple[str, str]:
    """(per-group aggregate, value for the left-joined period) of one metric."""
    if name == "Size":
        return "count(*)", "COALESCE(a.v, 0)"
    if name == "Completeness":
        return f"count({col})::DOUBLE / count(*)", "a.v"
    if name == "CountDistinct":
        return f"count(DISTINCT {col})", "COALESCE(a.v, 0)"
    if name == "Minimum":
        return f"min({col})::DOUBLE", "a.v"
    if name == "Maximum":
        return f"max({col})::DOUBLE", "a.v"
    if name == "Mean":
        return f"avg({col})::DOUBLE", "a.v"
    if name == "Sum":
        return f"sum({col})::DOUBLE", "a.v"
    raise ValueError(name)


def _frequency_sub(rows: str, col: str, name: str, keys: str = "data_date") -> str:
    value = (
        "count(*) FILTER (WHERE cnt = 1)::DOUBLE / sum(cnt)"
        if name == "Uniqueness"
        else "count(*)::DOUBLE / sum(cnt)"
    )
    return (
        f"SELECT {keys}, {value} AS v FROM (SELECT {keys}, {col} AS x, count(*) AS cnt FROM ({rows}) r "
        f"WHERE {col} IS NOT NULL GROUP BY ALL) f GROUP BY {keys}"
    )


def _metric_rows(rows_sql: str, periods_sql: str, name: str, columns: list[str]) -> str:
    """``data_date, instance, value`` of one metric for each period of ``periods_sql``
    over rows of ``rows_sql`` labelled with their ``data_date``."""
    parts = []
    for c in columns:
        col = "1" if c == "*" else f'"{c}"'
        if name in ("Uniqueness", "Distinctness"):
            sub = _frequency_sub(rows_sql, col, name)
            value = "a.v"
        else:
            agg, value = _metric_expr(name, col)
            sub = f"SELECT data_date, {agg} AS v FROM ({rows_sql}) r GROUP BY data_date"
        parts.append(
            f"SELECT d.data_date, '{c}' AS instance, CAST({value} AS DOUBLE) AS value "
            f"FROM ({periods_sql}) d LEFT JOIN ({sub}) a USING (data_date)"
        )
    return "\nUNION ALL\n".join(parts)


def _daily_order_metric(name: str, columns: list[str]) -> str:
    return _metric_rows(_Q1_ORDERS, _Q1_DAYS, name, columns)


_ORDERS_WITH_COUNTRY = f"SELECT o.data_date, o.pk, o.p_totalprice, a.country_code FROM ({_Q1_ORDERS}) o LEFT JOIN delivery_address a ON o.p_deliveryaddress = a.address_id"
ORDERS_WITH_COUNTRY_PROFILE = "\nUNION ALL\n".join(
    f"SELECT data_date, '{name}' AS name, instance, value FROM ({_metric_rows(_ORDERS_WITH_COUNTRY, _Q1_DAYS, name, [column])})"
    for name, column in (("Size", "*"), ("Completeness", "country_code"), ("CountDistinct", "country_code"), ("Sum", "p_totalprice"), ("Distinctness", "pk"))
)


def _labelled(table: str, time_col: str | None, periods_sql: str) -> str:
    """Rows of ``table`` with the ``data_date`` of the period holding them."""
    if time_col is None:
        return f"SELECT p.data_date, t.* FROM ({periods_sql}) p CROSS JOIN {table} t"
    return (
        f"SELECT p.data_date, t.* FROM ({periods_sql}) p JOIN {table} t "
        f"ON t.{time_col} >= p.lo AND t.{time_col} < p.hi"
    )


def _profile_over_periods(
    table: str, time_col: str | None, periods_sql: str, pairs: list[tuple[str, str]], profile: str
) -> str:
    rows = _labelled(table, time_col, periods_sql)
    metrics = "\nUNION ALL\n".join(
        f"SELECT data_date, '{n}' AS name, instance, value FROM ({_metric_rows(rows, periods_sql, n, [c])})"
        for n, c in pairs
    )
    return _profile_rows(
        metrics,
        profile,
        "local",
        table,
        f"SELECT any_value(description) FROM profile_spec WHERE profile_name = '{profile}'",
    )


def _periods(*bounds: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{d}' AS data_date, TIMESTAMP '{lo}' AS lo, TIMESTAMP '{hi}' AS hi" for d, lo, hi in bounds
    )


DAILY_ORDER_SIZE = _daily_order_metric("Size", ["*"])
DAILY_ORDER_COMPLETENESS = _daily_order_metric(
    "Completeness", ["pk", "p_calculated", "p_totalprice", "p_deliveryaddress", "order_status", "order_note"]
)
DAILY_ORDER_COUNT_DISTINCT = _daily_order_metric(
    "CountDistinct", ["pk", "customer_id", "p_deliveryaddress", "order_status"]
)
DAILY_ORDER_MAXIMUM = _daily_order_metric("Maximum", ["p_totalprice", "pk", "p_calculated"])
DAILY_ORDER_MINIMUM = _daily_order_metric("Minimum", ["p_totalprice", "pk", "p_calculated"])
DAILY_ORDER_MEAN = _daily_order_metric("Mean", ["p_totalprice", "p_calculated"])
DAILY_ORDER_SUM = _daily_order_metric("Sum", ["pk", "p_totalprice", "p_calculated"])
DAILY_ORDER_UNIQUENESS = _daily_order_metric("Uniqueness", ["pk", "customer_id", "p_deliveryaddress"])
DAILY_ORDER_DISTINCTNESS = _daily_order_metric("Distinctness", ["pk", "customer_id", "p_deliveryaddress"])

DAILY_ORDER_COMPLIANCE = f"""
WITH preds AS (
  SELECT DISTINCT predicate FROM check_spec WHERE table_name = 'order_fact' AND predicate IS NOT NULL
), r AS ({_Q1_ORDERS}),
hits AS (
  SELECT data_date, 'p_totalprice>5000' AS predicate, count(*) FILTER (WHERE p_totalprice > 5000) AS m, count(*) AS n FROM r GROUP BY data_date
  UNION ALL
  SELECT data_date, 'p_totalprice < 0', count(*) FILTER (WHERE p_totalprice < 0), count(*) FROM r GROUP BY data_date
  UNION ALL
  SELECT data_date, 'upper(trim(order_status)) in (''OPEN'',''SHIPPED'',''DELIVERED'',''CANCELLED'',''RETURNED'')',
         count(*) FILTER (WHERE upper(trim(order_status)) IN ('OPEN','SHIPPED','DELIVERED','CANCELLED','RETURNED')), count(*)
  FROM r GROUP BY data_date
)
SELECT d.data_date, p.predicate, COALESCE(h.m, 0)::BIGINT AS matches, h.m::DOUBLE / h.n AS value
FROM ({_Q1_DAYS}) d CROSS JOIN preds p LEFT JOIN hits h ON h.data_date = d.data_date AND h.predicate = p.predicate
"""


def _whole_table_metric(table: str, name: str, col: str) -> str:
    c = f'"{col}"'
    if name in ("Uniqueness", "Distinctness"):
        sub = _frequency_sub(f"SELECT 1 AS k, * FROM {table}", c, name, keys="k")
        return f"SELECT '{name}' AS name, '{col}' AS instance, (SELECT v FROM ({sub}) s)::DOUBLE AS value"
    if name == "Size":
        return f"SELECT 'Size' AS name, '*' AS instance, (SELECT count(*) FROM {table})::DOUBLE AS value"
    agg, _ = _metric_expr(name, c)
    return f"SELECT '{name}' AS name, '{col}' AS instance, (SELECT {agg} FROM {table})::DOUBLE AS value"


def _shipment_profile() -> str:
    parts = [_whole_table_metric("shipment_fact", "Size", "*")]
    for c in ["order_pk", "carrier", "shipped_at_text", "tracking_code", "declared_value", "weight_kg"]:
        for n in ("Completeness", "CountDistinct", "Uniqueness", "Distinctness"):
            parts.append(_whole_table_metric("shipment_fact", n, c))
    for c in ["order_pk", "weight_kg", "declared_value"]:
        for n in ("Minimum", "Maximum", "Mean", "Sum"):
            parts.append(_whole_table_metric("shipment_fact", n, c))
    return "\nUNION ALL\n".join(parts)


SHIPMENT_PROFILE = _shipment_profile()


def _period_rows(periods_sql: str) -> str:
    return f"""
SELECT p.data_date, p.period_start, p.period_end,
       (SELECT count(*) FROM order_fact o WHERE o.createdts >= p.period_start AND o.createdts < p.period_end)::BIGINT AS rows
FROM ({periods_sql}) p
"""


PERIODS_DAILY = _period_rows(
    "SELECT strftime(d, '%Y-%m-%d') AS data_date, d::TIMESTAMP AS period_start, (d + INTERVAL 1 DAY)::TIMESTAMP AS period_end "
    "FROM generate_series(DATE '2024-01-01', DATE '2024-04-04', INTERVAL 1 DAY) t(d)"
)
PERIODS_MONTHLY = _period_rows(
    "SELECT '2024-01-01' AS data_date, TIMESTAMP '2024-01-01' AS period_start, TIMESTAMP '2024-02-01' AS period_end "
    "UNION ALL SELECT '2024-02-01', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-15'"
)
PERIODS_YEARLY = _period_rows(
    "SELECT '2023-01-01' AS data_date, TIMESTAMP '2023-01-01' AS period_start, TIMESTAMP '2024-01-01' AS period_end "
    "UNION ALL SELECT '2024-01-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-10'"
)
PERIODS_PREVIOUS_DAY = _period_rows(
    "SELECT '2024-03-14' AS data_date, TIMESTAMP '2024-03-14' AS period_start, TIMESTAMP '2024-03-15' AS period_end"
)
PERIODS_WHOLE_TABLE = (
    "SELECT '2024-03-15' AS data_date, NULL::TIMESTAMP AS period_start, NULL::TIMESTAMP AS period_end, "
    "(SELECT count(*) FROM order_fact)::BIGINT AS rows"
)

ORDERS_ON_LEAP_DAY = (
    "SELECT * FROM order_fact WHERE createdts >= TIMESTAMP '2024-02-29 00:00:00' "
    "AND createdts < TIMESTAMP '2024-03-01 00:00:00'"
)
ORDERS_RELATIVE_PERIOD = (
    "SELECT * FROM order_fact WHERE createdts >= TIMESTAMP '2024-03-05 00:00:00' "
    "AND createdts < TIMESTAMP '2024-03-13 00:00:00'"
)
ORDERS_OF_FEBRUARY = (
    "SELECT * FROM order_fact WHERE createdts >= TIMESTAMP '2024-02-01 00:00:00' "
    "AND createdts < TIMESTAMP '2024-03-01 00:00:00'"
)
SHIPMENTS_WITHOUT_MARKER = "SELECT * FROM shipment_fact WHERE NOT contains(shipped_at_text, chr(226) || chr(149) || chr(172))"
SHIPMENTS_SHIPPED_IN_FEBRUARY = """
SELECT * EXCLUDE (t) FROM (
  SELECT *, COALESCE(try_strptime(shipped_at_text, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(shipped_at_text, '%Y-%m-%dT%H:%M:%S'),
                     try_strptime(shipped_at_text, '%Y-%m-%d')) AS t
  FROM shipment_fact WHERE NOT contains(shipped_at_text, chr(226) || chr(149) || chr(172))
) WHERE t >= TIMESTAMP '2024-02-01' AND t < TIMESTAMP '2024-03-01'
"""

# Newest version of every key of the results history, then the failures.
CURRENT_FAILED_CONSTRAINTS = """
SELECT * FROM (
  SELECT DISTINCT * FROM check_history
  QUALIFY row_number() OVER (PARTITION BY "check", constraint_id, data_date, input_source, table_name
                             ORDER BY run_timestamp DESC) = 1
) WHERE constraint_status = 'Failure'
"""

CURRENT_METRICS = """
SELECT DISTINCT * FROM metric_history
QUALIFY row_number() OVER (PARTITION BY instance, name, data_date, profile_name, input_source, table_name
                           ORDER BY run_timestamp DESC) = 1
"""
CURRENT_RESULTS = """
SELECT DISTINCT * FROM check_history
QUALIFY row_number() OVER (PARTITION BY "check", constraint_id, data_date, input_source, table_name
                           ORDER BY run_timestamp DESC) = 1
"""
ALL_METRICS = "SELECT * FROM metric_history"
METRICS_FAR_FROM_EARLIER_ONES = f"""
WITH m AS (SELECT * FROM ({CURRENT_METRICS}) WHERE value IS NOT NULL AND isfinite(value))
SELECT a.instance, a.name, a.data_date, a.profile_name, a.input_source, a.table_name, a.value,
       count(b.value)::BIGINT AS earlier, avg(b.value) AS mean,
       CASE WHEN count(b.value) < 2 THEN NULL
            WHEN min(b.value) = max(b.value) THEN a.value <> min(b.value)
            ELSE abs(a.value - avg(b.value)) > 3 * stddev_samp(b.value) END AS anomalous
FROM m a LEFT JOIN m b
  ON a.instance = b.instance AND a.name = b.name AND a.profile_name = b.profile_name
 AND a.input_source = b.input_source AND a.table_name = b.table_name AND b.data_date < a.data_date
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
METRICS_KNOWN_BY_EACH_DAY = f"""
WITH s AS (SELECT DISTINCT instance, name, profile_name, input_source, table_name FROM metric_history),
     a AS (SELECT * FROM s CROSS JOIN ({_Q1_DAYS}) d),
     v AS (SELECT * FROM ({CURRENT_METRICS}) WHERE value IS NOT NULL)
SELECT a.instance, a.name, a.profile_name, a.input_source, a.table_name, a.data_date AS as_of_date, v.value,
       v.data_date AS value_date, date_diff('day', v.data_date::DATE, a.data_date::DATE) AS age_days
FROM a ASOF LEFT JOIN v
  ON a.instance = v.instance AND a.name = v.name AND a.profile_name = v.profile_name
 AND a.input_source = v.input_source AND a.table_name = v.table_name AND a.data_date >= v.data_date
"""
ORDER_KEYS_THAT_ARRIVE_AGAIN = """
WITH a AS (
  SELECT strftime(CAST(loaded_at AS DATE), '%Y-%m-%d') AS data_date, pk, count(*) AS arrivals
  FROM order_fact WHERE pk IS NOT NULL GROUP BY ALL
), f AS (SELECT data_date, pk, min(data_date) OVER (PARTITION BY pk) AS first_date, arrivals FROM a)
SELECT * FROM f WHERE data_date > first_date
"""
SHIPMENTS_RECEIVED_IN_FEBRUARY = """
SELECT * FROM shipment_fact WHERE received_at >= TIMESTAMP '2024-02-01' AND received_at < TIMESTAMP '2024-03-01'
"""

HISTORY_PARTITIONS = """
SELECT input_source, table_name, data_date, profile_name, count(*)::BIGINT AS rows
FROM (""" + CURRENT_METRICS + """) GROUP BY ALL
"""

ORDER_KEYS_ON_ONE_SIDE = """
WITH a AS (SELECT DISTINCT pk AS key FROM order_fact),
     b AS (SELECT DISTINCT order_pk AS key FROM shipment_fact)
SELECT key, 'first' AS side FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.key IS NOT DISTINCT FROM a.key)
UNION ALL
SELECT key, 'second' FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.key IS NOT DISTINCT FROM b.key)
"""

DAILY_ORDER_KEYS_ON_ONE_SIDE = f"""
WITH a AS (SELECT DISTINCT strftime(CAST(createdts AS DATE), '%Y-%m-%d') AS data_date, pk AS key FROM order_fact
           WHERE createdts >= TIMESTAMP '2024-01-01' AND createdts < TIMESTAMP '2024-04-01'),
     b AS (SELECT DISTINCT strftime(CAST(received_at AS DATE), '%Y-%m-%d') AS data_date, order_pk AS key FROM shipment_fact
           WHERE received_at >= TIMESTAMP '2024-01-01' AND received_at < TIMESTAMP '2024-04-01'),
     c AS (SELECT d.data_date,
                  (SELECT count(key) FROM a WHERE a.data_date = d.data_date) AS n1,
                  (SELECT count(key) FROM b WHERE b.data_date = d.data_date) AS n2
           FROM ({_Q1_DAYS}) d),
     bad AS (SELECT data_date FROM c WHERE n1 <> n2)
SELECT a.data_date, a.key, 'first' AS side FROM a JOIN bad USING (data_date)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.data_date = a.data_date AND b.key IS NOT DISTINCT FROM a.key)
UNION ALL
SELECT b.data_date, b.key, 'second' FROM b JOIN bad USING (data_date)
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.data_date = b.data_date AND a.key IS NOT DISTINCT FROM b.key)
"""

SNAPSHOT_OF_FEBRUARY_14 = (
    "SELECT * FROM order_fact WHERE createdts >= TIMESTAMP '2024-02-14' AND createdts < TIMESTAMP '2024-02-15'"
)

DAILY_ORDER_STATE = f"""
WITH r AS ({_Q1_ORDERS}),
cols AS (
  SELECT data_date, 'pk' AS instance, pk::DOUBLE AS v FROM r
  UNION ALL SELECT data_date, 'p_calculated', p_calculated::DOUBLE FROM r
  UNION ALL SELECT data_date, 'p_totalprice', p_totalprice FROM r
  UNION ALL SELECT data_date, 'p_deliveryaddress', p_deliveryaddress::DOUBLE FROM r
),
agg AS (SELECT data_date, instance, count(*) AS rows, count(v) AS non_null, sum(v) AS sum, min(v) AS min, max(v) AS max
        FROM cols GROUP BY ALL)
SELECT d.data_date, i.instance, COALESCE(a.rows, 0)::BIGINT AS rows, COALESCE(a.non_null, 0)::BIGINT AS non_null,
       a.sum, a.min, a.max
FROM ({_Q1_DAYS}) d
CROSS JOIN (VALUES ('pk'), ('p_calculated'), ('p_totalprice'), ('p_deliveryaddress')) i(instance)
LEFT JOIN agg a ON a.data_date = d.data_date AND a.instance = i.instance
"""


def _profile_rows(metric_rows_sql: str, profile: str, source: str, table: str, description_sql: str) -> str:
    return f"""
SELECT instance, name, value, TIMESTAMP '2024-03-15 06:00:00' AS run_timestamp, data_date,
       '{profile}' AS profile_name, '{source}' AS input_source, '{table}' AS table_name,
       ({description_sql}) AS description
FROM ({metric_rows_sql}) m
"""


def _daily_profile_of_orders() -> str:
    pairs = [
        ("Completeness", "pk"),
        ("Completeness", "p_calculated"),
        ("Completeness", "p_totalprice"),
        ("Completeness", "p_deliveryaddress"),
        ("CountDistinct", "pk"),
        ("CountDistinct", "p_deliveryaddress"),
        ("Maximum", "p_totalprice"),
        ("Minimum", "p_totalprice"),
        ("Mean", "p_totalprice"),
        ("Uniqueness", "pk"),
        ("Distinctness", "pk"),
        ("Sum", "pk"),
        ("Sum", "p_totalprice"),
    ]
    parts = [f"SELECT data_date, '{n}' AS name, instance, value FROM ({_daily_order_metric(n, [c])})" for n, c in pairs]
    return "\nUNION ALL\n".join(parts)


DAILY_ORDER_PROFILE_METRICS = _daily_profile_of_orders()
DAILY_ORDER_PROFILE = _profile_rows(
    DAILY_ORDER_PROFILE_METRICS,
    "order_fact_daily",
    "local",
    "order_fact",
    "SELECT any_value(description) FROM profile_spec WHERE profile_name = 'order_fact_daily'",
)


def _rule_lookup(days_sql: str, rule_filter: str = "TRUE") -> str:
    """Each rule's two stored metrics per period: newest run wins, ties to the smaller profile."""
    return f"""
WITH rules AS (
  SELECT rule_name, rule_date, 'first' AS side, first_ref AS ref FROM metric_rule WHERE {rule_filter}
  UNION ALL
  SELECT rule_name, rule_date, 'second', second_ref FROM metric_rule WHERE {rule_filter}
),
keys AS (
  SELECT r.rule_name, r.side, d.data_date,
         r.ref.input_source AS s, r.ref.table_name AS t, r.ref.name AS n, r.ref.instance AS i,
         CASE WHEN r.rule_date IS NULL THEN d.data_date
              WHEN upper(r.rule_date) LIKE 'CURRENT_DATE_MINUS_%'
                THEN strftime(DATE '2024-03-15' - CAST(substr(r.rule_date, 20) AS INTEGER) * INTERVAL 1 DAY, '%Y-%m-%d')
              ELSE r.rule_date END AS lookup_date
  FROM rules r CROSS JOIN ({days_sql}) d
)
SELECT k.rule_name, k.side, k.data_date, w.value, w.profile_name
FROM keys k LEFT JOIN LATERAL (
  SELECT h.value, h.profile_name FROM metric_history h
  WHERE h.input_source = k.s AND h.table_name = k.t AND h.name = k.n AND h.instance = k.i AND h.data_date = k.lookup_date
  ORDER BY h.run_timestamp DESC, h.profile_name ASC LIMIT 1
) w ON TRUE
"""


RULE_LOOKUP = _rule_lookup(_Q1_DAYS)


def _compare(sign: str, left: str, right: str) -> str:
    return (
        f"CASE {sign} WHEN '>' THEN {left} > {right} WHEN '<' THEN {left} < {right} "
        f"WHEN '>=' THEN {left} >= {right} WHEN '<=' THEN {left} <= {right} WHEN '=' THEN {left} = {right} END"
    )


def _ratio_rules(days_sql: str, rule_filter: str) -> str:
    return f"""
WITH l AS ({_rule_lookup(days_sql, rule_filter)}),
p AS (
  SELECT rule_name, data_date,
         max(value) FILTER (WHERE side = 'first') AS f, max(value) FILTER (WHERE side = 'second') AS s
  FROM l GROUP BY ALL
),
o AS (
  SELECT p.*, m.compare_sign, m.compare_value,
         CASE WHEN f IS NULL OR s IS NULL OR isnan(f) OR isnan(s) OR s = 0 THEN NULL ELSE f / s END AS obs
  FROM p JOIN metric_rule m USING (rule_name)
),
v AS (
  SELECT *, CASE WHEN obs IS NOT NULL AND NOT isnan(obs) AND COALESCE({_compare('compare_sign', 'obs', 'compare_value')}, FALSE)
                 THEN 'Success' ELSE 'Failure' END AS st
  FROM o
)
SELECT rule_name AS constraint_id, data_date, obs AS observed_value, st AS constraint_status,
       'Warning' AS check_level, CASE st WHEN 'Success' THEN 'Success' ELSE 'Warning' END AS check_status
FROM v
"""


RATIO_RULES = _ratio_rules(_Q1_DAYS, "contains(lower(rule_name), 'hasratio')")

COMPARE_RULES = f"""
WITH l AS ({_rule_lookup(_Q1_DAYS, "contains(lower(rule_name), 'iscompare')")}),
p AS (
  SELECT rule_name, data_date,
         max(value) FILTER (WHERE side = 'first') AS f, max(value) FILTER (WHERE side = 'second') AS s
  FROM l GROUP BY ALL
),
v AS (
  SELECT p.*, CASE WHEN f IS NOT NULL AND s IS NOT NULL AND NOT isnan(f) AND NOT isnan(s)
                        AND COALESCE({_compare('m.compare_sign', 'f', 's')}, FALSE)
                   THEN 'Success' ELSE 'Failure' END AS st
  FROM p JOIN metric_rule m USING (rule_name)
)
SELECT rule_name AS constraint_id, data_date, f AS observed_value, st AS constraint_status,
       'Warning' AS check_level, CASE st WHEN 'Success' THEN 'Success' ELSE 'Warning' END AS check_status,
       s AS second_value
FROM v
"""

PINNED_RATIO_RULE = f"""
SELECT constraint_id, data_date, observed_value, constraint_status FROM ({_ratio_rules(
    "SELECT '2024-01-01' AS data_date UNION ALL SELECT '2024-02-01' UNION ALL SELECT '2024-03-01'",
    "rule_name = 'hasratio_pinned'",
)})
"""

MONTHLY_ORDER_PROFILE = _profile_over_periods(
    "order_fact",
    "createdts",
    _periods(("2024-01-01", "2024-01-01", "2024-02-01"), ("2024-02-01", "2024-02-01", "2024-03-15")),
    [("CountDistinct", "pk"), ("CountDistinct", "customer_id"), ("Sum", "p_totalprice"), ("Uniqueness", "pk")],
    "order_fact_monthly",
)

YEARLY_SHIPMENT_PROFILE = _profile_over_periods(
    "shipment_fact",
    "received_at",
    _periods(("2023-01-01", "2023-01-01", "2024-01-01"), ("2024-01-01", "2024-01-01", "2024-03-20")),
    [("CountDistinct", "order_pk"), ("Distinctness", "order_pk")],
    "shipment_fact_yearly",
)

WHOLE_ADDRESS_PROFILE = _profile_over_periods(
    "delivery_address",
    None,
    "SELECT '2024-03-15' AS data_date",
    [
        ("Completeness", "postcode"),
        ("Completeness", "country_code"),
        ("CountDistinct", "address_id"),
        ("CountDistinct", "customer_id"),
        ("Uniqueness", "address_id"),
    ],
    "delivery_address_all",
)

RECENT_SHIPMENT_PROFILE = _profile_over_periods(
    "shipment_fact",
    "received_at",
    "SELECT strftime(d, '%Y-%m-%d') AS data_date, d::TIMESTAMP AS lo, (d + INTERVAL 1 DAY)::TIMESTAMP AS hi "
    "FROM generate_series(DATE '2024-03-08', DATE '2024-03-14', INTERVAL 1 DAY) t(d)",
    [
        ("Completeness", "order_pk"),
        ("Completeness", "weight_kg"),
        ("Completeness", "shipped_at_text"),
        ("CountDistinct", "order_pk"),
        ("Mean", "weight_kg"),
        ("Maximum", "weight_kg"),
    ],
    "shipment_fact_daily",
)

# Monthly metrics of the daily profile's pairs, computed directly from rows.
MONTHLY_FROM_DAILY_PAIRS = f"""
SELECT data_date, name, instance, value FROM ({_profile_over_periods(
    "order_fact",
    "createdts",
    _periods(
        ("2024-01-01", "2024-01-01", "2024-02-01"),
        ("2024-02-01", "2024-02-01", "2024-03-01"),
        ("2024-03-01", "2024-03-01", "2024-04-01"),
    ),
    [
        ("Completeness", "pk"),
        ("Completeness", "p_calculated"),
        ("Completeness", "p_totalprice"),
        ("Completeness", "p_deliveryaddress"),
        ("CountDistinct", "pk"),
        ("CountDistinct", "p_deliveryaddress"),
        ("Maximum", "p_totalprice"),
        ("Minimum", "p_totalprice"),
        ("Mean", "p_totalprice"),
        ("Uniqueness", "pk"),
        ("Distinctness", "pk"),
        ("Sum", "pk"),
        ("Sum", "p_totalprice"),
    ],
    "order_fact_daily",
)})
"""


# ---------------------------------------------------------------- constraint verdicts

# The periods of the suite's four checks, as of 2024-03-15.
_CHECK_PERIODS = """
SELECT 'orders_daily_check' AS check_name, strftime(d, '%Y-%m-%d') AS data_date, d::TIMESTAMP AS lo,
       (d + INTERVAL 1 DAY)::TIMESTAMP AS hi
FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
UNION ALL
SELECT 'orders_recent_check', strftime(d, '%Y-%m-%d'), d::TIMESTAMP, (d + INTERVAL 1 DAY)::TIMESTAMP
FROM generate_series(DATE '2024-03-12', DATE '2024-03-14', INTERVAL 1 DAY) t(d)
UNION ALL SELECT 'shipments_monthly_check', '2024-01-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01'
UNION ALL SELECT 'shipments_monthly_check', '2024-02-01', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01'
UNION ALL SELECT 'shipments_monthly_check', '2024-03-01', TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01'
UNION ALL SELECT 'address_check', '2024-03-15', NULL, NULL
"""

# Each checked table: its period column (NULL: whole table), a column that is
# never NULL (to count rows through an outer join), its columns and its
# numeric columns.
_CHECK_TABLES = {
    "order_fact": (
        "createdts",
        "loaded_at",
        ["pk", "createdts", "loaded_at", "customer_id", "p_deliveryaddress", "p_calculated", "p_totalprice",
         "currency", "order_status", "channel", "order_note"],
        ["pk", "customer_id", "p_deliveryaddress", "p_calculated", "p_totalprice"],
    ),
    "shipment_fact": (
        "received_at",
        "shipment_id",
        ["shipment_id", "order_pk", "carrier", "shipped_at_text", "received_at", "weight_kg", "declared_value",
         "shipment_status", "tracking_code"],
        ["shipment_id", "order_pk", "weight_kg", "declared_value"],
    ),
    "delivery_address": (
        None,
        "address_id",
        ["address_id", "customer_id", "line1", "city", "postcode", "country_code", "valid_from"],
        ["address_id", "customer_id"],
    ),
}

# The suite's predicates in DuckDB's dialect, keyed by their Spark SQL text.
_PREDICATES = {
    "p_totalprice>5000": "r.p_totalprice > 5000",
    "p_totalprice < 0": "r.p_totalprice < 0",
    "upper(trim(order_status)) in ('OPEN','SHIPPED','DELIVERED','CANCELLED','RETURNED')":
        "upper(trim(r.order_status)) IN ('OPEN','SHIPPED','DELIVERED','CANCELLED','RETURNED')",
    "weight_kg > 0": "r.weight_kg > 0",
    "country_code rlike '^[A-Z]{2}$'": "regexp_matches(r.country_code, '^[A-Z]{2}$')",
}


def _by_column(columns: list[str], cast: str) -> str:
    return "CASE s.column_name " + " ".join(f"WHEN '{c}' THEN r.\"{c}\"::{cast}" for c in columns) + " END"


def _by_predicate(tables_predicates: dict) -> str:
    return "CASE s.predicate " + " ".join(
        "WHEN '" + k.replace("'", "''") + f"' THEN {v}" for k, v in tables_predicates.items()
    ) + " END"


def _check_rows(ctype: str) -> str:
    """``constraint_key, data_date, n_rows, non_null, total, matches`` per constraint and period."""
    parts = []
    for table, (time_col, filled, columns, numeric) in _CHECK_TABLES.items():
        on = "TRUE" if time_col is None else f"r.{time_col} >= p.lo AND r.{time_col} < p.hi"
        preds = {k: v for k, v in _PREDICATES.items() if any(f"r.{c}" in v for c in columns)}
        parts.append(
            f"""
SELECT s.constraint_key, p.data_date,
       count(r.{filled}) AS n_rows,
       count({_by_column(columns, 'VARCHAR')}) AS non_null,
       sum({_by_column(numeric, 'DOUBLE')}) AS total,
       count(*) FILTER (WHERE {_by_predicate(preds)}) AS matches
FROM check_spec s JOIN ({_CHECK_PERIODS}) p ON p.check_name = s.check_name
LEFT JOIN {table} r ON {on}
WHERE s.table_name = '{table}' AND lower(s.constraint_type) = '{ctype}'
GROUP BY ALL"""
        )
    return "\nUNION ALL\n".join(parts)


def _unique_rows() -> str:
    parts = []
    for table, (time_col, _filled, columns, _numeric) in _CHECK_TABLES.items():
        on = "TRUE" if time_col is None else f"r.{time_col} >= p.lo AND r.{time_col} < p.hi"
        parts.append(
            f"""
SELECT s.constraint_key, p.data_date, {_by_column(columns, 'VARCHAR')} AS v
FROM check_spec s JOIN ({_CHECK_PERIODS}) p ON p.check_name = s.check_name
LEFT JOIN {table} r ON {on}
WHERE s.table_name = '{table}' AND lower(s.constraint_type) = 'isunique'"""
        )
    return "\nUNION ALL\n".join(parts)


def _verdict(observed: str, ctype: str) -> str:
    if ctype in ("iscomplete", "isunique"):
        passes = f"{observed} = 1"
        obs = observed
    else:
        passes = _compare("s.op", observed, "s.threshold")
        obs = f"CASE WHEN s.op IN ('>', '<', '>=', '<=', '=') THEN {observed} END"
    return f"""
SELECT s.constraint_key AS constraint_id, o.data_date, ({obs})::DOUBLE AS observed_value,
       CASE WHEN ({obs}) IS NOT NULL AND NOT isnan(({obs})::DOUBLE) AND COALESCE({passes}, FALSE)
            THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM o JOIN check_spec s ON s.constraint_key = o.constraint_key
"""


def _check_of_type(ctype: str, observed: str) -> str:
    return f"WITH o AS ({_check_rows(ctype)})\n{_verdict(observed, ctype)}"


CHECKS_IS_COMPLETE = _check_of_type("iscomplete", "o.non_null::DOUBLE / NULLIF(o.n_rows, 0)")
CHECKS_HAS_COMPLETENESS = _check_of_type("hascompleteness", "o.non_null::DOUBLE / NULLIF(o.n_rows, 0)")
CHECKS_HAS_SIZE = _check_of_type("hassize", "o.n_rows::DOUBLE")
CHECKS_HAS_SUM = _check_of_type("hassum", "o.total")
CHECKS_SATISFIES_COUNT = _check_of_type("satisfiescount", "o.matches::DOUBLE")
CHECKS_SATISFIES = _check_of_type("satisfies", "o.matches::DOUBLE / NULLIF(o.n_rows, 0)")
CHECKS_IS_UNIQUE = f"""
WITH f AS (SELECT constraint_key, data_date, v, count(*) AS cnt FROM ({_unique_rows()}) u GROUP BY ALL),
o AS (
  SELECT constraint_key, data_date,
         count(*) FILTER (WHERE v IS NOT NULL AND cnt = 1)::DOUBLE / NULLIF(sum(cnt) FILTER (WHERE v IS NOT NULL), 0) AS u
  FROM f GROUP BY ALL
)
{_verdict("o.u", "isunique")}
"""

# Orders without their address and shipments without their order, per day.
ORPHANED_REFERENCES = f"""
WITH refs AS (
  SELECT 'order_address' AS reference, createdts AS moment, p_deliveryaddress AS key,
         p_deliveryaddress IN (SELECT address_id FROM delivery_address WHERE address_id IS NOT NULL) AS found FROM order_fact
  UNION ALL
  SELECT 'shipment_order', received_at, order_pk, order_pk IN (SELECT pk FROM order_fact WHERE pk IS NOT NULL) FROM shipment_fact
), counted AS (
  SELECT r.reference, d.data_date, count(key) AS filled, count(key) FILTER (WHERE NOT found) AS orphans,
         count(DISTINCT key) FILTER (WHERE NOT found) AS orphan_keys
  FROM ({_Q1_DAYS}) d CROSS JOIN (VALUES ('order_address'), ('shipment_order')) r(reference)
  LEFT JOIN refs ON refs.reference = r.reference AND strftime(CAST(moment AS DATE), '%Y-%m-%d') = d.data_date
  GROUP BY ALL
)
SELECT *, (filled - orphans) / NULLIF(filled, 0)::DOUBLE AS observed_value,
       CASE WHEN filled > 0 AND orphans = 0 THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM counted
"""

# Failures that share the latest pass before them, with the first pass after them.
RUNS_OF_FAILURES = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "check", constraint_id, data_date, input_source, table_name ORDER BY run_timestamp DESC) AS version
  FROM check_history
), series AS (
  SELECT *, constraint_status IS NOT DISTINCT FROM 'Failure' AS failed FROM ranked WHERE version = 1
), bounded AS (
  SELECT *, max(data_date) FILTER (WHERE NOT failed) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pass_before,
         min(data_date) FILTER (WHERE NOT failed) OVER (s ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pass_after
  FROM series WINDOW s AS (PARTITION BY "check", constraint_id, input_source, table_name ORDER BY data_date)
)
SELECT "check", constraint_id, input_source, table_name, min(data_date) AS first_date, max(data_date) AS last_date,
       count(*) AS failures, any_value(pass_after) AS resolved_date
FROM bounded WHERE failed GROUP BY "check", constraint_id, input_source, table_name, pass_before
"""


def _suggestions(table: str, time_col: str, column: str, kind: str) -> str:
    """What one column kept to before March, with the days of March that break it."""
    negative = f"count(*) FILTER (WHERE {column} < 0 AND NOT isnan({column}::DOUBLE))" if kind == "number" else "NULL"
    values = f"(SELECT DISTINCT {column} AS v FROM r WHERE day < '2024-03' AND {column} IS NOT NULL)"
    strange = f"count(*) FILTER (WHERE {column} NOT IN (SELECT v FROM {values}))" if kind == "text" else "NULL"
    few = f"(SELECT count(*) BETWEEN 1 AND 30 FROM {values})" if kind == "text" else "FALSE"
    allowed = f"(SELECT list_sort(list(v)) FROM {values})" if kind == "text" else "NULL::VARCHAR[]"
    return f"""
SELECT * FROM (
  WITH r AS (
    SELECT strftime(CAST(_at AS DATE), '%Y-%m-%d') AS day, {column} FROM (SELECT *, {time_col} AS _at FROM {table})
    WHERE _at >= TIMESTAMP '2024-01-01 00:00:00' AND _at < TIMESTAMP '2024-04-01 00:00:00'
  ), d AS (
    SELECT day, day < '2024-03' AS learned, count({column}) / count(*)::DOUBLE AS share,
           count({column}) - count(DISTINCT {column}) AS repeats, {negative} AS negative, {strange} AS strange
    FROM r GROUP BY day
  ), low AS (SELECT min(share) AS lowest, max(share) AS highest FROM d WHERE learned),
  rules AS (
    SELECT CASE WHEN lowest = 1 THEN 'isComplete' ELSE 'hasCompleteness' END AS constraint_type,
           CASE WHEN lowest < 1 THEN lowest END AS threshold, NULL::VARCHAR[] AS allowed, learned, share < lowest AS broken FROM d, low
    UNION ALL SELECT 'isUnique', NULL, NULL, learned, repeats > 0 FROM d
    UNION ALL SELECT 'isNonNegative', NULL, NULL, learned, negative > 0 FROM d WHERE negative IS NOT NULL
    UNION ALL SELECT 'isContainedIn', NULL, {allowed}, learned, strange > 0 FROM d WHERE {few}
  )
  SELECT '{table}' AS table_name, '{column}' AS column_name, constraint_type, threshold, allowed,
         count(*) FILTER (WHERE broken AND NOT learned) AS failed_days
  FROM rules WHERE (SELECT highest FROM low) > 0
  GROUP BY ALL HAVING count(*) FILTER (WHERE broken AND learned) = 0
)"""


_SUGGESTED_COLUMNS = {
    ("order_fact", "createdts"): {
        "number": ["pk", "customer_id", "p_deliveryaddress", "p_calculated", "p_totalprice"],
        "text": ["currency", "order_status", "channel", "order_note"],
        "time": ["createdts", "loaded_at"],
    },
    ("shipment_fact", "received_at"): {
        "number": ["shipment_id", "order_pk", "weight_kg", "declared_value"],
        "text": ["carrier", "shipped_at_text", "shipment_status", "tracking_code"],
        "time": ["received_at"],
    },
}

CONSTRAINTS_KEPT_UNTIL_MARCH = "\nUNION ALL\n".join(
    _suggestions(table, time_col, column, kind)
    for (table, time_col), kinds in _SUGGESTED_COLUMNS.items()
    for kind, columns in kinds.items()
    for column in columns
)
