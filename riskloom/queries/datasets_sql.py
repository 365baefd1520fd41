"""Reference DuckDB SQL for the dataset queries, written for clarity rather than scale."""

from riskloom.queries.cards_sql import TEMPORAL_SPLIT
from riskloom.queries.features_sql import CLEAN_TRANSACTIONS


def histogram_sql(query: str, group_column: str, value_column: str) -> str:
    """Build SQL for a 50-bin histogram of ``value_column`` per ``group_column`` in ``query``."""
    return f"""
    WITH ranged AS (
        SELECT {group_column}, {value_column} AS x, if(min(x) OVER own = max(x) OVER own, 0.5, 0) AS padding,
            min(x) OVER own - padding AS low, (max(x) OVER own + padding - low) / 50 AS width
        FROM ({query}) WINDOW own AS (PARTITION BY {group_column})
    )
    SELECT {group_column}, bin::INT AS bin_no, low + bin * width AS bin_low,
        low + (bin + 1) * width AS bin_high,
        count(*) FILTER (least(floor((x - low) / width), 49) = bin) AS row_count,
        row_count / (count(*) * width) AS density
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranged)
    GROUP BY {group_column}, bin, low, width"""


CLASS_BALANCE = f"""
WITH members AS (
    SELECT 'transactions' AS dataset, 'all' AS split, is_fraud FROM transactions
    UNION ALL SELECT 'card_transactions', unnest(['all', split]), is_fraud FROM ({TEMPORAL_SPLIT})
    UNION ALL SELECT 'transactions', 'all', NULL
    UNION ALL SELECT 'card_transactions', unnest(['all', 'train', 'test']), NULL
)
SELECT dataset, split, count(is_fraud) AS total, count(*) FILTER (is_fraud = 1) AS frauds,
    count(*) FILTER (is_fraud = 0) AS legitimate, avg(is_fraud) AS fraud_rate
FROM members GROUP BY ALL"""

HOURLY_CLASS_COUNTS = """
SELECT hour_no::INT AS hour_of_day, count(*) FILTER (is_fraud = 1) AS frauds,
    count(*) FILTER (is_fraud = 0) AS legitimate
FROM range(24) hours(hour_no) LEFT JOIN transactions ON hour(txn_time) = hour_no GROUP BY ALL"""

WEEKDAY_FRAUD_RATE = """
SELECT day_no::INT AS day_of_week,
    ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_no + 1] AS day_name,
    count(is_fraud) AS total, coalesce(avg(is_fraud), 0) AS fraud_rate
FROM range(7) days(day_no) LEFT JOIN transactions ON isodow(txn_time) - 1 = day_no GROUP BY ALL"""

AMOUNT_HISTOGRAM = histogram_sql(CLEAN_TRANSACTIONS, "is_fraud", "amount")

CLASS_WEIGHTS = """
SELECT transaction_id, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud))
        AS weight
FROM transactions"""
