"""Reference DuckDB SQL for the card queries, written for clarity rather than scale."""

_COMPONENTS = [f"v{number}" for number in range(1, 29)]
_FEATURES = [*_COMPONENTS, "amount_scaled", "time_scaled", "amount_log", "time_hour"]


def _derived_features_sql(fit_table: str) -> str:
    amount_scaled, time_scaled = (
        f"""({column} - (SELECT avg({column}) FROM {fit_table}))
        / (SELECT if(min({column}) = max({column}), 1, stddev_pop({column})) FROM {fit_table})"""
        for column in ("amount", "elapsed_seconds")
    )
    return f"""{amount_scaled} AS amount_scaled, {time_scaled} AS time_scaled,
        ln(1 + if(amount < 0, 0, amount)) AS amount_log,
        (elapsed_seconds / 3600 % 24 + 24) % 24 AS time_hour"""


_SPLIT = """
SELECT *, row_number() OVER (ORDER BY elapsed_seconds NULLS LAST, row_id) AS row_no,
    if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM card_transactions"""

TEMPORAL_SPLIT = (
    f"SELECT row_id, elapsed_seconds, is_fraud, row_no, split FROM ({_SPLIT})"
)

CARD_FEATURES = f"""
SELECT row_id, {", ".join(f"if(isfinite({name}), {name}, 0) AS {name}" for name in _FEATURES)},
    is_fraud
FROM (SELECT *, {_derived_features_sql("card_transactions")} FROM card_transactions)"""

CARD_FEATURES_TRAIN_FITTED = f"""
WITH sides AS ({_SPLIT}), earlier AS (FROM sides WHERE split = 'train')
SELECT row_id, {_derived_features_sql("earlier")} FROM sides WHERE split = 'test'"""

MINORITY_NEIGHBOURS = f"""
WITH frauds AS (
    SELECT row_id, [{", ".join(_FEATURES)}] AS features FROM ({CARD_FEATURES})
    WHERE is_fraud = 1 AND row_id IN (SELECT row_id FROM ({_SPLIT}) WHERE split = 'train')
),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_id, list_distance(a.features, b.features) AS distance
    FROM frauds a JOIN frauds b ON a.row_id <> b.row_id
)
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id)::INT AS neighbour_no,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_no <= 5"""
