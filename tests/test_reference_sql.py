"""Queries compared with their reference SQL run by DuckDB over the same Parquet tables.

Both the regular sample and the odd sample (NULLs, repeated rows and keys) are used.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from swapflow.plans import analytics, core, quality

CASES = [
    ("scan_swap_logs", core.scan_swap_logs, core.SWAP_LOGS_OF_DAY_SQL),
    ("scan_aggregator_logs", core.scan_aggregator_logs, core.AGGREGATOR_LOGS_SQL),
    ("stage_prices", core.stage_prices, core.STAGED_PRICES_SQL),
    ("dq_duplicate_keys", quality.dq_duplicate_keys, quality.DUPLICATE_LOG_KEYS_SQL),
    ("membership_churn", quality.membership_churn, quality.DAILY_MEMBERSHIP_CHURN_SQL),
    ("validator_churn_hourly", quality.validator_churn_hourly, quality.PUBLISHED_VALIDATOR_CHURN_SQL),
    ("dq_ingestion_lag", quality.dq_ingestion_lag, quality.INGESTION_LAG_SQL),
    ("dq_row_count_min", quality.dq_row_count_min, quality.CHURN_ROW_COUNT_SQL),
    ("dq_numeric_range", quality.dq_numeric_range, quality.CHURN_NUMERIC_RANGE_SQL),
    ("source_freshness", analytics.source_freshness, analytics.SOURCE_FRESHNESS_SQL),
]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(rows):
    def cell(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.9g}")
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        return (1, str(v))
    return sorted(tuple(cell(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(r) for r in query(spark, root).collect()]
    want = duck(root, sql)
    assert normalize(got) == normalize(want)
