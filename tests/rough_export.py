"""Build an edge-case copy of an export: all original rows plus deliberately corrupted synthetic rows."""

from pathlib import Path

from finmart.schemas import INPUT_TABLES
from tests.support import open_export

_NON_NULL_COLUMNS = {
    "raw_transactions": {"_loaded_at"},
    "raw_prices": {"ticker", "date", "_loaded_at"},
    "raw_rates": {"base_currency", "target_currency", "date", "_loaded_at"},
    "pool_metering": {"start_time"},
    "compute_pools": {"name"},
    "market_holidays": {"exchange", "holiday_date"},
}

_EXTRA_ROWS = {
    "raw_transactions": [
        # Data skew: one card and one merchant account for a third of the rows. The timestamps have fractional
        # seconds and span three days, including the hour skipped by daylight saving time.
        """SELECT * REPLACE (
               md5(n::VARCHAR) AS trans_num, 9900000000000001 AS cc_num, 'fraud_Busy Shop' AS merchant,
               TIMESTAMP '2025-03-08' + to_microseconds((hash(n) % 1000)::BIGINT * 259200500)
                   AS trans_date_trans_time,
               TIMESTAMP '2025-03-11' + to_hours((n % 3)::INT) AS _loaded_at)
           FROM numbered WHERE n % 3 > 0""",
        # Duplicates within the same load that differ only in low-priority tie-breaker columns.
        """SELECT * REPLACE (1 - is_fraud AS is_fraud) FROM numbered WHERE n % 17 = 0""",
        """SELECT * REPLACE ('NaN'::DOUBLE AS merch_lat, 200.0 AS long) FROM numbered WHERE n % 19 = 0""",
        """SELECT * REPLACE ('😀' || job AS job, 'Unknown Merchant' AS merchant, 'Infinity'::DOUBLE AS amt,
                             trans_num || ' ' AS trans_num)
           FROM numbered WHERE n % 41 = 0""",
        # Single-digit card numbers, rounding ties, and timestamps exactly on the extract and backfill cutoffs.
        """SELECT * REPLACE (
               'edge' || n AS trans_num, n % 7 AS cc_num, (n % 5 - 2) + 0.005 AS amt,
               TIMESTAMP '2025-04-01' AS trans_date_trans_time,
               [TIMESTAMP '2024-10-01', TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01'][n % 3 + 1]
                   AS _loaded_at)
           FROM numbered WHERE n % 43 = 0""",
    ],
    "raw_prices": [
        """SELECT * REPLACE ('FLAT.L' AS ticker, 5.0 AS close) FROM numbered WHERE n % 4 = 0""",
        """SELECT * REPLACE ('unk' AS ticker, date - 2200 AS date) FROM numbered WHERE n % 9 = 0""",
        """SELECT * REPLACE ('LATE.SW' AS ticker, date + 700 AS date) FROM numbered WHERE n % 11 = 0""",
    ],
}


def write_edge_case_export(source_dir: str, output_dir: Path) -> None:
    """Write an edge-case copy of the export in ``source_dir`` to the empty directory ``output_dir``."""
    connection = open_export(source_dir)
    for table, columns in INPUT_TABLES.items():
        queries = ["FROM numbered", *_EXTRA_ROWS.get(table, ())]
        if table in _NON_NULL_COLUMNS:
            null_exprs = ", ".join(
                f"""if(hash(n, '{column}') % 4 = 0, NULL, "{column}") AS "{column}" """
                for column in columns
                if column not in _NON_NULL_COLUMNS[table]
            )
            queries += [
                "FROM numbered WHERE n % 10 = 1",
                f"SELECT * REPLACE ({null_exprs}) FROM numbered WHERE n % 8 = 2",
            ]
        dtypes = connection.table(table).types
        cast_exprs = ", ".join(
            f'CAST("{column}" AS {dtype}) AS "{column}"'
            for column, dtype in zip(columns, dtypes)
        )
        connection.sql(
            f"WITH numbered AS (SELECT *, row_number() OVER (ORDER BY t) AS n FROM {table} t)"
            f" SELECT {cast_exprs} FROM ({' UNION ALL '.join(queries)}) ORDER BY hash(n)"
        ).write_parquet(str(output_dir / f"{table}.parquet"))
