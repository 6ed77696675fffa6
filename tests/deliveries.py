"""Two days of minimal landing data. The cards, merchants and API responses are synthetic."""

import json
from datetime import datetime

from finmart.plans.ingest import Landing

DAY_1 = datetime(2025, 3, 4, 6)
DAY_2 = datetime(2025, 3, 5, 6)
HEADER = (
    "trans_num,trans_date_trans_time,cc_num,merchant,category,amt,gender,city,is_fraud"
)
FIRST_LINES = [
    "t1,2025-01-15 10:00:00,9901,fraud_Shop,food,10,F,Oldtown,0",
    "t2,2025-03-01 10:00:00,9902,fraud_Shop,food,20,M,Oldtown,0",
]
SECOND_LINES = [
    "t1,2025-02-15 10:00:00,9901,fraud_Shop,food,11,F,Newtown,1",
    "t3,2025-03-04 10:00:00,9901,fraud_Shop,food,30,F,Newtown,0",
]


def write_landing_files(landing_dir, csv_lines, close_prices):
    """Create a landing directory with one transaction file, one price response and one exchange-rate response."""
    (landing_dir / "transactions").mkdir(parents=True)
    (landing_dir / "transactions" / "fraud.csv").write_text(
        "\n".join([HEADER, *csv_lines])
    )
    envelope = {"payload_id": 1, "fetched_at": "2025-03-04T05:00:00"}
    bars = json.dumps(
        [{"Date": day, "Close": close} for day, close in close_prices.items()]
    )
    rates = json.dumps({"rates": {"2025-01-02": {"USD": 1.1}}})
    (landing_dir / "price_payloads.json").write_text(
        json.dumps({**envelope, "ticker": "AAPL", "body": bars})
    )
    (landing_dir / "fx_payloads.json").write_text(
        json.dumps({**envelope, "body": rates})
    )
    return Landing.under(str(landing_dir), "json")
