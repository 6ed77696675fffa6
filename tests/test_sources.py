"""Tests for reading source feeds. All files and responses, including the corrupt ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from finmart.sources import backfill, payloads
from finmart.sources.landing import read_feed
from finmart.sources.seeds import SEEDS, STARTER_SEEDS, read_seed, write_seed
from finmart.storage.table import Table
from finmart.streaming.tables import CsvIngest
from tests.support import to_multiset, make_df, make_input_table

FETCHED_AT = datetime(2025, 12, 1)


def create_landing_folder(parent, files):
    folder = parent / "landing area"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_read_feed_parses_each_file_with_its_own_header(spark, scratch, tmp_path):
    files = {
        "fraudTrain.csv": "﻿,AMT ,Zip,extra\r\n0,1.5,01234,x\r\n",
        "a TEST+é%41.csv": '"zip",trans_num\n7,t\n"zip",trans_num\n',
        "fraud_empty.csv": "amt\n",
        "notes.csv": "amt\n8\n",
        "fraud.csv.bak": "amt\n9\n",
    }
    feed = read_feed(spark, create_landing_folder(tmp_path, files), scratch)
    assert feed.count == 3
    assert to_multiset(
        feed.records.select("file_name", "amt", "zip", "trans_num")
    ) == to_multiset(
        [
            ("fraudTrain.csv", 1.5, "01234", None),
            ("a TEST+é%41.csv", None, "7", "t"),
            ("a TEST+é%41.csv", None, "zip", "trans_num"),
        ]
    )


def test_read_feed_falls_back_to_all_csv_files_when_no_filename_matches(
    spark, scratch, tmp_path
):
    folder = create_landing_folder(
        tmp_path, {"notes.csv": "amt\n8\n", "fraud.txt": "amt\n9\n"}
    )
    assert to_multiset(
        read_feed(spark, folder, scratch).records.select("amt")
    ) == to_multiset([(8.0,)])


def test_read_feed_parses_fields_using_csv_dialect(spark, scratch, tmp_path):
    long_text = 'x"",' * 20_000
    cases = {
        '"a, b","say ""hi""",c': ("a, b", 'say "hi"', "c"),
        ' " a,b " ,\tb\t, c': ("a,b", "\tb\t", " c"),
        'NULL," None ",""': (None, None, None),
        "null,NaN,Null": (None, "NaN", "Null"),
        "short": ("short", None, None),
        "a,b,c,d,e": ("a", "b", "c"),
        '5" nail,back\\slash,"""x"""': ('5" nail', "back\\slash", '"x"'),
        f'"{long_text}",,': (long_text.replace('""', '"'), None, None),
    }
    folder = create_landing_folder(
        tmp_path, {"test.csv": "\n".join(["merchant,city,job", "", "   ", *cases])}
    )
    assert to_multiset(
        read_feed(spark, folder, scratch).records.select("merchant", "city", "job")
    ) == to_multiset([*cases.values()])


def test_unparseable_values_become_null(spark, scratch, tmp_path):
    header = "trans_date_trans_time,dob,cc_num,amt,is_fraud"
    lines = [
        "2025-03-09 02:30:59.999,1990-01-31,99999999999999999999,-1e2,-1",
        "2025-02-30 10:00:00,2020-02-30,****1234,NaN,1.5",
        '2025-01-01,1990-1-1,12.5,"1,5",99999999999',
        "pending,1990-01-31 10:00,100000000000000000000,$5,yes",
    ]
    records_df = read_feed(
        spark,
        create_landing_folder(tmp_path, {"test.csv": "\n".join([header, *lines])}),
        scratch,
    ).records
    valid_row = (
        datetime(2025, 3, 9, 2, 30, 59),
        date(1990, 1, 31),
        Decimal("9" * 20),
        -100.0,
        -1,
    )
    assert to_multiset(records_df.select(header.split(","))) == to_multiset(
        [valid_row, *[(None,) * 5] * 3]
    )


def test_read_feed_drops_only_header_when_file_spans_partitions(
    spark, scratch, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    folder = create_landing_folder(
        tmp_path, {"test.csv": "\n".join(["city_pop", *map(str, range(200))])}
    )
    assert to_multiset(
        read_feed(session, folder, scratch).records.select("city_pop")
    ) == to_multiset([(n,) for n in range(200)])


def test_multiline_mode_preserves_quoted_line_breaks(spark, scratch, tmp_path):
    files = {
        "fraud_lf.csv": 'job,amt,city\n"a\nb ""c""\r\n",1,"\rd"\n,,\n\n  \n 5" nail ,x\nNULL,2,\te,extra,more\n',
        "fraud_crlf.csv": 'city,job,amt\r\n"f\r\n\r\ng",,3\r\n\r\nh,i\r\nj,k,"4"\r\n',
    }
    records_df = read_feed(
        spark, create_landing_folder(tmp_path, files), scratch, multiline=True
    ).records
    assert to_multiset(records_df.select("job", "amt", "city")) == to_multiset(
        [
            ('a\nb "c"\r\n', 1.0, "\rd"),
            (None, None, None),
            ('5" nail', None, None),
            (None, 2.0, "\te"),
            (None, 3.0, "f\r\n\r\ng"),
            ("i", None, "h"),
            ("k", 4.0, "j"),
        ]
    )


def parse_prices(spark, bodies):
    rows = [
        (payload_id, "T", FETCHED_AT, body) for payload_id, body in enumerate(bodies)
    ]
    return payloads.parse_price_payloads(
        make_input_table(spark, "price_payloads", rows)
    )


def parse_rates(spark, bodies):
    rows = [(payload_id, FETCHED_AT, body) for payload_id, body in enumerate(bodies)]
    return payloads.parse_fx_payloads(make_input_table(spark, "fx_payloads", rows))


def test_price_bars_keep_exchange_local_date_and_nullify_invalid_numbers(spark):
    body = """[
        {"Date": "2024-06-03 00:00:00+02:00", " Adj Close ": 1.25, "OPEN": 2, "Volume": 9007199254740993},
        {"date": "2024-06-03", "adj_close": "1.25", "open": NaN, "volume": 1.5, "other": {"a": []}},
        {"date": "2024-06-04T09:00", "adj_close": true, "open": null, "volume": 1e3}
    ]"""
    bars_df = payloads.explode_price_bars(parse_prices(spark, [body])).select(
        "bar_no", "date", "adj_close", "open", "volume"
    )
    assert to_multiset(bars_df) == to_multiset(
        [
            (1, date(2024, 6, 3), 1.25, 2.0, 9007199254740993),
            (2, date(2024, 6, 3), None, None, None),
            (3, date(2024, 6, 4), None, None, 1000),
        ]
    )


def test_invalid_price_payloads_are_rejected_entirely(spark, tmp_path):
    bar = '{"Date": "2024-06-03"}'
    expected_rejections = {
        f"[{bar}]": None,
        " [] ": None,
        None: "no body",
        "": "not complete JSON",
        "<html>": "not complete JSON",
        f"[{bar}": "not complete JSON",
        f"[{bar}] and more": "not complete JSON",
        f'[{bar}],"error":"cut"': "not complete JSON",
        f'[{bar}],"complete":true}}': "not complete JSON",
        bar: "unexpected shape",
        "null": "unexpected shape",
        f"[{bar}, 3]": "unexpected shape",
        f"[{bar}, null]": "invalid date",
        f"[{bar}, {{}}]": "invalid date",
        f'[{bar}, {{"Date": "2024-02-30"}}]': "invalid date",
    }
    parsed_df = parse_prices(spark, expected_rejections)
    assert dict(parsed_df.select("body", "rejection").collect()) == expected_rejections
    assert payloads.explode_price_bars(parsed_df).count() == 1
    quarantine_table = Table(spark, str(tmp_path / "rejects"))
    assert payloads.quarantine(parsed_df, quarantine_table) == payloads.PayloadCounts(
        accepted=2, rejected=13
    )
    assert quarantine_table.read().count() == 13


def test_fx_payloads_are_flattened_or_rejected_entirely(spark):
    expected_rejections = {
        '{"base": "USD", "rates": {"2024-01-02": {"USD": 1.1, "jpy": 155, "GBP": null}}}': None,
        "{}": None,
        '{"rates": null}': None,
        '{"rates": {"2024-01-02": {}}}': None,
        '{"rates": {"2024-01-02": {"USD": 1.1}}': "not complete JSON",
        '{"rates": {"2024-01-02": {"USD": 1.1}}},"error":"cut"': "not complete JSON",
        "[]": "unexpected shape",
        '{"rates": [1]}': "unexpected shape",
        '{"rates": {"2024-01-02": null}}': "unexpected shape",
        '{"rates": {"2024-01-02": {"USD": 1.1, "CHF": "0.9"}}}': "unexpected shape",
        '{"rates": {"2024-01-02": {"USD": "NaN"}}}': "unexpected shape",
        '{"rates": {"2024-01-02": {"USD": 1.1}, "2024-1-3": {}}}': "invalid date",
    }
    parsed_df = parse_rates(spark, expected_rejections)
    assert dict(parsed_df.select("body", "rejection").collect()) == expected_rejections
    rates_df = payloads.explode_fx_rates(parsed_df).select(
        "base_currency", "target_currency", "rate"
    )
    assert to_multiset(rates_df) == to_multiset(
        [("EUR", "USD", 1.1), ("EUR", "jpy", 155.0), ("EUR", "GBP", None)]
    )


def test_duplicate_json_keys_keep_last_value(spark):
    body = '{"rates": {"2024-01-02": {"CHF": 1}, "2024-01-02": {"USD": 1.2, "GBP": 2, "USD": 1.1}}}'
    rates_df = payloads.explode_fx_rates(parse_rates(spark, [body])).select(
        "target_currency", "rate"
    )
    assert to_multiset(rates_df) == to_multiset([("USD", 1.1), ("GBP", 2)])


def test_read_payloads_supports_json_arrays(spark, tmp_path):
    records = [
        {"payload_id": n, "fetched_at": "2025-12-01T00:00:00", "body": "{}"}
        for n in (1, 2)
    ]
    (tmp_path / "fx.json").write_text(json.dumps(records, indent=2))
    actual_df = payloads.read_payloads(spark, str(tmp_path / "fx.json"), "fx_payloads")
    assert to_multiset(actual_df) == to_multiset(
        [(1, FETCHED_AT, "{}"), (2, FETCHED_AT, "{}")]
    )


@pytest.mark.parametrize(
    ("end", "windows"),
    [
        (date(2020, 1, 1), []),
        (date(2021, 1, 1), [(1, date(2020, 1, 1), date(2020, 12, 31))]),
        (
            date(2021, 1, 2),
            [
                (1, date(2020, 1, 1), date(2020, 12, 31)),
                (2, date(2021, 1, 1), date(2021, 1, 2)),
            ],
        ),
    ],
)
def test_fetch_windows_for_empty_table(spark, end, windows):
    resume_date = backfill.get_resume_date(make_df(spark, "date date", []))
    assert to_multiset(backfill.build_fetch_windows(resume_date, end)) == to_multiset(
        windows
    )


def test_seed_round_trip_preserves_values(spark, tmp_path):
    rows = [(" eur ", 'a "b", c\\', ""), ("NULL", "two\nlines", "é")]
    path = str(tmp_path / "currency_codes.csv")
    write_seed(make_input_table(spark, "currency_codes", rows), path)
    assert to_multiset(read_seed(spark, path, "currency_codes")) == to_multiset(rows)


def test_starter_seeds_load(spark):
    assert [
        len(read_seed(spark, f"{STARTER_SEEDS}/{name}.csv", name).collect())
        for name in SEEDS
    ] == [7, 8]
