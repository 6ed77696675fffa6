"""Descriptions stored in the catalog as table and column comments.

A column name has the same meaning in every table, so each column is documented once, keyed by name.
"""

TABLE_DOCS = {
    "raw_transactions": "Card transactions as delivered. A transaction may appear several times.",
    "raw_prices": "Daily stock price bars as delivered.",
    "raw_rates": "Daily exchange rates as delivered.",
    "rejected_price_payloads": "Price responses that the latest load could not read, with the reason.",
    "rejected_fx_payloads": "Exchange-rate responses that the latest load could not read, with the reason.",
    "currency_codes": "The hand-kept list of currencies.",
    "security_list": "The hand-kept list of tickers to fetch.",
    "market_holidays": "The hand-kept list of days on which an exchange is closed.",
    "stg_transactions": "The latest version of each card transaction, cleaned and typed.",
    "stg_market_prices": "Every delivered price bar, cleaned and typed.",
    "stg_exchange_rates": "Every delivered exchange rate, cleaned and typed.",
    "snap_customers": "Versions of each card's profile. A move or a new job starts a version.",
    "dim_dates": "One row per day of the calendar that all facts share.",
    "dim_currencies": "One row per listed currency, and an unknown member.",
    "dim_customers": "One row per card with its holder's latest profile, and an unknown member.",
    "dim_merchants": "One row per merchant with its commonest category and place, and an unknown member.",
    "dim_securities": "One row per ticker that has prices, and an unknown member.",
    "fact_transactions": "One row per card transaction, in its latest version.",
    "fact_daily_prices": "One row per ticker and day with prices, volume and the day's return.",
    "fact_exchange_rates": "One row per currency pair and day with the rate and its change.",
}

COLUMN_DOCS = {
    "_loaded_at": "When the row was loaded.",
    "_source_loaded_at": "When the raw row behind this one was loaded. Incremental runs resume from it.",
    # Raw transactions
    "trans_date_trans_time": "When the transaction happened, to the second.",
    "unix_time": "When the transaction happened, in seconds since 1970. Staging leaves it out.",
    "cc_num": "Full card number as delivered. Sensitive.",
    "amt": "Amount in US dollars, not yet rounded to cents.",
    "merchant": "Merchant's name, usually behind a prefix that says nothing about fraud.",
    "merch_lat": "Degrees north of the place of sale.",
    "merch_long": "Degrees east of the place of sale.",
    "first": "Holder's given name as delivered.",
    "last": "Holder's family name as delivered.",
    "zip": "Postal code of the holder's home as delivered.",
    "lat": "Degrees north of the holder's home.",
    "long": "Degrees east of the holder's home.",
    "dob": "Day on which the holder was born.",
    # Raw prices and rates, and their payloads
    "ticker": "Ticker as it is asked of the price feed.",
    "date": "Day that the bar or rate is for.",
    "open": "First price of the day as delivered.",
    "high": "Highest price of the day as delivered.",
    "low": "Lowest price of the day as delivered.",
    "close": "Last price of the day as delivered.",
    "adj_close": "Last price of the day as delivered, allowing for later splits and dividends.",
    "rate": "Units of the target currency for one of the base currency, as delivered.",
    "payload_id": "Identifier of a feed's response.",
    "fetched_at": "When the response was received.",
    "body": "Text of the response.",
    "rejection": "Why the response could not be read.",
    # Keys
    "date_key": "Hash of the calendar day; -1 in a fact whose date is missing or outside the calendar.",
    "currency_key": "Hash of the currency code; -1 for the unknown currency.",
    "base_currency_key": "Key of the currency being priced; -1 if it is not listed.",
    "target_currency_key": "Key of the currency that the rate is quoted in; -1 if it is not listed.",
    "customer_key": "Hash of the card number; -1 for the unknown customer.",
    "merchant_key": "Hash of the merchant name; -1 for the unknown merchant.",
    "security_key": "Hash of the ticker symbol; -1 for the unknown security.",
    "transaction_key": "Hash of the transaction number.",
    "price_key": "Hash of the ticker symbol and the day.",
    "rate_key": "Hash of both currency codes and the day.",
    # Calendar
    "date_day": "The calendar day.",
    "day_of_week": "Position in the week, from 0 for Monday to 6 for Sunday.",
    "day_of_week_name": "Weekday in three letters.",
    "day_of_month": "Position in the month, from 1.",
    "day_of_year": "Position in the year, from 1.",
    "week_of_year": "Week number as in ISO 8601.",
    "month_number": "Month, from 1 to 12.",
    "month_name": "Month in three letters.",
    "quarter_number": "Quarter, from 1 to 4.",
    "year_number": "Year.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "is_month_start": "Whether the day begins a month.",
    "is_month_end": "Whether the day ends a month.",
    "is_year_start": "Whether the day begins a year.",
    "is_year_end": "Whether the day ends a year.",
    "is_trading_day": "Whether the day is a weekday. Exchange holidays are not taken into account.",
    "holiday_date": "Day on which the exchange is closed.",
    "holiday_name": "What the holiday is called.",
    # Currencies and rates
    "currency_code": "Three-letter code of the currency.",
    "currency_name": "What the currency is called.",
    "region": "Part of the world that issues the currency.",
    "base_currency": "Code of the currency being priced.",
    "target_currency": "Code of the currency that the rate is quoted in.",
    "exchange_rate": "Units of the target currency that one unit of the base currency buys.",
    "rate_change": "The rate minus the pair's nearest earlier rate; null if either is missing.",
    "rate_date": "Day for which the rate was fixed.",
    # Customers
    "card_number": "Full card number. Sensitive: reporting extracts show only its last four digits.",
    "first_name": "Holder's given name.",
    "last_name": "Holder's family name.",
    "full_name": "Given and family name; null if either is missing.",
    "gender": "Holder's gender in upper case, normally M or F; U for the unknown customer.",
    "street": "Street and number of the holder's home.",
    "city": "Town of the holder's home.",
    "state": "State of the holder's home, in upper case.",
    "zip_code": "Postal code of the holder's home, with leading zeros kept.",
    "latitude": "Degrees north of the holder's home.",
    "longitude": "Degrees east of the holder's home.",
    "city_pop": "Inhabitants of the holder's town.",
    "job": "What the holder does for a living.",
    "date_of_birth": "Day on which the holder was born.",
    "age_group": "Band of the age that the holder reaches in the year of the build.",
    "scd_id": "Hash of the card number and the start of the version.",
    "updated_at": "Time of the run that stored the version.",
    "valid_from": "First moment at which the version holds.",
    "valid_to": "First moment at which the version no longer holds; null while it is current.",
    # Merchants and transactions
    "merchant_name": "Merchant's name without the feed's prefix.",
    "category": "Kind of spending, in lower case: a transaction's own, or a merchant's commonest.",
    "merchant_latitude": "Degrees north of the place of sale.",
    "merchant_longitude": "Degrees east of the place of sale.",
    "trans_num": "The feed's identifier of the transaction.",
    "transaction_amount": "Amount in US dollars; negative for a refund.",
    "is_fraud": "1 if the transaction was reported as fraud, 0 if not.",
    "transaction_at": "When the transaction happened.",
    "transaction_date": "Day on which the transaction happened.",
    # Securities and prices
    "ticker_symbol": "Ticker in upper case, with its exchange suffix.",
    "security_name": "Name from the security list; the ticker if it is not listed.",
    "exchange": "Where the security trades, going by its suffix.",
    "sector": "Sector from the security list; Other if it is not listed.",
    "trading_currency": "Code of the currency that the security is quoted in.",
    "price_date": "Trading day in the exchange's own time zone.",
    "open_price": "First price of the day, in the trading currency.",
    "high_price": "Highest price of the day, in the trading currency.",
    "low_price": "Lowest price of the day, in the trading currency.",
    "close_price": "Last price of the day, in the trading currency.",
    "adjusted_close_price": "Last price of the day, allowing for later splits and dividends.",
    "volume": "Shares that changed hands during the day.",
    "daily_return": "Relative change of the close from the ticker's nearest earlier bar.",
}
