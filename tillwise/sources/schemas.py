"""Explicit schemas for the retail chain's tables and streams. Schema inference is never used."""

SALES_TRANSACTIONS = """
    txn_id bigint, event_time timestamp, store_id string, product_id string, units_sold bigint,
    unit_price double, revenue double, temperature double, weather string, holiday bigint, category string,
    enqueued_time timestamp, ingest_lag_seconds bigint, customer_id string, customer_segment string,
    payment_method string, discount double, similarity_score double, is_viral boolean
"""

SALES_EVENTS = (
    "event_id bigint, partition_id int, enqueued_time timestamp, payload string"
)

WEATHER_EVENTS = """
    enqueued_time timestamp, event_ts string, region string, store_id string, temperature double,
    humidity_percent int, wind_speed_kmh double, precipitation_mm double, weather_condition string,
    weather string, uv_index int
"""

STOCK_EVENTS = """
    enqueued_time timestamp, event_ts string, symbol string, company_name string, sector string,
    open_price double, price double, high_price double, low_price double, volume bigint
"""

STORES = """
    store_id string, store_name string, region string, city string, province string, latitude double,
    longitude double, store_type string, open_date date, assortment string, competition_distance double,
    competition_since_month int, competition_since_year int, promo2 int, promo_interval string
"""

PRODUCTS = (
    "product_id string, product_name string, category string, base_price decimal(10,2)"
)

# Fallback category for products missing from the catalog.
DEFAULT_CATEGORY = "Other"

STORE_DAYS = """
    day_id bigint, store_id string, sale_date date, daily_sales bigint, is_open int, promo int,
    state_holiday string, school_holiday string
"""

SALES_FORECASTS = """
    forecast_id bigint, forecast_date date, forecast_hour int, store_id string, product_id string,
    category string, predicted_quantity int, predicted_revenue decimal(15,2), confidence_lower decimal(15,2),
    confidence_upper decimal(15,2), model_version string, created_at timestamp
"""

SALES_ALERTS = "alert_id bigint, alert_time timestamp, store_id string, alert_type string, alert_value double"

MONITORING_EVENTS = """
    monitor_id bigint, event_time timestamp, event_type string, mae_value double, threshold double,
    model_version string, retrain_triggered boolean, details string
"""

ACCESS_RIGHTS = """
    access_id string, user_email string, display_name string, user_role string, department string,
    resource_type string, resource_name string, status string, region string, granted_date date,
    last_access_date date, allowed_store_ids string
"""

PREDICTION = "struct<revenue: double, quantity: double>"

API_REQUESTS = f"""
    request_id bigint, received_at timestamp, user_email string, endpoint string, outcome string,
    payload string, primary_pred {PREDICTION}, shadow_pred {PREDICTION}
"""

# Schema of the transactions CSV export.
TRANSACTION_EXPORT = """
    event_time timestamp, store_id string, product_id string, units_sold bigint, unit_price double,
    revenue double, temperature double, weather string, holiday bigint, category string
"""

SCHEMAS_BY_TABLE = {
    "sales_transactions": SALES_TRANSACTIONS,
    "sales_events": SALES_EVENTS,
    "weather_events": WEATHER_EVENTS,
    "stock_events": STOCK_EVENTS,
    "stores": STORES,
    "products": PRODUCTS,
    "store_days": STORE_DAYS,
    "sales_forecasts": SALES_FORECASTS,
    "sales_alerts": SALES_ALERTS,
    "monitoring_events": MONITORING_EVENTS,
    "access_rights": ACCESS_RIGHTS,
    "api_requests": API_REQUESTS,
}
