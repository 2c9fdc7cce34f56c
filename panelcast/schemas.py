"""Declared schemas of every stored table; readers never infer."""

from pyspark.sql import types as T

ITEM_COLUMNS = (
    # The 25 item columns of an upload sheet, in sheet order.
    "rice_medium", "rice_premium", "rice_broken", "sugar_white", "cooking_oil_bulk",
    "cooking_oil_pack", "wheat_flour", "soybean_imported", "corn_dry", "shallot",
    "garlic", "chili_red_curly", "chili_bird_red", "chili_bird_green", "tomato",
    "egg_chicken", "chicken_broiler", "beef_fresh", "beef_frozen", "fish_mackerel",
    "fish_milkfish", "salt_iodized", "cassava", "potato", "tempeh_block",
)

PRICE_STORE = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("region", T.StringType()),
    T.StructField("item", T.StringType(), False),
    T.StructField("price", T.DoubleType(), False),
])

PRICE_SHEETS = T.StructType(
    [
        T.StructField("sheet_row_id", T.LongType(), False),
        T.StructField("batch_no", T.IntegerType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("sheet_name", T.StringType(), False),
        T.StructField("sheet_idx", T.IntegerType(), False),
        T.StructField("row_idx", T.IntegerType(), False),
        T.StructField("region", T.StringType()),
        T.StructField("ds_raw", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ITEM_COLUMNS]
)

REGION_COORDS = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
])

EVENT_CALENDAR = T.StructType([
    T.StructField("event", T.StringType(), False),
    T.StructField("event_ds", T.DateType(), False),
    T.StructField("lower_window", T.IntegerType(), False),
    T.StructField("upper_window", T.IntegerType(), False),
])

PUBLIC_HOLIDAYS = T.StructType([
    T.StructField("holiday", T.StringType(), False),
    T.StructField("ds", T.DateType(), False),
])

FORECAST_STORE = T.StructType([
    T.StructField("item", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("step", T.IntegerType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("yhat", T.DoubleType(), False),
    T.StructField("yhat_lower", T.DoubleType(), False),
    T.StructField("yhat_upper", T.DoubleType(), False),
    T.StructField("last_y", T.DoubleType(), False),
    T.StructField("last_ds", T.DateType(), False),
])

RUN_MANIFESTS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("data_fingerprint", T.StringType(), False),
    T.StructField("content_hash", T.LongType()),
    T.StructField("last_data_date", T.DateType(), False),
    T.StructField("generated_at", T.TimestampNTZType(), False),
    T.StructField("n_rows", T.LongType(), False),
    T.StructField("n_items", T.LongType(), False),
    T.StructField("n_regions", T.LongType(), False),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("item", T.StringType(), False),
    T.StructField("region", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
])

EXTERNAL_DRIVERS = T.StructType([
    T.StructField("ds", T.DateType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("driver", T.StringType(), False),
    T.StructField("value", T.DoubleType()),
])

RUN_STATUS = T.StructType([
    T.StructField("status_no", T.LongType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("item", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "price_store": PRICE_STORE,
    "price_sheets": PRICE_SHEETS,
    "region_coords": REGION_COORDS,
    "event_calendar": EVENT_CALENDAR,
    "public_holidays": PUBLIC_HOLIDAYS,
    "forecast_store": FORECAST_STORE,
    "run_manifests": RUN_MANIFESTS,
    "forecast_requests": FORECAST_REQUESTS,
    "external_drivers": EXTERNAL_DRIVERS,
    "forecast_status": RUN_STATUS,
}

# A forecast as every forecaster returns it, before store columns are added.
FORECAST = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

# One status row per series a batch job touched: ok, skipped or failed.
FORECAST_STATUS = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])
