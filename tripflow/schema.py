"""Column names, declared schemas and default thresholds of the trip tables.

Every operator takes its column names and limits as arguments; the defaults
used by the batch jobs live here so that one module says what a trip is.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"
DISTANCE = "trip_distance"
PASSENGERS = "passenger_count"
DURATION = "trip_duration_minutes"
TRIP_ID = "trip_id"
SOURCE_FILE = "source_file"

PICKUP_LON, PICKUP_LAT = "pickup_longitude", "pickup_latitude"
DROPOFF_LON, DROPOFF_LAT = "dropoff_longitude", "dropoff_latitude"

# Raw trip records as the monthly trip files deliver them.
TRIP_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField(PASSENGERS, T.IntegerType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(PICKUP_LON, T.DoubleType()),
        T.StructField(PICKUP_LAT, T.DoubleType()),
        T.StructField(DROPOFF_LON, T.DoubleType()),
        T.StructField(DROPOFF_LAT, T.DoubleType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField(SOURCE_FILE, T.StringType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_RECORDS_SCHEMA.fields]

# The twelve trip fields of a raw CSV line, in file order.
CSV_TRIP_FIELDS = [c for c in TRIP_COLUMNS if c not in ("trip_id", SOURCE_FILE)]
CSV_INT_FIELDS = ["VendorID", PASSENGERS]
CSV_TIMESTAMP_FIELDS = [PICKUP, DROPOFF]
CSV_DOUBLE_FIELDS = [
    DISTANCE, PICKUP_LON, PICKUP_LAT, DROPOFF_LON, DROPOFF_LAT, FARE, TIP, TOTAL,
]

# The model table: six features and the label, plus the export locators.
MODEL_FEATURES = [DISTANCE, PASSENGERS, "hour", "day_of_week", "is_weekend", "is_rush_hour"]
MODEL_LABEL = FARE
FARE_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("chunk_file", T.StringType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(PASSENGERS, T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("is_rush_hour", T.IntegerType()),
        T.StructField(FARE, T.DoubleType()),
    ]
)
# The exported model table carries no locator.
MODEL_EXPORT_COLUMNS = MODEL_FEATURES + [MODEL_LABEL]

# Columns whose gaps the cleaning step fills with the column median.
IMPUTED_COLUMNS = [
    "VendorID", PASSENGERS, DISTANCE, PICKUP_LON, PICKUP_LAT,
    DROPOFF_LON, DROPOFF_LAT, FARE, TIP, TOTAL,
]
# Rows missing one of these cannot be cleaned and are dropped.
CRITICAL_COLUMNS = [FARE, PICKUP, DROPOFF]

# Range rules of the cleaning step, in the order they apply.
FARE_RANGE = (0.0, 500.0)
PASSENGER_RANGE = (1.0, 6.0)
DISTANCE_RANGE = (0.0, 100.0)
MAX_DURATION_MINUTES = 300.0

# Measure columns of the cleaned trips used by the reports.
MEASURE_COLUMNS = [
    PASSENGERS, DISTANCE, PICKUP_LON, PICKUP_LAT, DROPOFF_LON, DROPOFF_LAT,
    FARE, TIP, TOTAL, DURATION,
]

# Category columns and the indicator levels kept for each (the
# alphabetically first level of every category is left out).
ONE_HOT_LEVELS = {
    "time_period": ["Evening", "Morning", "Night"],
    "distance_category": ["Medium", "Short", "Very_Long"],
    "fare_category": ["Luxury", "Premium", "Standard"],
    "duration_category": ["Normal", "Quick", "Very_Long"],
    "group_size_category": ["Large_Group", "Small_Group", "Solo"],
}

RUSH_HOURS = [7, 8, 9, 17, 18, 19]
MIN_MODEL_ROWS = 1_000_000
MIN_SUMMARY_ROWS = 100
SEED = 42
