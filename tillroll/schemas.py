"""Declared schemas at every boundary of the engine (no schema inference)."""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

CORRECTION_LINES = T.StructType([*INVOICE_LINES.fields, T.StructField("received_at", T.TimestampNTZType())])

CLEAN_LINES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("TotalPrice", T.DoubleType()),
        T.StructField("InvoiceYear", T.IntegerType()),
        T.StructField("InvoiceMonth", T.IntegerType()),
        T.StructField("InvoiceDay", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("WeekOfYear", T.IntegerType()),
        T.StructField("OrderSize", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sender", T.StringType()),
    ]
)

COUNTRY_DIMENSION = T.StructType(
    [T.StructField("country_id", T.LongType()), T.StructField("country", T.StringType())]
)

CUSTOMER_DIMENSION = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("country_id", T.LongType())]
)

PRODUCT_DIMENSION = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

TIME_DIMENSION = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

SALES_FACT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

# New customers' further countries, which the load refuses.
CUSTOMER_COUNTRY_CONFLICTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("first_row_id", T.LongType()),
        T.StructField("kept_country", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

WAREHOUSE_TABLES = {
    "country_dimension": COUNTRY_DIMENSION,
    "customer_dimension": CUSTOMER_DIMENSION,
    "product_dimension": PRODUCT_DIMENSION,
    "time_dimension": TIME_DIMENSION,
    "sales_fact": SALES_FACT,
}

# The five columns that identify one fact row.
FACT_GRAIN = ("customer_id", "country_id", "time_id", "invoice_no", "product_id")
