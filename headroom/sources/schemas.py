"""Schemas of the raw tables and CSV exports, and key columns of the derived tables."""

SALES_LINE_SCHEMA = (
    "outlet_id string, yr int, mon int, distributor_id string, sku_id string, volume_liters double, "
    "total_bill_value double"
)

RAW_TABLE_SCHEMAS = {
    "transactions_history": f"{SALES_LINE_SCHEMA}, uploaded_at timestamp_ntz",
    "outlet_master": "row_id bigint, outlet_id string, outlet_size string, cooler_count int, outlet_type string",
    "outlet_coordinates": "row_id bigint, outlet_id string, latitude double, longitude double",
    "distributor_seasonality": "row_id bigint, distributor_id string, yr int, mon int, seasonality_index string",
    "holiday_list": "row_id bigint, holiday_date string, holiday_name string, holiday_type string",
    "poi_raw": "row_id bigint, osm_id string, poi_name string, poi_category string, longitude double, latitude double",
    "poi_taxonomy": "poi_category string, poi_role string, poi_group string",
    "map_places": (
        "id string, names struct<primary: string>, categories struct<primary: string, alternate: array<string>>, "
        "bbox struct<xmin: double, xmax: double, ymin: double, ymax: double>, geometry binary"
    ),
    "export_lines": "row_id bigint, dataset string, file_name string, line_no int, line_text string",
}

# Maps each dataset that is cleaned to its raw source table.
DATASET_TABLES = {
    "transactions": "transactions_history",
    "outlet_master": "outlet_master",
    "outlet_coordinates": "outlet_coordinates",
    "distributor_seasonality": "distributor_seasonality",
    "holiday_list": "holiday_list",
    "poi": "poi_raw",
}

# The fields of each dataset's CSV export, in file order. A number that overflows its type makes the line malformed.
EXPORT_SCHEMAS = {
    "transactions": (
        "outlet_id string, yr smallint, mon tinyint, distributor_id string, sku_id string, volume_liters double, "
        "total_bill_value double"
    ),
    "outlet_master": "outlet_id string, outlet_size string, cooler_count tinyint, outlet_type string",
    "outlet_coordinates": "outlet_id string, latitude double, longitude double",
    "distributor_seasonality": "distributor_id string, yr smallint, mon tinyint, seasonality_index string",
    "holiday_list": "holiday_date string, holiday_name string, holiday_type string",
}

PREDICTIONS_CSV_SCHEMA = "outlet_id string, maximum_monthly_liters double"
ALLOCATIONS_CSV_SCHEMA = "outlet_id string, trade_spend int"

SALES_KEY = ["outlet_id", "yr", "mon", "distributor_id", "sku_id"]
SALES_LINE_COLS = [*SALES_KEY, "volume_liters", "total_bill_value"]
PANEL_KEY = ["outlet_id", "distributor_id", "yr", "mon"]
# Chronological sort order for an outlet's rows; distributor_id breaks ties within a month.
PANEL_ORDER = ["yr", "mon", "distributor_id"]
# Numeric sort key for year and month, including invalid values. Unlike a struct, it aggregates without a sort.
MONTH_ORDINAL_EXPR = "shiftleft(bigint(yr), 32) + mon"
