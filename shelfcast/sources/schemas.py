"""Input table schemas, as ordered mappings of column names to Spark SQL types."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Composite key of a sale: one product sold to one client on one route in one week.
SALE_KEY_COLUMNS: Columns = {
    "week": "int",
    "depot_id": "bigint",
    "channel_id": "bigint",
    "route_id": "bigint",
    "client_id": "bigint",
    "product_id": "bigint",
}

SALE_COLUMNS: Columns = {
    **SALE_KEY_COLUMNS,
    "sold_units": "int",
    "sold_amount": "double",
    "returned_units": "int",
    "returned_amount": "double",
    "demand": "int",
}

ID_COLUMNS = ("depot_id", "channel_id", "route_id", "client_id", "product_id")

DELIVERED_LINE_COLUMNS: Columns = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "weekly_sales": {"row_id": "bigint", **SALE_COLUMNS},
    "client_list": {"row_id": "bigint", "client_id": "bigint", "client_name": "string"},
    "products": {"product_id": "bigint", "product_name": "string"},
    "depots": {"depot_id": "bigint", "town": "string", "state": "string"},
    "forecast_requests": {"request_id": "bigint", **SALE_KEY_COLUMNS},
    "staff_estimates": {"row_id": "bigint", "estimate": "double"},
    "sales_feed": {
        "message_id": "bigint",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "row_id": "bigint",
        "cancelled": "boolean",
        **SALE_COLUMNS,
    },
    "sales_csv_lines": DELIVERED_LINE_COLUMNS,
    "client_csv_lines": DELIVERED_LINE_COLUMNS,
    "name_rules": {
        "rule_no": "bigint",
        "type_label": "string",
        "keywords": "array<string>",
        "counts_as_known": "boolean",
    },
}

# Source tables for the analysis.
CORE_TABLES = ("weekly_sales", "client_list", "products", "depots")

# Columns that only record a row's position in its source file. They are optional in CSV inputs.
POSITION_COLUMNS = {
    "weekly_sales": "row_id",
    "client_list": "row_id",
    "forecast_requests": "request_id",
}

# Maps internal column names to the header names in the distributor's CSV files.
HEADER_NAMES = {
    "week": "Semana",
    "depot_id": "Agencia_ID",
    "channel_id": "Canal_ID",
    "route_id": "Ruta_SAK",
    "client_id": "Cliente_ID",
    "product_id": "Producto_ID",
    "sold_units": "Venta_uni_hoy",
    "sold_amount": "Venta_hoy",
    "returned_units": "Dev_uni_proxima",
    "returned_amount": "Dev_proxima",
    "demand": "Demanda_uni_equil",
    "client_name": "NombreCliente",
    "product_name": "NombreProducto",
    "town": "Town",
    "state": "State",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"{path} lacks the columns {', '.join(missing)}")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
