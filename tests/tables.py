"""Small input tables for tests. All rows, including the malformed CSV lines, are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import HEADER_NAMES, SALE_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

INT_MAX = 2**31 - 1
SALES_HEADER = ",".join(HEADER_NAMES[name] for name in SALE_COLUMNS)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_sale_row(row_id: int, **overrides: object) -> tuple:
    """Build a sales row from default values and the given column overrides."""
    defaults = dict(
        zip(SALE_COLUMNS, (3, 1, 10, 100, 1, 1, 5, 50.0, 0, 0.0, 5), strict=True)
    )
    return (row_id, *(defaults | overrides).values())


def make_feed_message(
    message_id: int,
    row_id: int,
    hour: float,
    delay: float = 0,
    cancelled: bool = False,
    **overrides,
) -> tuple:
    """Build a sales feed row sent `hour` hours into the weekend when US daylight saving time began."""
    sent_at = datetime(2025, 3, 8) + timedelta(hours=hour)
    received_at = sent_at + timedelta(hours=delay)
    return (
        message_id,
        sent_at,
        received_at,
        row_id,
        cancelled,
        *make_sale_row(row_id, **overrides)[1:],
    )


def make_raw_line_rows(files: dict[str, Sequence[str | None]]) -> list[tuple]:
    """Build one row per raw line, with line IDs interleaved across files."""
    return [
        (line_no * len(files) + file_no, file_name, text)
        for file_no, (file_name, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines)
    ]


CLIENTS = [
    (20, 1, "OXXO CENTRO"),
    (3, 1, "ESCUELA NORTE"),
    (4, 2, None),
    (5, 2, "HOTEL SOL"),
    (6, None, "FARMACIA SOL"),
    (7, None, "FARMACIA SOL"),
    (8, 3, ""),
    (9, 4, "NA"),
    (10, 5, ' SUPER  "TIENDITA", S\\N\t'),
    (11, 6, "SUPER SOL"),
    (12, 7, "LA\r\nLUZ LA\nLUZ"),
    (13, 8, "CAFÉ \U0001f950"),
    (14, 9, "OXXO Ａ"),
    (15, 10, "OXXO \U0001f950"),
    (16, 0, "oxxo\rsur"),
    (17, 11, "X" * 1200 + "BIMBO"),
    (18, 12, "SUPER DEL SUR"),
    (19, -(2**63), "#FRUTAS\\"),
]

PRODUCTS = [
    (1, "Nito 1p 62g BIM 1"),
    (1, "Nito 1p 62g BIM 1"),
    (2, "Nito 1p 62g BIM 2"),
    (2, "Pan Blanco 640g BIM 2"),
    (3, "Nito 4p 125g 2p 50g BIM 3"),
    (4, "Nito 500ml JMX 4"),
    (5, "Jugo 500ml JMX 5"),
    (6, "100pct Integral 2.5Kg ORO 6"),
    (7, "Mini 0p 10g BIM 7"),
    (8, "BoNitos 6p 125g"),
    (9, None),
    (10, ""),
    (11, "Pan ٣p 3p\t2kg BIM"),
    (0, "Pan Blanco 680g BIM 0"),
    (None, "Sin Clave 3p 100g BIM"),
    (12, "Sin Venta 2p 30g BIM 12"),
    (13, "Sin Venta 2p 30g BIM 13"),
]

DEPOTS = [
    (1, "Villa Alta", "NORTE"),
    (2, "Villa Baja", "NORTE"),
    (2, None, "SUR"),
    (3, "Puerto", "norte "),
    (4, "Cruce", None),
    (5, "Llano", ""),
    (None, "Centro", "ÑANDÚ"),
]

RULES = [
    (30, "BIG STORE", ["SUPER ", None, ""], False),
    (10, "CAMPUS", ["ESCUELA", "ESCUELA", "S\\N"], True),
    (20, "EMPTY", [], True),
    (40, "CHAIN", ["STORE", "OXXO", ".*"], False),
    (50, "SOUTH", ["SUR", "ESCUELA", "\r\n", "\U0001f950"], True),
]

SALES_FILES = {
    "plain.csv": [
        SALES_HEADER,
        "3,1,10,100,1,1,5,50.5,0,0,5",
        "3,1,10,100,1,1,5,50.5,0,0,5",
        'NA,,"",-0,007,"NA","5",-1.25,0,0,-2\r',
        f"4,{2**63 - 1},10,100,1,1,{INT_MAX},{'9' * 30},{-INT_MAX - 1},0,{INT_MAX}",
        f"4,{2**63},10,100,1,1,5,50,0,0,5",
        f"4,1,10,100,1,1,{INT_MAX + 1},50,0,0,5",
        "4,1,10,100,1,1,+5,50,0,0,5",
        "4,1,10,100,1,1,5,1e3,0,0,5",
        "4,1,10,100,1,1,5,50.,0,0,5",
        "4,1,10,100,1,1, 5,50,0,0,5",
        "4,1,10,100,1,1,5.0,50,0,0,5",
        "4,1,10,100,1,1,٥,50,0,0,5",
        "4,1,10,100,1,1,5,50,0,0,5\r\r",
        "4,1,10,100,1,1,5,50,0,0,5\n",
        "4,1,10,100,1,1,5,50,0,0,5,",
        "4,1,10",
        "," * 10,
        ",".join(['""'] * 11),
        f"4,1,10,100,1,1,5,{'9' * 400},0,0,5",
        f"4,1,10,100,1,1,{'0' * 400}5,{'0' * 400}.5,0,0,5",
        "4,1,10,100,1,1,5,.5,0,0,5",
        "4,1,10,100,1,1,5,-,0,0,5",
        '4,1,10,100,1,1,5,"1,5",0,0,5',
        SALES_HEADER,
        None,
        "",
        "\r",
        " ",
    ],
    "a b/extra+.csv": [
        f'"Nota, larga",{SALES_HEADER},Semana,\r',
        '"cerrado, ""luego""",5,2,20,200,2,2,1,9,1,9,0,x,\r',
        'ok,5,2,20,200,2,2,1,9,1,9,NA,3000000000,"sin cierre, nunca',
        '"abierto,5,2,20,200,2,2,1,9,1,9,0,x,',
    ],
    "reversed.csv": [
        ",".join(reversed(SALES_HEADER.split(","))),
        "7,0,0,70,7,3,3,300,30,3,6",
    ],
    "short.csv": [SALES_HEADER.rsplit(",", 1)[0], "3,1,10,100,1,1,5,50,0,0", ""],
    "_null_header.csv": [None, SALES_HEADER, "3,1,10,100,1,1,5,50,0,0,5"],
    "empty_header.csv": ["", "5"],
    "header_only.csv": [SALES_HEADER],
}

CLIENT_FILES = {
    "z.csv": [
        "Cliente_ID,NombreCliente\r",
        "50,HOTEL PRIMERO\r",
        "1,OTRO NOMBRE",
        "51,",
        "52,NA",
    ],
    "m.csv": [
        None,
        "53,MOTEL",
        '"54","A ""B"", C"',
        '55,""',
        '56,""""',
        "NA,SIN CLAVE",
        ",",
        "\r",
    ],
    "a.csv": [
        "Cliente_ID,NombreCliente",
        "57, con espacios\t\\ ",
        "50,TACOS SEGUNDO",
        "-58,CAFÉ \U0001f950",
        "2,YA CONOCIDO",
        '59,"SIN CIERRE',
        '60,COMILLA " SUELTA',
        '61,"CERRADA"X',
        "62,UNA, COMA",
        "63",
        "x64,LETRA",
        " 65,ESPACIO",
        f"{2**63},ENORME",
        None,
        "",
    ],
}

FEED = [
    make_feed_message(1, row_id=1, hour=1, demand=40),
    make_feed_message(2, row_id=1, hour=0, delay=90, demand=41),
    make_feed_message(3, row_id=2, hour=30, cancelled=True),
    make_feed_message(4, row_id=2, hour=20, delay=24),
    make_feed_message(5, row_id=3, hour=20, delay=24.5, cancelled=True),
    make_feed_message(6, row_id=3, hour=20, week=9, product_id=77, demand=None),
    make_feed_message(7, row_id=9000, hour=2, week=None, sold_amount=math.nan),
    make_feed_message(7, row_id=9000, hour=2, week=None, sold_amount=math.nan),
    make_feed_message(8, row_id=9001, hour=50, cancelled=True),
    make_feed_message(9, row_id=9002, hour=3, product_id=78),
    make_feed_message(10, row_id=9002, hour=80, cancelled=True),
    make_feed_message(11, row_id=4, hour=26.5, cancelled=True),
    make_feed_message(12, row_id=4, hour=71.9, week=5, demand=-3),
]


def _generate_edge_case_sales() -> list[tuple]:
    choose = random.Random(7).choice
    rows = [
        make_sale_row(
            row_id,
            week=choose([3, 4, 9, 10, 10, None]),
            depot_id=choose([1, 1, 2, 3, 4, 5, 99, None]),
            channel_id=choose([10, 10, None]),
            client_id=choose(
                [1] * 8 + [client_id for _, client_id, _ in CLIENTS] + [99]
            ),
            product_id=choose([1, 1, *range(12), 99, None]),
            sold_units=choose([0, 5, 5, None]),
            sold_amount=choose([12.5, 80.25, math.nan, None]),
            returned_units=choose([0, 0, 7, None]),
            returned_amount=choose([0.0, 3.5, math.nan]),
            demand=choose([0, 1, 5, 5, 60, -2, None]),
        )
        for row_id in range(400, 0, -1)
    ]
    boundary_row = make_sale_row(-(2**62), sold_units=INT_MAX, returned_units=-INT_MAX)
    return [
        *rows,
        boundary_row,
        make_sale_row(
            2**62, week=11, depot_id=98, client_id=98, product_id=98, demand=None
        ),
    ]


def _generate_edge_case_requests() -> list[tuple]:
    choose = random.Random(8).choice
    return [
        (
            request_id,
            choose([12, 13, None]),
            choose([1, 2, 97, 98, None]),
            10,
            100,
            choose([1, 1, 2, 5, 97, 98, None]),
            choose([1, 2, 4, 5, 7, 12, 97, 98, None]),
        )
        for request_id in range(150)
    ]


def _generate_edge_case_estimates() -> list[tuple]:
    choose = random.Random(9).choice
    values = [0.25, 0.35, 4.0, 5.55, 61.05, -1.5, math.nan, math.inf, -math.inf, None]
    return [(row_id, choose(values)) for row_id in range(0, 440) if row_id % 4]


EDGE_CASE_TABLES = {
    "weekly_sales": _generate_edge_case_sales(),
    "client_list": CLIENTS,
    "products": PRODUCTS,
    "depots": DEPOTS,
    "forecast_requests": _generate_edge_case_requests(),
    "staff_estimates": _generate_edge_case_estimates(),
    "sales_feed": FEED,
    "sales_csv_lines": make_raw_line_rows(SALES_FILES),
    "client_csv_lines": make_raw_line_rows(CLIENT_FILES),
    "name_rules": RULES,
}
