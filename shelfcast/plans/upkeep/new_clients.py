"""Merge newly delivered client records into the client dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.prepare.dimensions import build_clients, with_client_type
from shelfcast.sources.deliveries import LoadedDeliveries, client_deliveries
from shelfcast.sources.incremental import UpsertTable
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

FILE_BATCHES = 3
CLIENT_COLUMNS = ("client_id", "client_name", "client_type")


class ClientTable:
    """Client dimension table. On key conflicts, prefer the client list, then the lowest `line_id`."""

    def __init__(self, outputs: Outputs):
        version_cols = ("delivered", "line_id")
        self._table = UpsertTable(
            outputs.table("clients"), "client_id", version_cols, highest_wins=False
        )

    def start_from(self, client_list: DataFrame) -> None:
        """Initialise the table from the classified client list, unless it already exists."""
        clients = build_clients(client_list)
        self._table.start_from(
            clients.selectExpr(
                *CLIENT_COLUMNS, "false AS delivered", "row_id AS line_id"
            )
        )

    def merge(self, accepted_lines: DataFrame, n_loads: int | None = None) -> None:
        """Upsert clients from accepted lines. The merge is idempotent.

        `n_loads` records how many delivery loads are fully merged once these lines are applied.
        """
        clients = with_client_type(accepted_lines)
        self._table.merge(
            clients.selectExpr(*CLIENT_COLUMNS, "true AS delivered", "line_id"), n_loads
        )

    def catch_up(self, deliveries: LoadedDeliveries, n_batches: int) -> None:
        """Merge pending loads in batches of files, without reading loads that are already merged."""
        n_merged = self._table.mark() or 0
        n_loads = deliveries.n_loads()
        if n_merged < n_loads:
            pending_lines = deliveries.accepted(after_loads=n_merged)
            file_ranges = split_file_batches(pending_lines, n_batches)
            for bounds in file_ranges:
                self.merge(
                    pending_lines.filter(F.col("file_name").between(*bounds)),
                    n_loads if bounds == file_ranges[-1] else None,
                )

    def read(self) -> DataFrame:
        """Return one row per client, with its `origin`: ``list`` or ``delivery``."""
        origin_expr = "if(delivered, 'delivery', 'list') AS origin"
        return self._table.read().selectExpr(*CLIENT_COLUMNS, origin_expr)


def split_file_batches(lines: DataFrame, n_batches: int) -> list[tuple[str, str]]:
    """Return the first and last file name for each of up to `n_batches` similarly sized batches."""
    file_names = (
        lines.select("file_name").distinct().repartitionByRange(n_batches, "file_name")
    )
    batches = file_names.withColumn("batch_no", F.spark_partition_id()).groupBy(
        "batch_no"
    )
    return sorted(
        batches.agg(F.min("file_name"), F.max("file_name")).drop("batch_no").collect()
    )


def client_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = FILE_BATCHES,
) -> DataFrame:
    """Create the client table if needed, merge in the delivered clients and return the table.

    Invalid lines go to the client delivery quarantine. A run without new files writes nothing.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    client_table = ClientTable(outputs)
    deliveries = client_deliveries(outputs)
    client_table.start_from(inputs.client_list)
    inputs.deliver("client_csv_lines", deliveries)
    client_table.catch_up(deliveries, n_batches)
    return client_table.read()
