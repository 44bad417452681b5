"""Table maintenance jobs."""

from quotefolio.sources.warehouse import Warehouse


def adopt_table(warehouse: Warehouse, table_name: str, folder: str) -> None:
    """Initialise a table from existing Parquet data without modifying the source files.

    A table partitioned by day or month is rewritten into that layout now, so its first load avoids
    a full rewrite. An unpartitioned table is read in place.
    """
    table = warehouse.table(table_name)
    table.adopt(folder)
    if table.is_partitioned:
        table.compact()


def list_superseded(warehouse: Warehouse, table_name: str, keep: int = 1) -> str:
    """List the folders that a table's latest versions no longer reference, for a retention job."""
    return "\n".join(warehouse.table(table_name).superseded_folders(keep))


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Compact the small files created by repeated appends, without changing the data."""
    warehouse.table(table_name).compact()
