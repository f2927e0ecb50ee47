"""Track the surrogate key high-water mark of each warehouse table."""

from cardlake.operators.keys import get_max_id
from cardlake.sources.store import Store
from cardlake.tables import FOREIGN_KEYS, Table


def get_max_used_id(warehouse: Store, table: Table) -> int:
    """Return the highest id in the table or in any foreign key that references it.

    Orphaned foreign keys are included so that a new account can't inherit a deleted account's collection.
    Only the first insert needs a scan, as every insert records its last id via ``build_last_id_metadata``.
    """
    recorded_id = warehouse.note(f"{table.name}_last_id")
    if recorded_id is not None:
        return recorded_id
    referenced_ids = [
        warehouse.read(child).selectExpr(f"{column} AS id")
        for child, column, parent in FOREIGN_KEYS
        if parent is table
    ]
    return get_max_id(warehouse.read(table), *referenced_ids)


def build_last_id_metadata(table: Table, last_id: int) -> dict[str, int]:
    return {f"{table.name}_last_id": last_id}
