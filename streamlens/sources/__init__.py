"""Sources: declared-schema feed readers, delivery deduplication, stream replay."""

from streamlens.sources.deliveries import first_deliveries, one_per_delivery
from streamlens.sources.tables import ARRIVAL_ID, SCHEMAS, load_table, table_path

__all__ = ["ARRIVAL_ID", "SCHEMAS", "load_table", "first_deliveries", "one_per_delivery", "table_path"]
