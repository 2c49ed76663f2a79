"""Reading raw extracts and writing warehouse tables."""

from starhouse.sources.readers import RawSources, conform, read_extract, read_source
from starhouse.sources.warehouse import Warehouse

__all__ = ["RawSources", "Warehouse", "conform", "read_extract", "read_source"]
