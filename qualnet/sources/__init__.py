"""Table scans, typed spec CSVs and result-table sinks."""

from qualnet.sources.tables import TableFolder, read_spec_csv
from qualnet.sources.store import RunFolder

__all__ = ["RunFolder", "TableFolder", "read_spec_csv"]
