"""Sources and sinks: declared schemas, readers and writers."""

from flightmart.sources import schemas
from flightmart.sources.readers import (
    MissingColumnsError,
    RawTables,
    as_declared,
    read_airline_registry,
    read_airport_codes,
    read_declared,
    read_flight_records,
    table_path,
)
from flightmart.sources.writers import (
    append_partitioned,
    materialize,
    overwrite_partitioned,
    overwrite_table,
    path_exists,
    replace_partitions,
    scratch_path,
    shared_dir,
    stored,
)

__all__ = [
    "MissingColumnsError",
    "RawTables",
    "append_partitioned",
    "as_declared",
    "materialize",
    "overwrite_partitioned",
    "overwrite_table",
    "path_exists",
    "read_airline_registry",
    "read_airport_codes",
    "read_declared",
    "read_flight_records",
    "replace_partitions",
    "schemas",
    "scratch_path",
    "shared_dir",
    "stored",
    "table_path",
]
