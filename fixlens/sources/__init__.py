"""Sources and sinks: typed scans of the exported tables, reloads of written
datasets, and idempotent partitioned writers."""
