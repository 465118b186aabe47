"""Sources and sinks: log files, collected tables, date-partitioned ORC tables and snapshots."""
