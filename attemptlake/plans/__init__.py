"""Jobs that write: loading batches into the attempts table, the daily run,
the persistent report and the dashboard refresh."""
