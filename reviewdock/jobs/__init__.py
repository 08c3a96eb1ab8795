"""Jobs that write data: ingestion, and maintenance of its inputs and outputs."""
