"""Jobs that write: the date-partitioned warehouse and the load, audit, mart and check runs."""
