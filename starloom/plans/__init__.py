"""Jobs that write to the warehouse: raw loads, star schema refreshes and incremental updates."""
