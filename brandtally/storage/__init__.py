"""Storage for job outputs: the fact table, the load log, the quarantine and exports."""
