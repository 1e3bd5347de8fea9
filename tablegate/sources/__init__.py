"""Reading raw files with lineage, stored tables and the shared run folder."""
