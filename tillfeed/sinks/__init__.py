"""Writers for output tables, landed files and canonical CSV."""
