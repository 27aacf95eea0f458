"""Report tables for the sales dashboards."""
