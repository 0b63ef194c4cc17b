"""The star schema: six dimensions, the sales fact table, and the three data marts used by the dashboard."""
