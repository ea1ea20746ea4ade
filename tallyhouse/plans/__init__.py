"""Warehouse models as DataFrame transformations: staging, star schema and KPI mart."""
