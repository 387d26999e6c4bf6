"""Segment KPIs, time series and contribution analysis of KPI changes."""
