"""Data marts for daily KPIs, weekly KPIs and product rankings."""
