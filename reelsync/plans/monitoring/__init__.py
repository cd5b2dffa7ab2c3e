"""Metrics for sizing and tuning the sync: change volume, latency and cost."""
