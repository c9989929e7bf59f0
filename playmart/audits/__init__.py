"""Audits of deliveries, staging and the star schema for data loss, duplicates and join fan-out."""
