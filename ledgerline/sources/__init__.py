"""Readers of the landed feeds and raw deliveries, and the table writers."""
