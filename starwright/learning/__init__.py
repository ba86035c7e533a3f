"""Spark ML models trained on the warehouse's orders and order lines."""
