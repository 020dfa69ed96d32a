"""Farelake: a medallion (bronze, silver, gold) data lake of taxi trips on stock Apache Spark."""
