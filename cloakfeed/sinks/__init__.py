"""Exactly-once sinks for the data lake and for tables maintained by streaming queries."""
