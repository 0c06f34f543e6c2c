"""Readers for the input tables, each with a declared schema."""

from wayfare.sources.tables import read_table
from wayfare.sources.trips import load_trips, parse_trip_records

__all__ = ["read_table", "load_trips", "parse_trip_records"]
