"""Procurement business logic as lazy DataFrame plans, independent of where tables are stored."""
