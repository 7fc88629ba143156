"""Readers for the stored tables, vendor landings and message topics."""
