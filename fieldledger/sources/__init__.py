"""Readers for the stored tables and the spreadsheet snapshots."""
