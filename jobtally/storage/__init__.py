"""Persist results as stored tables, versioned releases and named views."""
