"""Drill-down views of the rows behind loads, audits and reports, for debugging their results."""
