"""End-to-end pipeline from CSV exports to reports and audits."""
