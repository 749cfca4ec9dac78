"""Run records, quality gates, health cards and audits."""
