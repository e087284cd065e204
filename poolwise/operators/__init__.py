"""Relational operators on the raw tables: staging, payouts, audit, checks, diagnostics and reports."""
