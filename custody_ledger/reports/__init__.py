"""Analyses of the stored tables: stays, bonds, charges, courts, housing and check coverage."""
