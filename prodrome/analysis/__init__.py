"""Descriptive statistics on the cohort, patient histories, diagnosis codes and static features."""
