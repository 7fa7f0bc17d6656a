"""Mortality risk prediction from clinical records: training, patient reporting and monitoring."""
