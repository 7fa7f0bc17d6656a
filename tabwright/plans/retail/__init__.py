"""Retail sales: multi-target prediction of product category, payment method and age group."""
