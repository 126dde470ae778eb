"""Analytical queries over the filings, implemented as DataFrame transformations.

Where possible, expense lines are pre-aggregated per provider before joining the provider table.
This keeps the largest table out of the join's shuffle and avoids data skew from high-volume
providers.
"""
