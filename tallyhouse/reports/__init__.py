"""Analytical reports on revenue, products, customers and web traffic.

Each report is a DataFrame transformation, followed by an entry point that runs it on a data directory.
"""
