"""Analyses of the collected posts. Each takes a session and a data directory, and returns a DataFrame.

Unless a report states otherwise, staged posts are deduplicated to the version with the highest counters, and posts
from stored pages to the version in the latest page that contains them. Hours and dates are UTC.
"""
