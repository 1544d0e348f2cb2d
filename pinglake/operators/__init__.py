"""DataFrame-to-DataFrame transformations, independent of paths and sinks.

Unless documented otherwise, urls are matched exactly, null urls form their own group, rows are
not deduplicated, and hours and dates are in UTC.
"""
