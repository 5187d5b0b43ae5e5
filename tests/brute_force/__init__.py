"""Brute-force reference implementations of every job in plain Python.

This package does not import the library and is deliberately unoptimized: it loops over all pairs
and sorts entire groups. ``ExpectedResults(folder)`` exposes each job's rows as an attribute.
"""

from tests.brute_force.audits import AuditReference
from tests.brute_force.review import ReviewReference


class ExpectedResults(AuditReference, ReviewReference):
    """Expected results of all jobs for the input tables in one directory."""
