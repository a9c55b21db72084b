"""The warehouse's transformations: staging, sessions, dimensions, facts, checks and reports.

Every function here is a pure DataFrame -> DataFrame step; reading and writing
tables is left to ``fleetlake.sources`` and ``fleetlake.plans.warehouse``.
"""
