"""vigil: data-quality profiles, checks and metric rules as Spark jobs.

Start with :mod:`vigil.plans.jobs` (``run_profile``, ``run_check``,
``run_suite``) and :mod:`vigil.plans.suite` (building a suite from spec
tables or a dict).
"""
