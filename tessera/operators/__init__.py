"""Reusable relational building blocks shared by the jobs in ``tessera.plans``."""
