"""roomsafe: workplace room booking, attendance and health analytics on Spark.

Every job is a DataFrame plan over the raw tables (see ``roomsafe.sources``):
reports, first-come-first-served request processing, contact tracing,
quarantine and purge cascades, data-quality audits and streaming variants.
"""

__version__ = "0.1.0"
