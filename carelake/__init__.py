"""carelake: a Spark-native medallion pipeline for hospital operations data.

Landing extracts (patients, doctors, appointments, treatments, billing) are
loaded unchanged into Bronze, cleansed by a fixed five-step rule chain into
Silver, aggregated into five Gold marts, reconciled across layers into an
append-only audit log, and reported on for data quality and run health.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from
Spark built-ins, so Catalyst sees whole plans and no Python runs per row.
"""

__version__ = "0.1.0"
