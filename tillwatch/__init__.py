"""Card payment ingestion, labelling, fraud scoring and reporting on Apache Spark."""

__version__ = "0.1.0"
