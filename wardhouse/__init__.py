"""A PySpark clinical lakehouse that builds validated tables and reports from raw patient, encounter and treatment files."""

__version__ = "0.1.0"
