"""Turn raw job postings into clean training sets and salary estimates with Apache Spark."""

__version__ = "0.1.0"
