"""starflow: dimensional ETL and reporting for flight records on Apache Spark.

Raw CSV feed files are cleaned into typed staging rows, merged insert-only into
a star schema (passenger, airport, flight_info dimensions and a flight fact
table) with continuing surrogate keys, and summarised by count-based reports.
Every step is a DataFrame plan, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
