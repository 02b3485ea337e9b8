"""pulsegrid: population-scale wearable and smart-scale health data on Spark.

Landed API responses (steps, resting heart rate, sleep, weight) become typed
feed tables, overlapping pulls are upserted into month-partitioned Parquet by
key, and the feeds are joined into a daily health view per member.

Modules:
    schemas      table definitions and the landing schema
    session      scratch locations and writer settings taken from the session
    functions    column expressions: lenient JSON coercion, local dates, zones
    sources      reading responses and stored tables, conforming, writing
    operators    pull gating, extraction, merge and daily-view operators
    plans        end-to-end jobs and reports over a data folder
    streaming    Structured Streaming versions of the loads and monitors
"""

__all__ = ["schemas", "session"]
