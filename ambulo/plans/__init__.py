"""Jobs: functions of ``(spark, folder)`` that read the warehouse's input tables
from ``folder`` and return a DataFrame, composed from :mod:`ambulo.operators`."""
