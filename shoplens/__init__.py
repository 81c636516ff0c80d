"""shoplens: real-time shop analytics on Spark.

Turns mobile-app logs and the shop database's change feed into daily and
hourly active-device tables, order revenue with masked phone numbers,
sliding-window coupon-abuse alerts, dashboard reports and a searchable
sale-detail table.  Every operator is a function from DataFrames to
DataFrames, shared by batch jobs (``shoplens.plans``) and Structured
Streaming jobs (``shoplens.streaming``).
"""

__version__ = "0.1.0"
