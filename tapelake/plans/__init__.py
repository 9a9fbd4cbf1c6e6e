"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet dataset per table (``trade_tape.parquet``,
``speed_log.parquet``, ...).  Jobs that write output put it under ``out_dir``
(by default a folder under the session's shared checkpoint directory).
"""
