"""Runnable jobs over a folder of input tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one ``<table>.parquet`` per input (``song_files``,
``listen_log``, ``arrivals``, ``label_book`` ...). Jobs that store tables
write them below the session's checkpoint folder, in a new folder per run.
"""
